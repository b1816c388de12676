"""Approximate reports stay inside their stated error bounds against exact answers."""


import pytest
from pyspark.sql import functions as F

from freshlake import jobs


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_customers_within_bound(spark, tables_dir):
    est = {(r["order_date"], r["city"]): r["est_customers"]
           for r in jobs.approx_distinct_customers_by_city_day(spark, tables_dir).collect()}
    exact = {(r["order_date"], r["city"]): r["customers"]
             for r in jobs.daily_active_customers_by_city(spark, tables_dir).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(2, 0.05 * n)


def _rank_ok(values, q, v):
    values = sorted(values)
    n = len(values)
    slack = 0.01 * n + 1
    return any(abs((i + 1) - q * n) <= slack for i, x in enumerate(values) if x == v)


def test_delivery_time_quantiles_are_values_at_allowed_ranks(spark, tables_dir):
    d = jobs.clean_deliveries(spark, tables_dir).where(
        (F.col("status") == "success") & F.col("delivery_duration_mins").isNotNull())
    groups = {}
    for r in d.select("zone", "delivery_duration_mins").collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_delivery_time_quantiles_by_zone(spark, tables_dir).collect():
        vals = groups[r["zone"]]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, 0.5, r["p50_mins"]) and _rank_ok(vals, 0.9, r["p90_mins"])


def test_order_value_quantiles_are_values_at_allowed_ranks(spark, tables_dir):
    o = jobs.clean_orders(spark, tables_dir).where(
        (F.col("status") == "delivered") & F.col("order_total").isNotNull())
    groups = {}
    for r in o.select("city", "order_total").collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_order_value_quantiles_by_city(spark, tables_dir).collect():
        vals = groups[r["city"]]
        assert r["orders"] == len(vals)
        assert _rank_ok(vals, 0.5, r["p50_total"]) and _rank_ok(vals, 0.95, r["p95_total"])


def test_heavy_hitters(spark, tables_dir):
    items = jobs.clean_order_items(spark, tables_dir).where(F.col("product_id").isNotNull())
    total = items.count()
    exact = {r[0]: r[1] for r in items.groupBy("product_id").count().collect()}
    got = {r["product_id"]: r["est_lines"] for r in jobs.approx_top_products(spark, tables_dir).collect()}
    assert {p for p, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[p] >= 0.009 * total for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.001 * total for p in got)
