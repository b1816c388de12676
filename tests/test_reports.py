"""Gold reports on small silver tables built here, and their SQL twins."""

import datetime as dt
from decimal import Decimal

import pytest

from freshlake.operators import cleansing
from freshlake.plans import reports, sql_reports
from tests.test_cleansing import CUSTOMERS, D1, DELIVERIES, F1, ITEMS, ORDERS


@pytest.fixture(scope="module")
def silver(spark):
    orders = spark.createDataFrame([
        ("O1", "C1", "2024-01-01 10:00:00", "A", "UPI", "delivered", D1, F1),
        ("O2", "C1", "2024-01-02 10:00:00", "A", "UPI", "returned", D1, F1),
        ("O3", "", "2024-01-01 12:00:00", "A", "COD", "delivered", D1, F1),        # guest
        ("O4", "C9", "2024-01-01 13:00:00", None, "COD", "delivered", D1, F1),     # unknown customer
        ("O5", "C2", "bad time", "B", "Card", "delivered", D1, F1),                # unparsed time
        ("O6", "C2", "2024-01-01 13:00:00", "B", "Card", "cancelled", D1, F1),
        ("O7", "C2", "2024-01-01 14:00:00", "B", "Card", " delivered", D1, F1),    # not exactly delivered
        (None, "C2", "2024-01-01 14:00:00", "B", "Card", "delivered", D1, F1)], ORDERS)
    items = spark.createDataFrame([
        ("I1", "O1", "P1", "Milk", "Dairy", 3, 10.0, 0.0, D1, F1),
        ("I2", "O2", "P1", "Milk", "Dairy", 2, 10.0, 0.0, D1, F1),
        ("I3", "O6", "P1", "Milk", "Dairy", 3, 10.0, 0.0, D1, F1),
        ("I4", "O3", "P2", "Egg", "Dairy", None, 5.0, 0.0, D1, F1),
        ("I5", "O4", "P3", "Salt", None, 2, 1.0, 0.0, D1, F1),
        ("I6", "O4", "P3", "Salt", None, -2, 1.0, 0.0, D1, F1),
        ("I7", "ZZ", "P1", "Milk", "Dairy", 5, 10.0, 0.0, D1, F1)], ITEMS)          # orphan line
    deliveries = spark.createDataFrame([
        ("D1", "O1", "R1", "2024-01-01 10:00:00", "2024-01-01 10:30:00", "Z1", 1.0, "success", D1, F1),
        ("D2", "O1", "R1", "2024-01-01 09:00:00", "2024-01-01 09:45:01", "Z1", 1.0, "success", D1, F1),
        ("D3", "O2", "R1", "2024-01-01 10:00:00", None, "Z1", 1.0, "failed", D1, F1),
        ("D4", "O3", "R2", "2024-01-01 10:00:00", None, "Z2", 1.0, "failed", D1, F1),
        ("D5", "O3", "R2", "2024-01-01 10:00:00", "2024-01-01 10:10:00", "Z2", 1.0, "FAILED", D1, F1)],
        DELIVERIES)
    customers = spark.createDataFrame([
        ("C1", "Ann", "a@x", "1", "A", "2023-01-01", 1, D1, F1),
        ("C2", "Bo", "b@x", "2", "B", "2023-01-01", 2, D1, F1),
        ("C3", "Cy", "c@x", "3", "B", "2023-01-01", 3, D1, F1)], CUSTOMERS)
    return cleansing.clean_all({"raw_orders": orders, "raw_order_items": items,
                                "raw_delivery_logs": deliveries, "raw_customers": customers})


def test_daily_revenue_by_city(silver):
    rows = reports.daily_revenue_by_city(silver["orders"]).collect()
    got = {(r["order_date"], r["city"]): (r["total_revenue"], r["total_orders"], r["avg_basket_size"]) for r in rows}
    assert got[(dt.date(2024, 1, 1), "A")] == (Decimal("30.00"), 2, Decimal("15.00"))
    assert got[(None, "B")] == (Decimal("0.00"), 1, Decimal("0.00"))       # unparsed time: NULL day
    assert got[(dt.date(2024, 1, 1), "B")] == (Decimal("0.00"), 0, None)   # only a NULL order id
    assert got[(dt.date(2024, 1, 1), None)][1] == 1
    assert [(r["order_date"], r["city"]) for r in rows] == sorted(
        got, key=lambda k: (k[0] is not None, k[0] or dt.date.min, k[1] is not None, k[1] or ""))


def test_product_return_summary(silver):
    rows = reports.product_return_summary(silver["order_items"], silver["orders"]).collect()
    got = {r["product_id"]: r for r in rows}
    assert (got["P1"]["return_count"], got["P1"]["total_sold_count"], got["P1"]["return_rate"]) == (2, 8, 0.25)
    assert got["P2"]["return_count"] == 0 and got["P2"]["total_sold_count"] is None
    assert got["P2"]["return_rate"] is None
    assert got["P3"]["total_sold_count"] == 0 and got["P3"]["return_rate"] is None
    assert rows[0]["product_id"] == "P1"  # most returned first


def test_delivery_zone_performance(silver):
    got = {r["zone"]: r for r in reports.delivery_zone_performance(silver["delivery_logs"]).collect()}
    assert got["Z1"]["avg_delivery_time_mins"] == pytest.approx(37.51)  # (30.0 + 45.02) / 2
    assert got["Z1"]["failure_rate"] == 0.3333 and got["Z1"]["total_attempts"] == 3
    assert got["Z2"]["avg_delivery_time_mins"] is None and got["Z2"]["failure_rate"] == 0.5


def test_customer_summary(silver):
    rows = reports.customer_summary(silver["orders"], silver["customers"]).collect()
    got = {r["customer_id"]: r for r in rows}
    assert set(got) == {"C1", "C2", "C3"}
    assert (got["C1"]["total_spend"], got["C1"]["order_count"]) == (Decimal("30.00"), 1)
    assert (got["C3"]["total_spend"], got["C3"]["order_count"], got["C3"]["last_order_date"]) == (
        Decimal("0.00"), 0, None)
    # the row with no order id adds its time but is not counted as an order
    assert got["C2"]["order_count"] == 1
    assert got["C2"]["last_order_date"] == dt.datetime(2024, 1, 1, 14, 0)
    assert rows[0]["customer_id"] == "C1"


@pytest.mark.parametrize("name", sql_reports.REPORTS)
def test_sql_form_equals_dataframe_form(spark, silver, name):
    sql_reports.register_silver_views(silver)
    via_sql = sql_reports.run_report_sql(spark, name)
    via_df = reports.gold_reports(silver)[name]
    assert via_sql.columns == via_df.columns
    assert [f.dataType for f in via_sql.schema] == [f.dataType for f in via_df.schema]
    assert via_sql.collect() == via_df.collect()  # same rows in the same order
