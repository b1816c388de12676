"""Physical plans stay on the JVM, push filters and columns into the scan, and never
fall back to a cartesian product."""

import pytest

from freshlake import jobs

QUERIES = ["daily_revenue_by_city", "product_return_summary", "delivery_zone_performance",
           "customer_summary", "revenue_reconciliation", "product_pair_affinity", "customer_rfm_scores",
           "revenue_restatement", "late_arrival_report", "duplicate_key_report"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_and_no_cartesian(spark, data_root, name):
    text = plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_reports_on_stored_silver_prune_columns_and_push_filters(spark, data_root, scratch_dir):
    import uuid
    from freshlake.plans import reports
    silver = jobs.silver_from_raw(spark, f"{data_root}/sf0.001")
    root = f"{scratch_dir}/pruning-{uuid.uuid4().hex[:8]}"
    silver["orders"].write.parquet(f"{root}/orders")
    silver["order_items"].write.parquet(f"{root}/order_items")
    orders = spark.read.parquet(f"{root}/orders")
    items = spark.read.parquet(f"{root}/order_items")
    text = plan(reports.product_return_summary(items, orders))
    scans = [line for line in text.splitlines() if "FileScan" in line and f"{root}/orders" in line]
    assert scans and all("payment_mode" not in line and "order_total" not in line for line in scans)
    text = plan(reports.daily_revenue_by_city(orders))
    assert "EqualTo(status,delivered)" in text


def test_delivered_filter_is_pushed(spark, data_root):
    from freshlake.sources.raw import read_raw_table
    from pyspark.sql import functions as F
    df = read_raw_table(spark, f"{data_root}/sf0.001", "raw_orders").where(F.col("status") == "delivered")
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,delivered)]" in plan(df)
