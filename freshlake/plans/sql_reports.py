"""The four gold reports as Spark SQL over named silver views.

The statements live beside this module as ``.sql`` files. Each reads only the names
``silver_customers``, ``silver_order_items``, ``silver_orders`` and
``silver_delivery_logs``, which :func:`register_silver_views` binds to silver DataFrames
(stored tables or in-memory plans). Catalyst plans the SQL and the DataFrame forms the
same way.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from freshlake.specs import SILVER_VIEW_NAMES

REPORTS = ("daily_revenue_by_city", "product_return_summary", "delivery_zone_performance",
           "customer_summary")


def report_sql(name: str) -> str:
    """The SQL text of one report."""
    if name not in REPORTS:
        raise KeyError(f"no SQL report named {name!r}")
    return resources.files("freshlake.plans").joinpath("sql", f"{name}.sql").read_text()


def register_silver_views(silver: dict[str, DataFrame]) -> None:
    """Register silver DataFrames (keyed by silver table name) as temp views."""
    for table, view in SILVER_VIEW_NAMES.items():
        if table in silver:
            silver[table].createOrReplaceTempView(view)


def run_report_sql(spark: SparkSession, name: str) -> DataFrame:
    """Run one report over the registered silver views."""
    return spark.sql(report_sql(name))
