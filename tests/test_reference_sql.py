"""Every query with reference SQL agrees with DuckDB over the same raw tables."""

import pytest

from freshlake import jobs
from freshlake.operators import cleansing_sql
from freshlake.plans import analytics_sql, reports_sql
from tests.oracle import diff, duck

PAIRS = {
    "latest_row_per_key": cleansing_sql.LATEST_ORDERS,
    "clean_customers": cleansing_sql.CLEAN_CUSTOMERS,
    "clean_order_items": cleansing_sql.CLEAN_ORDER_ITEMS,
    "order_totals": cleansing_sql.ORDER_TOTALS,
    "clean_orders": cleansing_sql.CLEAN_ORDERS,
    "clean_deliveries": cleansing_sql.CLEAN_DELIVERIES,
    "daily_revenue_by_city": reports_sql.DAILY_REVENUE_BY_CITY,
    "product_return_summary": reports_sql.PRODUCT_RETURN_SUMMARY,
    "delivery_zone_performance": reports_sql.DELIVERY_ZONE_PERFORMANCE,
    "customer_summary": reports_sql.CUSTOMER_SUMMARY,
    "sql_daily_revenue_by_city": reports_sql.DAILY_REVENUE_BY_CITY,
    "sql_product_return_summary": reports_sql.PRODUCT_RETURN_SUMMARY,
    "sql_delivery_zone_performance": reports_sql.DELIVERY_ZONE_PERFORMANCE,
    "sql_customer_summary": reports_sql.CUSTOMER_SUMMARY,
}
PAIRS.update({n.lower(): getattr(analytics_sql, n) for n in dir(analytics_sql)
              if n.isupper() and hasattr(jobs, n.lower())})
ORDERED = {"daily_revenue_by_city", "product_return_summary", "delivery_zone_performance",
           "customer_summary"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_duckdb(spark, tables_dir, name):
    spark_only, duck_only, columns_ok = diff(getattr(jobs, name)(spark, tables_dir), duck(tables_dir), PAIRS[name])
    assert columns_ok
    assert spark_only == [] and duck_only == []


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_report_order_matches_duckdb(spark, data_root, name):
    tables_dir = f"{data_root}/sf0.01"
    spark_only, duck_only, same_length = diff(getattr(jobs, name)(spark, tables_dir), duck(tables_dir),
                                              PAIRS[name], ordered=True)
    assert same_length and spark_only == [] and duck_only == []
