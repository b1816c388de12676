"""Gold reports over silver tables.

Every report filters before it aggregates and aggregates before it joins, so the shuffle
carries partial aggregates, not rows. Status and identifier comparisons are exact: case
and spaces count, and NULL never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlake.functions import expressions as X

DELIVERED = "delivered"
RETURNED = "returned"
SUCCESS = "success"
FAILED = "failed"

PROFILE_COLUMNS = ("customer_id", "name", "email", "phone", "city", "registered_on",
                   "loyalty_points")
PRODUCT_COLUMNS = ("product_id", "product_name", "category")


def filter_status(df: DataFrame, value: str, column: str = "status") -> DataFrame:
    """Rows whose status is exactly ``value``; NULL is dropped."""
    return df.where(F.col(column) == F.lit(value))


def revenue_by_day_and_city(orders: DataFrame) -> DataFrame:
    """Delivered revenue, order count and average basket per calendar day and city.

    NULL day (unparsed time) and NULL city are groups of their own.
    """
    delivered = filter_status(orders, DELIVERED)
    grouped = delivered.groupBy(
        X.calendar_day("order_date").alias("order_date"), F.col("city")
    ).agg(F.sum("order_total").alias("_revenue"), F.count("order_id").alias("total_orders"))
    return grouped.select(
        "order_date",
        "city",
        F.round("_revenue", 2).cast("decimal(21,2)").alias("total_revenue"),
        "total_orders",
        F.round(F.try_divide(F.col("_revenue"), F.col("total_orders").cast("decimal(20,0)")), 2)
        .cast("decimal(21,2)").alias("avg_basket_size"),
    )


def daily_revenue_by_city(orders: DataFrame) -> DataFrame:
    """:func:`revenue_by_day_and_city` sorted by day then city, NULLs first."""
    return revenue_by_day_and_city(orders).orderBy("order_date", "city")


def join_items_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each line with its order's status; lines without a matching order drop out.

    Orders are narrowed to key and status first, so lineage columns do not clash.
    """
    return items.join(orders.select("order_id", F.col("status")), on="order_id", how="inner")


def _return_measures(joined: DataFrame) -> list:
    return [
        X.conditional_sum(F.col("status") == F.lit(RETURNED), "qty").cast("bigint")
        .alias("return_count"),
        F.sum("qty").cast("bigint").alias("total_sold_count"),
    ]


def returns_by_product(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product id, name and category: units on returned orders, units on orders of
    any status, and their ratio to 4 places."""
    joined = join_items_orders(items, orders)
    grouped = joined.groupBy(*PRODUCT_COLUMNS).agg(*_return_measures(joined))
    return grouped.withColumn("return_rate", X.exact_ratio("return_count", "total_sold_count", 4))


def product_return_summary(items: DataFrame, orders: DataFrame) -> DataFrame:
    """:func:`returns_by_product` sorted by returns descending, then keys."""
    return returns_by_product(items, orders).orderBy(F.col("return_count").desc(), *PRODUCT_COLUMNS)


def performance_by_zone(deliveries: DataFrame) -> DataFrame:
    """Per zone: mean successful duration, failure rate and attempts."""
    status = F.col("status")
    grouped = deliveries.groupBy("zone").agg(
        X.exact_mean_2dp("delivery_duration_mins", status == F.lit(SUCCESS))
        .alias("avg_delivery_time_mins"),
        X.conditional_sum(status == F.lit(FAILED)).alias("_failed"),
        F.count("delivery_id").alias("total_attempts"),
    )
    return grouped.select(
        "zone",
        "avg_delivery_time_mins",
        X.exact_ratio("_failed", "total_attempts", 4).alias("failure_rate"),
        "total_attempts",
    )


def delivery_zone_performance(deliveries: DataFrame) -> DataFrame:
    """:func:`performance_by_zone` sorted by zone."""
    return performance_by_zone(deliveries).orderBy("zone")


def delivered_spend_by_customer(orders: DataFrame) -> DataFrame:
    """Per customer id: delivered spend (unrounded), delivered orders, latest order time."""
    return filter_status(orders, DELIVERED).groupBy("customer_id").agg(
        F.sum("order_total").alias("_spend"),
        F.count("order_id").alias("_orders"),
        F.max("order_date").alias("_last"),
    )


def spend_by_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every silver customer's profile with lifetime delivered spend, order count and
    latest delivered order time; 0.00, 0 and NULL without delivered orders.

    Guest orders (NULL id) and ids naming no customer add to nobody.
    """
    spend = delivered_spend_by_customer(orders)
    joined = customers.select(*PROFILE_COLUMNS).join(spend, on="customer_id", how="left")
    return joined.select(
        *PROFILE_COLUMNS,
        X.fill_zero(F.round("_spend", 2), "decimal(21,2)").cast("decimal(21,2)").alias("total_spend"),
        X.fill_zero("_orders", "bigint").alias("order_count"),
        F.col("_last").alias("last_order_date"),
    )


def customer_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """:func:`spend_by_customer` sorted by spend descending, then customer id."""
    return spend_by_customer(orders, customers).orderBy(F.col("total_spend").desc(), "customer_id")


def gold_reports(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four gold reports from silver tables keyed by silver name."""
    return {
        "daily_revenue_by_city": daily_revenue_by_city(silver["orders"]),
        "product_return_summary": product_return_summary(silver["order_items"], silver["orders"]),
        "delivery_zone_performance": delivery_zone_performance(silver["delivery_logs"]),
        "customer_summary": customer_summary(silver["orders"], silver["customers"]),
    }


def unsorted_gold_reports(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows of :func:`gold_reports`, to be stored: a table keeps no order, so none is
    paid for."""
    return {
        "daily_revenue_by_city": revenue_by_day_and_city(silver["orders"]),
        "product_return_summary": returns_by_product(silver["order_items"], silver["orders"]),
        "delivery_zone_performance": performance_by_zone(silver["delivery_logs"]),
        "customer_summary": spend_by_customer(silver["orders"], silver["customers"]),
    }
