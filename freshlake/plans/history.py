"""Successive customer profiles with validity dates, and figures by the profile of the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshlake.functions import expressions as X
from freshlake.plans.reports import DELIVERED, filter_status
from freshlake.specs import CUSTOMERS, INGESTED_DATE, SOURCE_FILE

_PROFILE = [c for c in CUSTOMERS.feed_columns if c != CUSTOMERS.key]


def customer_history(raw_customers: DataFrame) -> DataFrame:
    """One row per customer and version of the profile, valid from its first file date to the
    next version's, contact details hashed.

    Files that repeat a profile continue its version (gaps and islands). The rows of one customer
    and file date are combined before the windows, which therefore hold a row per date at most.
    """
    day = F.to_date(F.regexp_extract(X.file_name(SOURCE_FILE), r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1))
    latest = raw_customers.where(F.col(CUSTOMERS.key).isNotNull()).groupBy(CUSTOMERS.key, day.alias("valid_from")).agg(
        F.max(F.struct(SOURCE_FILE, INGESTED_DATE, *_PROFILE)).alias("row"))
    profile = latest.select(CUSTOMERS.key, "valid_from", "row.*").withColumns({
        "email": X.mask_sha256("email"), "phone": X.mask_sha256("phone"),
        "registered_on": X.parse_date("registered_on")}).select(
        CUSTOMERS.key, "valid_from", F.struct(*_PROFILE).alias("profile"))
    in_order = Window.partitionBy(CUSTOMERS.key).orderBy("valid_from")
    # The lag of a first row is NULL, which no profile is.
    starts = profile.withColumn("before", F.lag("profile").over(in_order)).where(
        ~F.col("profile").eqNullSafe(F.col("before")))
    valid_to = F.lead("valid_from").over(in_order)
    return starts.withColumn("valid_to", valid_to).select(
        CUSTOMERS.key, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "profile.*")


def revenue_by_profile_city(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Delivered revenue per day and the home city that the customer had on that day.

    Orders are summed per customer and day first. Each such row then meets the few versions of
    its customer, of which at most one is valid on the day."""
    daily = filter_status(orders, DELIVERED).groupBy("customer_id", X.calendar_day("order_date").alias("order_date")).agg(
        F.sum("order_total").alias("revenue"), F.count("order_id").alias("orders"))
    versions = history.select("customer_id", "valid_from", "valid_to", F.col("city").alias("profile_city"))
    valid = (daily["customer_id"] == versions["customer_id"]) & (F.col("valid_from") <= F.col("order_date")) & (
        F.col("valid_to").isNull() | (F.col("order_date") < F.col("valid_to")))
    return daily.join(versions, valid, "left").groupBy("order_date", "profile_city").agg(
        F.sum("revenue").cast("decimal(21,2)").alias("total_revenue"), F.sum("orders").alias("total_orders"))
