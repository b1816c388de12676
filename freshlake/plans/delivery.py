"""Delivery analytics over silver delivery logs (and orders where an attempt is tied
to its order). Deliveries are aggregated per order before they meet the orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshlake.functions import expressions as X
from freshlake.plans.reports import DELIVERED, FAILED, SUCCESS, filter_status



def _is_success():
    return F.col("status") == F.lit(SUCCESS)


def _is_failed():
    return F.col("status") == F.lit(FAILED)


def rider_performance(deliveries: DataFrame) -> DataFrame:
    """Per rider: attempts, successes, failures, mean successful minutes, distance,
    distinct zones and first and last pickup."""
    return deliveries.groupBy("rider_id").agg(
        F.count("delivery_id").alias("attempts"),
        F.count_if(_is_success()).alias("successes"),
        F.count_if(_is_failed()).alias("failures"),
        X.exact_mean_2dp("delivery_duration_mins", _is_success()).alias("avg_success_mins"),
        F.sum("distance_km").alias("total_distance_km"),
        F.count_distinct("zone").alias("zones"),
        F.min("pickup_time").alias("first_pickup"),
        F.max("pickup_time").alias("last_pickup"),
    )


def zone_daily_sla(deliveries: DataFrame, target_minutes: int = 45) -> DataFrame:
    """Per zone and pickup day: successful deliveries, those with a known duration, those
    within ``target_minutes``, and the share of the known ones that are."""
    minutes = F.col("delivery_duration_mins")
    grouped = deliveries.where(_is_success()).groupBy("zone", F.to_date("pickup_time").alias("delivery_day")).agg(
        F.count(F.lit(1)).alias("successes"), F.count(minutes).alias("measured"),
        F.count_if(minutes <= target_minutes).alias("within_target"))
    return grouped.withColumn("sla_share", X.exact_ratio("within_target", "measured", 4))


def zone_hourly_performance(deliveries: DataFrame) -> DataFrame:
    """Attempts, failure rate and mean successful minutes per zone and pickup hour."""
    grouped = deliveries.groupBy("zone", F.hour("pickup_time").alias("pickup_hour")).agg(
        F.count("delivery_id").alias("attempts"),
        F.count_if(_is_failed()).alias("_failed"),
        X.exact_mean_2dp("delivery_duration_mins", _is_success()).alias("avg_success_mins"),
    )
    return grouped.select("zone", "pickup_hour", "attempts",
                          X.exact_ratio("_failed", "attempts", 4).alias("failure_rate"),
                          "avg_success_mins")


def _attempts_per_order(deliveries: DataFrame) -> DataFrame:
    return deliveries.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(_is_failed()).alias("failures"),
        F.count_if(_is_success()).alias("_successes"),
        F.min("pickup_time").alias("first_pickup"),
        F.max("pickup_time").alias("last_pickup"),
        F.min(F.when(_is_success(), F.col("delivery_time"))).alias("success_at"),
    )


def delivered_without_success(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered orders whose delivery log shows no successful attempt (including orders
    with no attempt at all)."""
    delivered = filter_status(orders, DELIVERED).where(F.col("order_id").isNotNull())
    joined = delivered.select("order_id", "city", "order_total").join(
        _attempts_per_order(deliveries), "order_id", "left")
    return joined.where(F.coalesce(F.col("_successes"), F.lit(0)) == 0).select(
        "order_id", "city", "order_total",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.coalesce("failures", F.lit(0)).alias("failed_attempts"),
        "last_pickup")


def order_delivery_attempts(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per order with deliveries: attempts, failures, first pickup, first successful
    drop-off and minutes from order to success."""
    placed = orders.where(F.col("order_id").isNotNull()).select("order_id", "order_date")
    joined = _attempts_per_order(deliveries).join(placed, "order_id")
    return joined.select(
        "order_id", "attempts", "failures", "first_pickup", "success_at",
        X.minutes_between("order_date", "success_at").alias("minutes_to_success"))


def order_to_pickup_by_city(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per order city: orders with a pickup, mean and longest wait from placement to the
    first pickup, in minutes to 2 places."""
    first = deliveries.where(F.col("order_id").isNotNull() & F.col("pickup_time").isNotNull()
                             ).groupBy("order_id").agg(F.min("pickup_time").alias("_pickup"))
    placed = orders.where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "order_id", "order_date", "city")
    waits = placed.join(first, "order_id").select(
        "city", (F.unix_seconds("_pickup") - F.unix_seconds("order_date")).alias("_secs"))
    grouped = waits.groupBy("city").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("_secs").cast("decimal(20,0)")).alias("_sum"),
        F.max("_secs").alias("_max"))
    sixty = F.lit(60).cast("decimal(20,0)")
    return grouped.select(
        "city", "orders",
        F.round(F.col("_sum") / (F.col("orders").cast("decimal(20,0)") * sixty), 2)
        .cast("double").alias("avg_wait_mins"),
        F.round(F.col("_max").cast("decimal(20,0)") / sixty, 2).cast("double").alias("max_wait_mins"))


def approx_delivery_time_quantiles_by_zone(deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of successful delivery minutes per zone,
    from mergeable per-task quantile summaries (rank error ≤ n / accuracy)."""
    rows = deliveries.where(_is_success() & F.col("delivery_duration_mins").isNotNull())
    q = F.percentile_approx("delivery_duration_mins", [0.5, 0.9], accuracy)
    return rows.groupBy("zone").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "zone", "n", F.col("_q")[0].alias("p50_mins"), F.col("_q")[1].alias("p90_mins"))


def peak_deliveries_under_way(deliveries: DataFrame) -> DataFrame:
    """Per zone and pickup day: deliveries, the most under way at any instant, and when first.

    A delivery adds one at its pickup and takes one away at its end. The changes of each day are
    summed first; their running total over the days of a zone is what is still under way at
    midnight. Within a day, changes at the same second are combined before the running total, so
    a window holds a day's seconds at most, however many deliveries a zone has.
    """
    valid = deliveries.where("delivery_time > pickup_time")
    changes = valid.select("zone", F.explode(F.array(
        F.struct(F.col("pickup_time").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct(F.col("delivery_time").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started")))).alias("e"))
    instants = changes.groupBy("zone", X.calendar_day("e.at").alias("delivery_day"), F.col("e.at").alias("at")).agg(
        F.sum("e.change").alias("change"), F.sum("e.started").alias("started"))
    days_before = Window.partitionBy("zone").orderBy("delivery_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = instants.groupBy("zone", "delivery_day").agg(F.sum("change").alias("change")).select(
        "zone", "delivery_day", F.col("delivery_day").cast("timestamp").alias("at"),
        F.coalesce(F.sum("change").over(days_before), F.lit(0)).alias("change"), F.lit(0).cast("long").alias("started"))
    joined = instants.unionByName(carried).groupBy("zone", "delivery_day", "at").agg(
        F.sum("change").alias("change"), F.sum("started").alias("started"))
    so_far = Window.partitionBy("zone", "delivery_day").orderBy("at")
    running = joined.withColumn("running", F.sum("change").over(so_far))
    return running.groupBy("zone", "delivery_day").agg(
        F.sum("started").alias("deliveries"), F.max("running").alias("peak"),
        F.max_by("at", F.struct("running", -F.unix_micros("at"))).alias("peak_at")).where("deliveries > 0")
