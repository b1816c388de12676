"""Alerts for orders that no rider has picked up in time, from the streaming feeds.

Rows of both feeds arrive up to some days late, so an alert is raised once no row that could
still prevent it may arrive. Orders and pickups of one order id that lie close together form a
session, which Spark keeps as state until the watermarks of both feeds have passed its end, and
then forgets. Alerts go to a file sink, which writes each of them once, restarts included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freshlake.functions import expressions as X
from freshlake.session import ensure_utc
from freshlake.specs import DELIVERIES, INGESTED_DATE, ORDERS
from freshlake.streaming.maintain import raw_stream

ALERTS = "order_id string, order_date timestamp, city string"


def _on_time(events: DataFrame, late_days: int) -> DataFrame:
    """Rows with an order id and a time that were loaded in the ``late_days`` days after it.

    Their watermark lags by one day more, as a load date holds times of its whole day, so none of
    them is ever too late for the state."""
    age = F.datediff(INGESTED_DATE, F.to_date("at"))
    kept = events.where(F.col("order_id").isNotNull() & age.between(0, late_days)).drop(INGESTED_DATE)
    return kept.withWatermark("at", f"{late_days + 1} days")


def unpicked_orders(orders: DataFrame, deliveries: DataFrame, wait_minutes: int = 30, late_days: int = 7,
                    apart: str = "1 day") -> DataFrame:
    """Orders without a pickup from the time of the order to ``wait_minutes`` later: ``order_id``,
    ``order_date`` and ``city``, once per id and time.

    Takes raw rows with load dates, as streams or tables. Copies and versions of an order count
    once. A cancelled version leaves out all orders of its id whose times are less than ``apart``
    from it, or from one another in between. Rows without an id or a readable time, or loaded before
    that day or over ``late_days`` after it, are ignored.
    """
    placed = orders.select("order_id", X.parse_timestamp("order_date").alias("at"), "city", INGESTED_DATE,
                           F.coalesce(F.col("status") == "cancelled", F.lit(False)).alias("cancelled"), F.lit(True).alias("placed"))
    picked = deliveries.select("order_id", X.parse_timestamp_fallback("pickup_time").alias("at"),
                               F.lit(None).cast("string").alias("city"), INGESTED_DATE,
                               F.lit(False).alias("cancelled"), F.lit(False).alias("placed"))
    events = _on_time(placed, late_days).unionByName(_on_time(picked, late_days))
    sessions = events.groupBy("order_id", F.session_window("at", apart)).agg(
        F.max("cancelled").alias("cancelled"),
        F.collect_set(F.when(F.col("placed"), F.struct("at", "city"))).alias("orders"),
        F.collect_set(F.when(~F.col("placed"), F.col("at"))).alias("pickups"))
    limit = F.make_dt_interval(mins=F.lit(wait_minutes))
    times = F.array_distinct(F.transform("orders", lambda o: o["at"]))
    waiting = F.filter(times, lambda t: ~F.exists("pickups", lambda p: (p >= t) & (p <= t + limit)))
    alerts = sessions.where(~F.col("cancelled")).select("order_id", "orders", F.explode(waiting).alias("order_date"))
    cities = F.transform(F.filter("orders", lambda o: o["at"] == F.col("order_date")), lambda o: o["city"])
    return alerts.select("order_id", "order_date", F.array_max(cities).alias("city"))


def start_alerts(spark: SparkSession, orders_folder: str, deliveries_folder: str, alerts_folder: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, **rules) -> StreamingQuery:
    """Append the alerts of :func:`unpicked_orders` to ``alerts_folder``, for all rows that have
    arrived in the two folders; then the query ends. Call it again after each arrival.

    An alert waits for both feeds: while one of them stands still, none is raised."""
    ensure_utc(spark)
    alerts = unpicked_orders(raw_stream(spark, orders_folder, ORDERS, max_files_per_trigger),
                             raw_stream(spark, deliveries_folder, DELIVERIES, max_files_per_trigger), **rules)
    return (alerts.writeStream.format("parquet").option("path", alerts_folder).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def read_alerts(spark: SparkSession, alerts_folder: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(ALERTS).parquet(alerts_folder)
