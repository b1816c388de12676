"""Data-quality reports over raw feeds and silver tables.

Profiles are computed as one wide aggregate per table (every column measured in a single
pass) and then unpivoted, instead of one job per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshlake.functions import expressions as X
from freshlake.specs import CUSTOMERS, DELIVERIES, FEEDS, INGESTED_DATE, ORDER_ITEMS, ORDERS, FeedSpec

# Empty or only white space, Unicode white space included.
BLANK_PATTERN = r"(?U)^\s*$"

# Raw columns the silver step converts, with the rule that turns a bad value into NULL.
CONVERSIONS = {
    ("raw_orders", "order_date"): X.parse_timestamp,
    ("raw_customers", "registered_on"): X.parse_date,
    ("raw_delivery_logs", "pickup_time"): X.parse_timestamp_fallback,
    ("raw_delivery_logs", "delivery_time"): X.parse_timestamp_fallback,
    ("raw_order_items", "unit_price"): X.to_money,
    ("raw_order_items", "discount_pct"): X.to_percent,
    ("raw_delivery_logs", "distance_km"): X.to_money,
}


def _profile_feed(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    aggs, cols = [], []
    for i, field in enumerate(spec.schema.fields):
        c = F.col(field.name)
        blanks = (F.count_if(c.rlike(BLANK_PATTERN)) if isinstance(field.dataType, T.StringType)
                  else F.lit(0).cast("bigint"))
        convert = CONVERSIONS.get((spec.bronze_table, field.name))
        invalid = (F.count_if(c.isNotNull() & convert(c).isNull()) if convert
                   else F.lit(0).cast("bigint"))
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"), blanks.alias(f"b{i}"), invalid.alias(f"i{i}")]
        cols.append(F.struct(F.lit(field.name).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                             F.col(f"b{i}").alias("blanks"), F.col(f"i{i}").alias("invalid")))
    wide = raw.groupBy(F.col(INGESTED_DATE).alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"), *aggs)
    return wide.select(F.lit(spec.bronze_table).alias("table_name"), "load_date", "rows",
                       F.explode(F.array(*cols)).alias("_c")).select(
        "table_name", "_c.column_name", "load_date", "rows", "_c.nulls", "_c.blanks", "_c.invalid")


def feed_quality_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table, feed column and load date: rows, NULLs, blanks and values the
    silver step cannot convert. Every row counts, copies included."""
    out = None
    for spec in FEEDS:
        part = _profile_feed(raw[spec.bronze_table], spec)
        out = part if out is None else out.unionByName(part)
    return out


def _reasons(rules: dict[str, Column]) -> Column:
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(rules.items())])
    return F.array_sort(F.array_distinct(F.array_compact(flagged)))


def _rules(table: str) -> tuple[str, dict[str, Column]]:
    c = F.col
    if table == ORDERS.silver_table:
        return ORDERS.key, {
            "null_key": c("order_id").isNull(),
            "bad_order_time": c("order_date").isNull(),
            "bad_status": ~F.coalesce(c("status").isin("delivered", "returned", "cancelled",
                                                       "pending"), F.lit(False)),
        }
    if table == ORDER_ITEMS.silver_table:
        return ORDER_ITEMS.key, {
            "null_key": c("item_id").isNull(),
            "bad_qty": c("qty").isNull() | (c("qty") <= 0),
            "bad_price": c("unit_price").isNull() | (c("unit_price") <= 0),
            "bad_discount": c("discount_pct").isNull() | (c("discount_pct") < 0)
                            | (c("discount_pct") > 100),
            "no_net_price": c("net_price").isNull(),
        }
    if table == DELIVERIES.silver_table:
        return DELIVERIES.key, {
            "null_key": c("delivery_id").isNull(),
            "bad_pickup": c("pickup_time").isNull(),
            "bad_status": ~F.coalesce(c("status").isin("success", "failed"), F.lit(False)),
            "missing_end": F.coalesce((c("status") == "success") & c("delivery_time").isNull(),
                                      F.lit(False)),
            "negative_duration": F.coalesce(c("delivery_duration_mins") < 0, F.lit(False)),
        }
    if table == CUSTOMERS.silver_table:
        return CUSTOMERS.key, {
            "null_key": c("customer_id").isNull(),
            "bad_registration": c("registered_on").isNull(),
        }
    raise KeyError(table)


def split_valid(silver: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined rows with ``reasons``) of one silver table."""
    _, rules = _rules(table)
    tagged = silver.withColumn("reasons", _reasons(rules))
    bad = F.size("reasons") > 0
    return tagged.where(~bad).drop("reasons"), tagged.where(bad)


def store_split(silver: dict[str, DataFrame], folder: str) -> DataFrame:
    """Writes the accepted rows of each silver table to ``folder/accepted/<table>`` and the
    others, with their reasons, to ``folder/quarantine/<table>``; returns the broken rules
    of the quarantined rows as stored."""
    spark = silver[ORDERS.silver_table].sparkSession
    out = []
    for table, rows in silver.items():
        rows = rows.checkpoint()
        for kind, part in zip(("accepted", "quarantine"), split_valid(rows, table)):
            part.write.parquet(f"{folder}/{kind}/{table}")
        out.append(spark.read.parquet(f"{folder}/quarantine/{table}").select(
            F.lit(table).alias("table_name"), F.col(_rules(table)[0]).alias("key_value"), "reasons"))
    return reduce(DataFrame.unionByName, out)


def orphan_reference_report(silver: dict[str, DataFrame]) -> DataFrame:
    """Silver rows referring to an order or customer that silver does not hold."""
    orders, customers = silver["orders"], silver["customers"]

    def orphans(df: DataFrame, kind: str, own: str, ref: str, target: DataFrame, target_key: str):
        refs = df.where(F.col(ref).isNotNull()).select(F.col(own).alias("ref_key"),
                                                       F.col(ref).alias("missing_id"))
        keys = target.select(F.col(target_key).alias("missing_id"))
        return refs.join(keys, "missing_id", "left_anti").select(
            F.lit(kind).alias("kind"), "ref_key", "missing_id")

    return (orphans(silver["order_items"], "item_without_order", "item_id", "order_id", orders, "order_id")
            .unionByName(orphans(silver["delivery_logs"], "delivery_without_order", "delivery_id",
                                 "order_id", orders, "order_id"))
            .unionByName(orphans(orders, "order_without_customer", "order_id", "customer_id",
                                 customers, "customer_id")))


def duplicate_key_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Keys delivered more than once per raw feed: copies, distinct versions (feed
    columns only, NULL equal to NULL) and the load dates involved.

    Two-level aggregate: rows collapse to one per (key, version) map-side, then to one per
    key, so a key repeated many times never needs its rows in one place.
    """
    out = None
    for spec in FEEDS:
        df = raw[spec.bronze_table].where(F.col(spec.key).isNotNull())
        per_version = df.groupBy(F.col(spec.key).alias("key_value"),
                                 F.struct(*spec.feed_columns).alias("_content")).agg(
            F.count(F.lit(1)).alias("_copies"),
            F.min(INGESTED_DATE).alias("_first"), F.max(INGESTED_DATE).alias("_last"))
        per_key = per_version.groupBy("key_value").agg(
            F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("versions"),
            F.min("_first").alias("first_loaded"), F.max("_last").alias("last_loaded"))
        dates = df.select(F.col(spec.key).alias("key_value"), INGESTED_DATE).distinct().groupBy(
            "key_value").agg(F.count(F.lit(1)).alias("load_dates"))
        part = per_key.where(F.col("copies") >= 2).join(dates, "key_value").select(
            F.lit(spec.bronze_table).alias("table_name"), "key_value", "copies", "versions",
            "load_dates", "first_loaded", "last_loaded")
        out = part if out is None else out.unionByName(part)
    return out


def order_status_changes(raw_orders: DataFrame) -> DataFrame:
    """How order status changed between successive versions across feed files.

    Copies of a row change nothing, so they are combined before the versions of an order meet."""
    rows = raw_orders.where(F.col("order_id").isNotNull()).select("order_id", "_source_file", INGESTED_DATE, "status").distinct()
    w = Window.partitionBy("order_id").orderBy("_source_file", INGESTED_DATE,
                                               F.col("status").asc_nulls_first())
    prev = F.lag("status").over(w)
    first = F.row_number().over(w) == 1
    marked = rows.select("order_id", "status", prev.alias("from_status"), first.alias("_first"))
    changes = marked.where(~F.col("_first") & ~F.col("status").eqNullSafe(F.col("from_status")))
    return changes.groupBy("from_status", F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("order_id").alias("orders"))


def late_arrival_report(raw: dict[str, DataFrame], silver_orders: DataFrame) -> DataFrame:
    """Days between each event row's business date and its load date, per feed."""
    orders = raw[ORDERS.bronze_table].select(
        F.lit(ORDERS.bronze_table).alias("table_name"),
        F.datediff(INGESTED_DATE, X.calendar_day(X.parse_timestamp("order_date"))).alias("lag_days"))
    deliveries = raw[DELIVERIES.bronze_table].select(
        F.lit(DELIVERIES.bronze_table).alias("table_name"),
        F.datediff(INGESTED_DATE, X.calendar_day(X.parse_timestamp_fallback("pickup_time")))
        .alias("lag_days"))
    order_days = silver_orders.where(F.col("order_id").isNotNull()).select(
        "order_id", X.calendar_day("order_date").alias("_day"))
    items = raw[ORDER_ITEMS.bronze_table].select("order_id", INGESTED_DATE).join(
        order_days, "order_id", "left").select(
        F.lit(ORDER_ITEMS.bronze_table).alias("table_name"),
        F.datediff(INGESTED_DATE, "_day").alias("lag_days"))
    return orders.unionByName(items).unionByName(deliveries).groupBy("table_name", "lag_days").agg(
        F.count(F.lit(1)).alias("rows"))
