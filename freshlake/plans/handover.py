"""Data handed to others: changed orders for downstream systems, and a customer's own records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshlake.functions.expressions import MONEY
from freshlake.operators.cleansing import parse_orders, price_lines
from freshlake.plans.revenue import as_of_versions
from freshlake.sources.tables import FileSystem
from freshlake.specs import CUSTOMERS, LINEAGE_COLUMNS

RECORD_KINDS = ("profiles", "orders", "lines", "deliveries")
TASK_PEOPLE = 200  # people whose records one task writes
FILE_RECORDS = 1_000_000


def order_changes(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Per load date, the orders that it brought (``insert``) or changed (``update``) in silver.

    An order changes with a newer version of itself, and when late, corrected or moved lines alter
    its totals. Orders without an id are left out, and new lineage alone is no change.

    All load dates are worked out at once. A line's version adds its amounts to its order on the
    date when it becomes valid, and takes them back when the next one replaces it. What an order
    gets on one date is summed before the running totals, which then see at most one row per order
    and load date.
    """
    orders = parse_orders(as_of_versions(raw_orders, "order_id"))
    columns = [c for c in raw_orders.columns if c != "order_id" and c not in LINEAGE_COLUMNS]
    lines = price_lines(as_of_versions(raw_items, "item_id"))
    none = F.lit(0).cast(MONEY)
    amounts = [F.coalesce(c, none) for c in ("net_price", "discount_amount")]
    versions = orders.select("order_id", F.col("_from").alias("load_date"), F.struct(*columns).alias("_order"),
                             none.alias("_total"), none.alias("_discount"))
    no_order = F.lit(None).cast(versions.schema["_order"].dataType)
    added = lines.select("order_id", "_from", no_order, *amounts)
    taken = lines.where(F.col("_to").isNotNull()).select("order_id", "_to", no_order, *[-a for a in amounts])
    daily = versions.union(added).union(taken).where(F.col("order_id").isNotNull()).groupBy("order_id", "load_date").agg(
        F.max("_order").alias("_order"), F.sum("_total").alias("_total"), F.sum("_discount").alias("_discount"))

    by_date = Window.partitionBy("order_id").orderBy("load_date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = F.struct("_order.*", F.col("_total").try_cast(MONEY).alias("order_total"),
                     F.col("_discount").try_cast(MONEY).alias("total_discount"))
    states = daily.select(
        "order_id", "load_date", F.last("_order", ignorenulls=True).over(so_far).alias("_order"),
        F.sum("_total").over(so_far).alias("_total"), F.sum("_discount").over(so_far).alias("_discount"),
    ).where(F.col("_order").isNotNull()).select("order_id", "load_date", state.alias("_state"))
    compared = states.withColumn("_former", F.lag("_state").over(by_date))
    return compared.where(~F.col("_state").eqNullSafe(F.col("_former"))).select(
        "load_date", "order_id", F.when(F.col("_former").isNull(), "insert").otherwise("update").alias("change"), "_state.*")


def store_by_load_date(changes: DataFrame, path: str) -> DataFrame:
    """Store changes in a new folder with one sub-folder per load date, which can be read alone.
    Large dates are spread over several files."""
    changes.hint("rebalance", "load_date").write.partitionBy("load_date").parquet(path)
    return changes.sparkSession.read.schema(changes.schema).parquet(path).select(*changes.columns)


def export_customers(customer_ids: DataFrame, raw_customers: DataFrame, silver: dict[str, DataFrame],
                     path: str) -> DataFrame:
    """Write out all records of the customers who asked for theirs (column ``customer_id``).

    A new folder at ``path`` gets a sub-folder ``customer_id=<id>`` per person with records, to be
    handed over alone. In it, JSON lines hold the profiles in clear text (every version once), orders,
    order lines and deliveries, each with its ``kind``. Riders are other people and stay out.
    Spaces around customer ids don't matter, and blank or NULL ids ask for nothing.

    Returns the number of records written per request and kind.
    """
    spark = customer_ids.sparkSession
    asked = customer_ids.select(F.trim("customer_id").alias("_c")).where("_c <> ''").distinct()

    def theirs(rows: DataFrame) -> DataFrame:
        return rows.join(asked, F.trim(rows["customer_id"]) == F.col("_c"))

    profiles = theirs(raw_customers).withColumn("customer_id", F.col("_c")).select("_c", *CUSTOMERS.feed_columns).distinct()
    orders = theirs(silver["orders"])
    owners = orders.select("_c", "order_id")
    records = {"profiles": profiles, "orders": orders, "lines": silver["order_items"].join(owners, "order_id"),
               "deliveries": silver["delivery_logs"].drop("rider_id").join(owners, "order_id")}
    written = reduce(DataFrame.union, [
        rows.select(F.col("_c").alias("customer_id"), F.lit(kind).alias("kind"),
                    F.to_json(F.struct(F.lit(kind).alias("kind"), *[c for c in rows.columns if c != "_c" and c not in LINEAGE_COLUMNS]),
                              {"ignoreNullFields": "false"}).alias("value"))
        for kind, rows in records.items()]).persist()
    counts = written.groupBy("customer_id").agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in RECORD_KINDS], F.count(F.lit(1)).alias("_all")).checkpoint()
    # Most people have a small file, whose creation takes longer than its content, so tasks get equal
    # numbers of people. The records of one with very many are dealt to several files.
    many = counts.where(F.col("_all") > FILE_RECORDS).select(
        F.col("customer_id").alias("_id"), F.ceil(F.col("_all") / FILE_RECORDS).alias("_files"))
    file = F.coalesce(F.pmod(F.xxhash64("value"), F.col("_files")), F.lit(0))
    written.join(many, F.col("customer_id") == F.col("_id"), "left").withColumn("_file", file).repartition(
        counts.count() // TASK_PEOPLE + 1, "customer_id", "_file").select("customer_id", "value").write.partitionBy(
        "customer_id").text(path)
    written.unpersist()
    return asked.withColumnRenamed("_c", "customer_id").join(counts.drop("_all"), "customer_id", "left").na.fill(0)


def exported(spark: SparkSession, path: str) -> DataFrame:
    """The records of an export: ``value`` (JSON), ``customer_id`` and ``kind``."""
    schema = "value string, customer_id string"
    if FileSystem(spark, path).has_match(f"{path}/customer_id=*"):
        rows = spark.read.schema(schema).text(path)
    else:
        rows = spark.createDataFrame([], schema)
    return rows.withColumn("kind", F.get_json_object("value", "$.kind"))
