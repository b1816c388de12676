"""Customer analytics over silver customers and orders.

Orders link to customers by exact ``customer_id``. Per-customer facts are aggregated
from orders before any join, so the heavy corporate account and the guest (NULL) group
shuffle as one partial aggregate per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlake.functions import expressions as X
from freshlake.operators.ordering import consecutive_gaps, global_position
from freshlake.plans.reports import DELIVERED, filter_status, spend_by_customer

RFM_REFERENCE_DATE = dt.date(2024, 4, 1)


def _delivered_dated(orders: DataFrame) -> DataFrame:
    return filter_status(orders, DELIVERED).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def customer_first_last_order(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per ordering customer: first and latest delivered order, count, tenure in days and
    whether the id is a known silver customer."""
    per = _delivered_dated(orders).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count("order_id").alias("delivered_orders"),
    )
    known = customers.select("customer_id", F.lit(True).alias("_known")).where(
        F.col("customer_id").isNotNull())
    return per.join(known, "customer_id", "left").select(
        "customer_id", "first_order", "last_order", "delivered_orders",
        F.datediff(F.to_date("last_order"), F.to_date("first_order")).alias("tenure_days"),
        F.coalesce("_known", F.lit(False)).alias("known"),
    )


def customer_order_gaps(orders: DataFrame) -> DataFrame:
    """For customers with two or more delivered orders: mean and longest gap between
    consecutive orders, in days to 2 places."""
    gaps = consecutive_gaps(_delivered_dated(orders), "customer_id", "order_date")
    repeat = gaps.where(F.col("n") >= 2)
    span = F.unix_seconds("last") - F.unix_seconds("first")
    return repeat.select(
        "customer_id",
        F.col("n").alias("orders"),
        F.round(span.cast("decimal(20,0)") / F.lit(86400) / (F.col("n") - 1).cast("decimal(20,0)"), 2)
        .cast("double").alias("avg_gap_days"),
        F.round(F.col("max_gap_seconds").cast("decimal(20,0)") / F.lit(86400), 2)
        .cast("double").alias("max_gap_days"),
    )


def _delivered_counts(orders: DataFrame) -> DataFrame:
    return filter_status(orders, DELIVERED).where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id").agg(F.count(F.lit(1)).alias("_n"))


def repeat_purchase_rate_by_city(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer home city: registered customers, buyers and repeat buyers."""
    known = customers.where(F.col("customer_id").isNotNull()).select("customer_id", "city")
    joined = known.join(_delivered_counts(orders), "customer_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    grouped = joined.groupBy("city").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(n >= 1).alias("buyers"),
        F.count_if(n >= 2).alias("repeaters"),
    )
    return grouped.withColumn("repeat_rate", X.exact_ratio("repeaters", "buyers", 4))


def _month_index(c) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def signup_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per registration-month cohort and month offset: customers with a delivered order
    in that month, against the cohort size."""
    cohort = customers.where(F.col("customer_id").isNotNull() & F.col("registered_on").isNotNull()
                             ).select("customer_id",
                                      F.trunc("registered_on", "month").alias("cohort_month"))
    # One row per customer and order month before the join: repeat orders collapse.
    active = filter_status(orders, DELIVERED).where(
        F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()
    ).select("customer_id", F.trunc(F.to_date("order_date"), "month").alias("_m")).distinct()
    joined = active.join(cohort, "customer_id")
    offset = (_month_index(F.col("_m")) - _month_index(F.col("cohort_month"))).cast("int")
    counts = joined.groupBy("cohort_month", offset.alias("month_offset")).agg(
        F.count_distinct("customer_id").alias("active_customers"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").withColumn(
        "retention", X.exact_ratio("active_customers", "cohort_size", 4))


def customer_rfm_scores(orders: DataFrame, customers: DataFrame,
                        reference_date: dt.date = RFM_REFERENCE_DATE) -> DataFrame:
    """Recency, frequency and monetary quintile scores (1–5) for buying customers.

    Each score is ``1 + floor(5 (p − 1) / n)`` for the customer's position ``p`` in a
    total order, found with :func:`global_position` (no single-partition window).
    """
    base = spend_by_customer(orders, customers).where(
        (F.col("order_count") >= 1) & F.col("last_order_date").isNotNull()
    ).select(
        "customer_id",
        F.datediff(F.lit(reference_date), F.to_date("last_order_date")).alias("recency_days"),
        F.col("order_count").alias("frequency"),
        F.col("total_spend").alias("monetary"),
    )
    cid = F.col("customer_id").asc()
    scored = global_position(base, [F.col("recency_days").desc(), cid], "_pr", total="_rows")
    scored = global_position(scored, [F.col("frequency").asc(), cid], "_pf")
    scored = global_position(scored, [F.col("monetary").asc(), cid], "_pm")

    def score(p: str) -> F.Column:
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(p) - 1) / F.col("_rows"))).cast("int")

    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        score("_pr").alias("r_score"), score("_pf").alias("f_score"), score("_pm").alias("m_score"),
    ).withColumn("segment", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                     F.col("m_score").cast("string")))


def contact_digest_collisions(customers: DataFrame) -> DataFrame:
    """Email and phone digests held by two or more distinct customers, with the ids."""
    def kind(column: str) -> DataFrame:
        rows = customers.where(F.col(column).isNotNull() & F.col("customer_id").isNotNull())
        # Deduplicate (digest, id) first: the set aggregate then sees each id once.
        pairs = rows.select(F.col(column).alias("digest"), "customer_id").distinct()
        grouped = pairs.groupBy("digest").agg(
            F.count(F.lit(1)).alias("customers"),
            F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
        return grouped.where(F.col("customers") >= 2).select(
            F.lit(column).alias("kind"), "digest", "customers", "customer_ids")
    return kind("email").unionByName(kind("phone"))


def contact_clear_text_check(customers: DataFrame, summary: DataFrame) -> DataFrame:
    """Per table and contact column: rows, NULLs, proper digests, and clear text left
    (which must be 0)."""
    def profile(df: DataFrame, table: str) -> DataFrame:
        aggs = []
        for c in ("email", "phone"):
            aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}_nulls"),
                     F.count_if(F.col(c).rlike(X.DIGEST_PATTERN)).alias(f"{c}_digests")]
        wide = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
        cols = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_nulls").alias("nulls"),
                         F.col(f"{c}_digests").alias("digests")) for c in ("email", "phone")]
        return wide.select(F.lit(table).alias("table_name"), "rows",
                           F.explode(F.array(*cols)).alias("_c")).select(
            "table_name", "_c.column_name", "rows", "_c.nulls", "_c.digests",
            (F.col("rows") - F.col("_c.nulls") - F.col("_c.digests")).alias("clear_text"))
    return profile(customers, "customers").unionByName(profile(summary, "customer_summary"))
