"""Order-dependent operators that stay distributed.

``global_position`` numbers rows in a total order without a single-partition window:
rows are range-partitioned on the sort key (Spark samples the key to pick bounds, so a
heavy key value is split across tasks), sorted within partitions, counted per partition,
and offset by the counts of the partitions before. Only one number per partition reaches
the driver-side plan, as a small broadcast table.

``consecutive_gaps`` finds per-key gaps between neighbouring timestamps in two levels:
neighbours inside one (key, day) bucket by a window over that bucket, then neighbours
across buckets from each bucket's first and last time. No window ever spans all of one
key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshlake.session import shared_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                    total: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total order ``order``, and
    optionally ``total``, the number of rows.

    ``order`` must be a total order (end it with a unique column) for positions to be
    deterministic. Range bounds come from a sample whose outcome depends on the order
    rows arrive in, so the numbered rows are checkpointed once (to the shared checkpoint
    folder) and both the per-partition counts and the final numbering read that copy.
    """
    shared_root(df.sparkSession)
    n_parts = partitions or max(df.sparkSession.sparkContext.defaultParallelism, 1)
    ranged = (df.repartitionByRange(n_parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint())
    ranged = ranged.withColumns({
        "_part": F.shiftright("_mid", _ROW_BITS),
        "_row": F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
    })
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so these windows run over a handful of rows.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    joined = ranged.join(F.broadcast(offsets), "_part")
    out = joined.withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_row") + F.lit(1))
    out = out.drop("_mid", "_part", "_row", "_offset")
    return out.withColumnRenamed("_total", total) if total else out.drop("_total")


def consecutive_gaps(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Per ``key``: ``n`` rows, ``first`` and ``last`` time, and ``max_gap_seconds``, the
    largest difference between neighbouring times (NULL with one row). NULL times are
    ignored."""
    rows = df.where(F.col(ts).isNotNull()).select(
        key, F.col(ts).alias("_t"), F.unix_seconds(F.col(ts)).alias("_s"),
        F.to_date(F.col(ts)).alias("_bucket"))
    within = Window.partitionBy(key, "_bucket").orderBy("_s")
    inner = (rows.withColumn("_gap", F.col("_s") - F.lag("_s").over(within))
             .groupBy(key, "_bucket")
             .agg(F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_first"),
                  F.max("_t").alias("_last"), F.min("_s").alias("_smin"),
                  F.max("_s").alias("_smax"), F.max("_gap").alias("_inner_gap")))
    # One row per key and day: a key has at most as many rows as there are days.
    across = Window.partitionBy(key).orderBy("_bucket")
    buckets = inner.withColumn("_cross_gap", F.col("_smin") - F.lag("_smax").over(across))
    return buckets.groupBy(key).agg(
        F.sum("_n").alias("n"),
        F.min("_first").alias("first"),
        F.max("_last").alias("last"),
        F.greatest(F.max("_inner_gap"), F.max("_cross_gap")).alias("max_gap_seconds"),
    )
