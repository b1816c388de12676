"""Mixing sources to target weights along a low-discrepancy schedule.

Targets: every source has a weight and a size in words. The mix holds ``total_share`` of all
words, divided by weight, where no source is repeated more than ``max_repeats`` times; what
it may not take goes to the others by weight.

Schedule: the mix is a row of slots of equal size. Slot k gets the k-th point of the
golden-ratio sequence, taken as an integer lattice (k times the golden section of the number
of slots, modulo that number), which passes every point once. The points are divided among
the sources by cumulative target, so each source gets exactly its slots, evenly spread over
any stretch of the mix. A source's slots are ranked in order and joined to its blocks, which
are cut from its shuffled documents laid end to end, and over again when it is repeated.

Ranks and offsets are summed in two levels (stretches of about the square root of the rows,
then rows inside a stretch), so that a source with most of the rows fills no single task.

Null texts have size 0 and are never taken; a null source is a source of its own, last in
order. Repeated rows count each for itself. An empty table gives an empty mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshlake.llm.text import word_count
from freshlake.session import shared_root

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0
BLOCK_WORDS = 1024


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` words to (``source``, ``source_size``), one row for each source.

    Sources in order of their name take the weights in turn. They are filled in order of the
    level (words for each unit of weight) at which they reach their limit; the level at which
    the rest is used up holds for all that have not."""
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_level", F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    # One row for each source.
    filled = (sizes
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
              .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
              .withColumn("limit_level", F.col("most") / F.col("weight"))
              .withColumn("rest", F.sum("source_size").over(every) * F.lit(float(total_share))
                          - F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("open_weight", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", F.max(F.when(F.col("rest") / F.col("open_weight") <= F.col("limit_level"),
                                                F.col("rest") / F.col("open_weight"))).over(every)))
    return filled.select("source", "source_size", F.least(
        "most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"))


def source_key() -> Column:
    """The source as a key without nulls."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def lay_out(sized: DataFrame, targets: DataFrame, stretches: int) -> DataFrame:
    """Lays the shuffled documents of each source end to end: adds ``start``, the word at
    which a document begins there, its ``key``, ``source_size`` and ``target``."""
    order = F.xxhash64(F.lit("mix"), "doc_id", "size")
    placed = sized.withColumns({"key": source_key(), "shuffled": order,
                                "stretch": F.pmod(order, F.lit(stretches))})
    offsets = (placed.groupBy("key", "stretch").agg(F.sum("size").alias("words"))
               .withColumn("before", F.sum("words").over(Window.partitionBy("key").orderBy("stretch")) - F.col("words"))
               .join(targets.select(source_key().alias("key"), "source_size", "target"), "key")
               .select("key", "stretch", "before", "source_size", "target"))
    inside = Window.partitionBy("key", "stretch").orderBy("shuffled", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    return (placed.withColumn("upto", F.sum("size").over(inside)).join(offsets, ["key", "stretch"])
            .withColumn("start", F.col("before") + F.col("upto") - F.col("size"))
            .drop("stretch", "shuffled", "upto", "before"))


def golden_step(total: int) -> int:
    """The step near the golden section of ``total`` whose multiples pass all points most
    evenly: that with the smallest partial quotients of ``step / total``."""
    def unevenness(step: int) -> int:
        a, b, quotients = total, step, 0
        while b:
            quotients += a // b
            a, b = b, a % b
        return quotients

    middle = round(total * (math.sqrt(5) - 1) / 2)
    near = range(max(1, middle - 50), min(total, middle + 50) + 1)
    return min((s for s in near if math.gcd(s, total) == 1), key=lambda s: (unevenness(s), abs(s - middle)), default=1)


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(``key``, ``rank``, ``slot``): the source of each slot, and which of the source's
    blocks stands there, counted from 0."""
    places = targets.select("source", source_key().alias("key"),
                            F.ceil(F.round("target") / block_words).alias("n")).where("n > 0")
    total = places.agg(F.sum("n")).first()[0] or 1
    step = golden_step(total)
    back = pow(step, -1, total) if total > 1 else 0
    stretch = math.isqrt(total)
    first = F.sum("n").over(Window.orderBy(F.col("source").asc_nulls_last())) - F.col("n")  # a row for each source
    points = (places.withColumn("first", first)
              .select("key", "first", "n", F.explode(F.expr(f"sequence(0L, (n - 1) DIV {stretch})")).alias("part"))
              .repartition("key", "part")
              .select("key", F.explode(F.expr(
                  f"sequence(first + part * {stretch}, first + least(n, (part + 1) * {stretch}) - 1)")).alias("point")))
    # The slot that has this point. Decimals, as the product may not fit a long.
    slot = (F.col("point").cast("decimal(19,0)") * F.lit(back).cast("decimal(19,0)")) % F.lit(total).cast("decimal(19,0)")
    slots = points.withColumn("slot", slot.cast("long")).withColumn("stretch", F.expr(f"slot DIV {stretch}"))
    before = slots.groupBy("key", "stretch").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("key").orderBy("stretch")) - F.col("count"))
    nth = F.row_number().over(Window.partitionBy("key", "stretch").orderBy("slot"))
    return slots.withColumn("nth", nth).join(before, ["key", "stretch"]).select(
        "key", (F.col("before") + F.col("nth") - 1).alias("rank"), "slot")


def mix_words(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``, the words
    that the mix takes from the document with repeats, and ``first_slot``, the place in the mix
    where they first stand (null if none are taken), for every row."""
    shared_root(docs.sparkSession)
    sized = docs.select("doc_id", "source", word_count().alias("size")).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))).checkpoint()
    laid = lay_out(sized, targets, max(1, math.isqrt(sized.count())))
    # Where the document lies in the source's row when that is repeated, up to the target.
    again = F.expr("sequence(0L, greatest(0L, CAST(ceil(target / source_size) AS LONG) - 1))")
    pieces = (laid.where("size > 0").withColumn("again", F.explode(again))
              .withColumn("low", F.expr("start + again * source_size"))
              .withColumn("high", F.expr("least(low + size, CAST(round(target) AS LONG))"))
              .withColumn("rank", F.explode_outer(F.expr(
                  f"CASE WHEN low < high THEN sequence(low DIV {block_words}, (high - 1) DIV {block_words}) END")))
              .withColumn("words", F.expr(f"least(high, (rank + 1) * {block_words}) - greatest(low, rank * {block_words})")))
    taken = (pieces.join(schedule(targets, block_words), ["key", "rank"], "left")
             .groupBy("key", "start", "doc_id", "source", "size", "source_size", "target")
             .agg(F.sum(F.when(F.col("slot").isNotNull(), F.col("words")).otherwise(0)).alias("taken"),
                  F.min("slot").alias("first_slot")))
    columns = ["doc_id", "source", "size", "source_size", "target", "taken", "first_slot"]
    untaken = {"taken": F.lit(0).cast("long"), "first_slot": F.lit(None).cast("long")}
    return taken.select(columns).union(laid.where("size = 0").withColumns(untaken).select(columns))


def mix_documents(docs: DataFrame, block_words: int = BLOCK_WORDS, copy: str | None = None,
                  slot: str | None = None) -> DataFrame:
    """The mix as whole documents with the columns of ``docs``: a document is repeated, left
    out or taken once, as the target of its source says. The middle of a document decides
    which slot it belongs to. Rows are in the order of their slots, within partitions and from one
    to the next, so every stretch of the stored mix has each source near its share. Columns named
    ``copy`` and ``slot`` are added on request: the number of the copy, from 0, and the slot."""
    spark = docs.sparkSession
    shared_root(spark)
    sized = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source", word_count().alias("size")).where("size > 0")
    sizes = docs.groupBy("source").agg(F.sum(word_count()).alias("source_size"))
    targets = source_targets(sizes).checkpoint()
    laid = lay_out(sized, targets, max(1, math.isqrt(docs.count())))
    again = F.expr("sequence(0L, greatest(0L, CAST(ceil(target / source_size) AS LONG) - 1))")
    slots = schedule(targets, block_words)
    mixed = (laid.withColumn("again", F.explode(again))
             .withColumn("middle", F.expr("start + again * source_size + size DIV 2"))
             .where("middle < round(target)")
             .withColumn("rank", F.expr(f"middle DIV {block_words}"))
             .join(slots, ["key", "rank"]))
    # Slots are numbered without gaps, so equal ranges of them need no sampling of the texts.
    total = targets.select(F.sum(F.ceil(F.round("target") / block_words))).first()[0] or 1
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (mixed.repartitionById(parts, F.least(F.lit(parts - 1), F.floor(F.col("slot") * parts / total)).cast("int"))
            .sortWithinPartitions("slot", "middle")
            .select("doc.*", *([F.col("again").alias(copy)] if copy else []), *([F.col("slot").alias(slot)] if slot else [])))
