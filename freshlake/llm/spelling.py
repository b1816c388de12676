"""Spelling variants: words that differ by one inserted, deleted or replaced character.

Pairs are found by asymmetric chunks. A word is cut into two disjoint chunks; one edit leaves
one of them whole. The other word, as long or one character longer, is looked up by its
positional grams: those of a chunk's length at the places, moved by one at most, where the
chunk can stand after an edit. Endings such as "-ation" are common to very many words, so a
pair must also share half of the chunk that was edited, of which one half is whole as well.
Equal keys are joined, and the edit distance of each pair is verified.

A word's form is its near word with the most occurrences, if it has at least twice as many.
Following forms leads to the root. Occurrences double at each step, so the chains are short and
have no circles.

Null words don't count, and neither do short or rare ones (``MIN_LENGTH``, ``MIN_COUNT``). Rows
may repeat, as each is one occurrence; without rows there are no words. Case and accents
distinguish words; fold them before, if they should not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshlake.session import shared_root

MIN_LENGTH = 5
MIN_COUNT = 3
MORE_FREQUENT = 2  # how many times as frequent a form has to be


def count_words(occurrences: DataFrame) -> DataFrame:
    """(``word``, ``n``) of the words in ``occurrences`` (column ``word``) that are long and
    frequent enough."""
    return (occurrences.where(F.length("word") >= MIN_LENGTH).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT))


def _keys(size: Column) -> Column:
    """What is left of ``word`` on both sides of each half of a chunk, as places are counted in a
    word of ``size`` characters. Before the half, places are as in that word; behind it, they
    are counted from the end, and so moved by one if ``word`` is one longer."""
    middle = F.floor(size / 2)
    cuts = [F.lit(0), F.floor(middle / 2), middle, middle + F.floor((size - middle) / 2), size]
    return F.array(*[
        F.struct(F.lit(half).alias("half"), F.substring("word", F.lit(1), cuts[half].cast("int")).alias("before"),
                 F.right("word", (size - cuts[half + 1]).cast("int")).alias("after"))
        for half in range(4)])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (``a``, ``n_a``, ``b``, ``n_b``) of ``words`` (``word``, ``n``) at one edit, each pair
    once; ``a`` is the shorter one or the first in order."""
    size = F.length("word")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), size.alias("size"),
                          F.explode(_keys(size)).alias("key")).select("a", "n_a", "size", "key.*")
    grams = (words.select("word", "n", F.explode(F.array(size, size - 1)).alias("size"))
             .select(F.col("word").alias("b"), F.col("n").alias("n_b"), "size", F.explode(_keys(F.col("size"))).alias("key"))
             .select("b", "n_b", "size", "key.*"))
    found = chunks.join(grams, ["size", "half", "before", "after"])
    ordered = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    # A pair may share several keys.
    return (found.where(ordered & (F.levenshtein("a", "b", 1) == 1))
            .groupBy("a", "b").agg(F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``) for every row of ``forms`` (``word``, ``form``). Each round doubles
    the steps taken and is checkpointed, so that plans stay small."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        jump = roots.select(F.col("word").alias("at"), F.col("root").alias("to"))
        jumped = roots.join(jump, roots["root"] == jump["at"], "left").select(
            "word", F.coalesce("to", "root").alias("root"), F.col("to").isNotNull().alias("moved")).checkpoint()
        if jumped.where("moved").isEmpty():
            return jumped.select("word", "root")
        roots = jumped.select("word", "root")


def variant_forms(occurrences: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every counted word."""
    shared_root(occurrences.sparkSession)
    words = count_words(occurrences).checkpoint()
    pairs = near_words(words)
    each = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.col("n_b").alias("n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.col("n_a").alias("n")))).alias("near")).select("near.*")
    best = each.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("n"), "other")).alias("best"))
    most = -F.col("best.col1")
    is_form = most >= MORE_FREQUENT * F.col("n")
    known = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.other")).alias("form"), F.when(is_form, most).alias("form_n")).checkpoint()
    roots = follow_forms(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
