"""Near duplicates by SimHash, found through deletion variants.

A fingerprint of 64 bits is the majority vote of the hashes of a text's word shingles. Two
fingerprints within three bits of each other are linked, and linked documents form a group.

Finding the links: a fingerprint is cut into two segments of 32 bits. Of three differing
bits one segment has at most one, so both fingerprints share a variant of that segment with
one bit struck out. Every fingerprint is indexed under its 64 variants, equal variants are
joined and the distance of each pair is verified.

Large groups would make such a join quadratic. Equal fingerprints are therefore reduced to
one first, and fingerprints within two bits are linked without forming pairs: they share a
value that is at most one bit from either, and any two values around it are within two
bits. Only variants under which different groups of that first pass meet are then joined,
under a further byte of the other segment, which two of them must share too. No link is
lost by this, since inside a group all are connected already.

Null and empty texts have the fingerprint zero and are linked like any other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshlake.llm.components import components
from freshlake.session import shared_root

SHINGLE_WORDS = 3
MAX_DISTANCE = 3  # what two segments with one struck-out bit can find


def fingerprint_text(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer; letters A to Z are folded first."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    votes, block = np.zeros(64, dtype=np.int64), 1 << 16
    starts, last = starts[:n].tolist(), last[:n].tolist()
    for at in range(0, n, block):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[at:at + block], last[at:at + block], strict=True)],
                          dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * votes > n, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(``doc_id``, ``fp``) for every row."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", fingerprint("text").alias("fp"))


def _bit(position: str):
    return F.expr(f"shiftleft(1L, {position})")


def close_links(values: DataFrame) -> DataFrame:
    """Edges that connect all ``fp`` within two bits, by way of the values around them."""
    around = values.select("fp", F.explode(F.expr("sequence(-1, 63)")).alias("i")).select(
        "fp", F.when(F.col("i") < 0, F.col("fp")).otherwise(F.col("fp").bitwiseXOR(_bit("i"))).alias("centre"))
    # At most 65 values lie within one bit of a centre.
    return around.withColumn("a", F.min("fp").over(Window.partitionBy("centre"))).where("a < fp").select(
        "a", F.col("fp").alias("b"))


def far_links(groups: DataFrame) -> DataFrame:
    """Edges between ``fp`` of different ``root`` within ``MAX_DISTANCE`` bits."""
    variants = (
        groups.select("fp", "root", F.explode(F.expr("sequence(0, 63)")).alias("i"))
        .withColumn("segment", F.expr("CASE WHEN i < 32 THEN fp & 4294967295L ELSE shiftrightunsigned(fp, 32) END"))
        .withColumn("variant", F.expr("segment & ~shiftleft(1L, i % 32)"))
        .select("fp", "root", "i", "variant"))
    meeting = variants.groupBy("i", "variant").agg(F.min("root").alias("low"), F.max("root").alias("high")).where(
        "low < high").select("i", "variant")
    # The other segment has at most three differing bits, so one of its four bytes is equal.
    mixed = (variants.join(meeting, ["i", "variant"])
             .withColumn("other", F.expr("CASE WHEN i < 32 THEN shiftrightunsigned(fp, 32) ELSE fp & 4294967295L END"))
             .select("fp", "root", "i", "variant", F.explode(F.expr(
                 "transform(sequence(0, 3), k -> k * 256 + (shiftright(other, k * 8) & 255L))")).alias("byte")))
    other = mixed.select(F.col("fp").alias("b"), F.col("root").alias("b_root"), "i", "variant", "byte")
    return (mixed.join(other, ["i", "variant", "byte"])
            .where((F.col("root") < F.col("b_root"))
                   & (F.bit_count(F.col("fp").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE))
            .select(F.col("fp").alias("a"), "b").distinct())


def group_fingerprints(prints: DataFrame) -> DataFrame:
    """(``fp``, ``component_id``) for each distinct ``fp`` of (``doc_id``, ``fp``), with the
    smallest ``doc_id`` that links reach from it."""
    values = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    close = components(close_links(values))
    groups = values.join(close, values["fp"] == close["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")).checkpoint()
    linked = groups.select("fp", "root")
    far = far_links(linked)
    ends = far.join(linked, far["a"] == linked["fp"]).select(F.col("root").alias("a"), "b")
    ends = ends.join(linked, ends["b"] == linked["fp"]).select("a", F.col("root").alias("b"))
    merged = components(ends).withColumnRenamed("root", "top")
    final = groups.join(merged, groups["root"] == merged["node"], "left").select(
        "fp", "first_id", F.coalesce("top", groups["root"]).alias("root"))
    smallest = final.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return final.join(smallest, "root").select("fp", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    Repeated rows stay. A group without any ``doc_id`` has a null ``component_id``."""
    shared_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    groups = group_fingerprints(prints)
    return prints.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each group, that with its smallest ``doc_id``, with all columns. Rows
    without a ``doc_id`` cannot be told apart by it and stay, once for each text."""
    found = near_duplicates(docs, shingle_words)
    first = found.where(F.col("component_id") == F.col("doc_id")).select("doc_id").distinct()
    named = docs.where("doc_id IS NOT NULL").join(first, "doc_id", "left_semi")
    return named.unionByName(docs.where("doc_id IS NULL")).dropDuplicates(["doc_id", "text"]).select(docs.columns)
