"""Auditing a keyed upsert before (or after) it is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlake.specs import LINEAGE_COLUMNS


def upsert_changes(target: DataFrame, source: DataFrame, key: str, table_name: str) -> DataFrame:
    """One row: source keys that would be inserted, matched keys whose non-lineage
    columns change or stay equal (NULL equal to NULL), and target keys kept as they are.

    A single null-safe full outer join on the key; both sides are one row per key.
    """
    compared = [c for c in target.columns if c != key and c not in LINEAGE_COLUMNS]
    t = target.select(F.col(key).alias("_tk"), F.lit(True).alias("_in_t"),
                      *[F.col(c).alias(f"t_{c}") for c in compared])
    s = source.select(F.col(key).alias("_sk"), F.lit(True).alias("_in_s"),
                      *[F.col(c).alias(f"s_{c}") for c in compared])
    joined = t.join(s, t["_tk"].eqNullSafe(s["_sk"]), "full_outer")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"t_{c}").eqNullSafe(F.col(f"s_{c}"))
    in_t, in_s = F.col("_in_t").isNotNull(), F.col("_in_s").isNotNull()
    return joined.agg(
        F.count_if(in_s & ~in_t).alias("inserted"),
        F.count_if(in_s & in_t & ~same).alias("changed"),
        F.count_if(in_s & in_t & same).alias("unchanged"),
        F.count_if(in_t & ~in_s).alias("kept"),
    ).select(F.lit(table_name).alias("table_name"), "inserted", "changed", "unchanged", "kept")
