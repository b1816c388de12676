"""Reading the raw (bronze-layout) feed tables stored as Parquet.

A root folder holds one ``<bronze table>.parquet`` per feed, each with the feed columns
plus ``_ingested_date`` and ``_source_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freshlake.specs import FEEDS


def read_raw_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One raw table from ``root``; the scan prunes columns and pushes filters."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def read_raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four raw feed tables, keyed by bronze table name."""
    return {f.bronze_table: read_raw_table(spark, root, f.bronze_table) for f in FEEDS}
