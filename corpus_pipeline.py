"""A training corpus from raw documents, stage by stage.

Each stage takes all documents that the one before kept and returns those it keeps; the last
one returns their token ids. ``run`` stores every stage's result as Parquet in the shared
folder of the cluster and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freshlake.llm import fertility, jobs, merge_dropout, mixing, secret_scan, simhash
from freshlake.llm.text import documents
from freshlake.session import new_work_dir


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are no running prose."""
    return fertility.keep_prose(docs, jobs.vocabulary_file(fertility.VOCABULARY))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_first(docs)


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets inside the texts."""
    return secret_scan.redact(docs)


def mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their target weights, and
    numbers the copies."""
    return mixing.mix_documents(docs, copy="copy")


def pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encodes the texts, each copy in its own way."""
    return merge_dropout.encode_documents(docs, jobs.vocabulary_file(jobs.PIECE_MODEL), jobs.DROPOUT_SEED, copy="copy")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("secret scans", secrets),
    ("source mixing", mixture),
    ("piece encoding", pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``tables_dir``."""
    docs, folder = documents(spark, tables_dir), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
