"""Entry points of (session, tables folder) → DataFrame for the text-preparation operators.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` marks
some of them as toxic; ``pages`` holds raw web pages. Vocabulary files are read from the folder
that the environment variable ``TOKENIZER_DIR`` names, which every executor must have.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlake.llm import (fertility, html_text, merge_dropout, mixing, quality_classifier, secret_scan, simhash,
                           token_files, toxicity)
from freshlake.llm.text import documents, whole_text

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
DROPOUT_SEED = 1


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and the verdict for every document."""
    return fertility.quality_report(documents(spark, tables_dir), vocabulary_file(fertility.VOCABULARY))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document. A third of the ids is held out: their labels are not
    learned from, so the scores can be judged on them."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix of all sources takes from every document."""
    return mixing.mix_words(documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the ids of all documents in Arrow files and checks them as read back."""
    return token_files.store_and_read(documents(spark, tables_dir), vocabulary_file(BYTE_TOKENIZER))


def varied_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as pieces under merge dropout, and whether they give the text back."""
    return merge_dropout.encode_documents(documents(spark, tables_dir), vocabulary_file(PIECE_MODEL), DROPOUT_SEED)


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.secret_report(documents(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near duplicates."""
    return simhash.near_duplicates(documents(spark, tables_dir).select("doc_id", whole_text().alias("text")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good text. A fifth of the ids is held out: their labels are
    not learned from, so the scores can be judged on them."""
    features = quality_classifier.measured(documents(spark, tables_dir))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    model = quality_classifier.fit(features, labels.where(~held_out & (F.col("quality") == 1)))
    return quality_classifier.score(features, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
