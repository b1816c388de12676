"""Text rules that the jobs share: what a word is, and null texts read as empty ones."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def word_count(text: str = "text") -> Column:
    """Words of a text as a long; 0 for null."""
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")


def documents(spark, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def portions(texts: list[str], characters: int = 2_000_000) -> Iterator[list[str]]:
    """The texts in order, in lists of about so many characters, to bound what a task holds."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= characters:
            yield held
            held, size = [], 0
    if held:
        yield held
