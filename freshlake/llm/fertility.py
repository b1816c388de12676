"""Quality rules from tokeniser fertility.

Running prose breaks into few tokens of a public vocabulary; shouting, symbol noise and
tables of fragments break into many, and repeated filler draws on very few distinct ones.
The measures are characters per token, the share of tokens that hold only a part of a
character (byte fallback), the entropy of the token counts, and the share of the most
frequent token without a letter or digit, which shows the separators of a table however many
different words stand between them. A text is rejected when a
measure leaves the band of its language, or of its main script where the language is
unknown. Texts of under 50 words, or with over half of their words in repeated three-word
windows, are rejected before that.

Null and empty texts have zero counts and are rejected for their length. Repeated rows are
measured one by one and get equal verdicts.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SYMBOLS = "#*$%&|<>"
SPACES = "\t\n\x0b\x0c\r "
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# A mark that makes up more than this share of all tokens separates fragments, not clauses.
MAX_SEPARATOR_SHARE = 0.125

# Least and most characters per token, most byte fallback, least entropy in bits.
BANDS = {
    "en": (2.20, 8.0, 0.10, 5.3),
    "de": (2.35, 8.0, 0.15, 5.3),
    "es": (2.15, 8.0, 0.15, 5.3),
    "fr": (2.05, 8.0, 0.15, 5.3),
    "Latin": (2.00, 8.0, 0.20, 5.2),
    "Greek and Cyrillic": (1.00, 8.0, 0.50, 5.0),
    "East Asian": (0.35, 4.0, 0.80, 4.5),
    "other": (0.35, 8.0, 0.90, 4.5),
}

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_tokens long, chars_per_token double, byte_fallback double, token_entropy double, "
            "separator_share double, base_failed boolean, kept boolean")


@lru_cache(maxsize=4)
def _vocabulary(path: str):
    """The encoder, and for each id whether its bytes are only a part of a character, and
    whether it is made of whole characters without a letter or digit."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    partial = np.zeros(max(ranks.values()) + 1, dtype=bool)
    mark = np.zeros_like(partial)
    for token, rank in ranks.items():
        partial[rank] = "�" in token.decode("utf-8", "replace") and token != "�".encode()
        mark[rank] = not partial[rank] and not any(map(str.isalnum, token.decode("utf-8", "replace")))
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={}), partial, mark


def main_script(text: str) -> str:
    """The script of most letters outside ASCII, if they outnumber the ASCII characters."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    counts = {
        "Latin": np.count_nonzero(points < 0x370),
        "Greek and Cyrillic": np.count_nonzero((points >= 0x370) & (points < 0x530)),
        "East Asian": np.count_nonzero(((points >= 0x2E80) & (points < 0xD7B0)) | (points >= 0x20000)),
    }
    counts["other"] = len(points) - sum(counts.values())
    return max(counts, key=counts.get)


def repeated_window_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    if len(words) < 4:
        return 0
    ids = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    windows = (ids[:-2] * np.uint64(0x9E3779B97F4A7C15) + ids[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + ids[2:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    if len(counts) == len(windows):
        return 0
    covered = np.zeros(len(words), dtype=bool)
    starts = np.flatnonzero(counts[which] > 1)
    for offset in range(3):
        covered[starts + offset] = True
    return int(covered.sum())


def measure(text: str, lang: str | None, vocabulary: str) -> tuple:
    """One row of ``MEASURES``."""
    encoder, partial, mark = _vocabulary(vocabulary)
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated = repeated_window_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * len(words)
    counts = (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
              len(lines) - len(set(lines)), repeated)
    if not text:
        return *counts, 0, 0.0, 0.0, 0.0, 0.0, failed, False
    ids = np.asarray(encoder.encode_to_numpy(text, disallowed_special=()), dtype=np.int64)
    share = np.bincount(ids, minlength=len(mark)) / len(ids)
    separator = float(share[mark].max())
    share = share[share > 0]
    per_token, fallback = len(text) / len(ids), float(partial[ids].mean())
    entropy = float(-(share * np.log2(share)).sum())
    least, most, most_fallback, least_entropy = BANDS.get(lang) or BANDS[main_script(text)]
    kept = (not failed and least <= per_token <= most and fallback <= most_fallback
            and entropy >= least_entropy and separator <= MAX_SEPARATOR_SHARE)
    return *counts, len(ids), per_token, fallback, entropy, separator, failed, kept


def fertility(text: Column, lang: Column, vocabulary: str) -> Column:
    """A struct of ``MEASURES`` for each text. ``vocabulary`` is the path of a tiktoken rank
    file that every executor can open."""

    @F.pandas_udf(MEASURES)
    def measured(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        rows = [measure(t or "", x, vocabulary) for t, x in zip(texts, langs, strict=True)]
        return pd.DataFrame(rows, columns=[field.split()[0] for field in MEASURES.split(", ")])

    # Marked so that the optimiser never evaluates it once per field that is read.
    return measured.asNondeterministic()(text, lang)


def quality_report(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and all measures with the verdict ``kept``, one row per input row."""
    return docs.select("doc_id", fertility(F.col("text"), F.col("lang"), vocabulary).alias("q")).select(
        "doc_id", "q.*")


def keep_prose(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The rows whose text passes, with all their columns."""
    return docs.where(fertility(F.col("text"), F.col("lang"), vocabulary)["kept"])
