"""A quality classifier learned from good texts and unlabelled ones.

Labels of bad text are rare and soon outdated, so only trusted good texts are learned from
(positives), and all documents stand for what the web holds (unlabelled). With the share of good
text among all documents (the class prior), the risk on bad text can be written as the risk on
all text less that on good text. That difference must not fall below zero, as a risk can't; it is
the non-negative unbiased risk that is minimised here, for a linear model with squared loss:

    prior * E[(f - 1)^2 | good] + max(0, E[(f + 1)^2] - prior * E[(f + 1)^2 | good])

Both parts depend on the texts only through the means and products of their features. These are
summed over all documents where they lie; a table of some thousand numbers reaches the driver,
however many documents there are. The prior comes from the same sums: it is the share of good
text at which the densities of good and of all text agree best (by Pearson divergence).

Features are shares of kinds of characters, words and lines, each spread over overlapping steps so
that a linear model can bend. ``(f + 1) / 2``, kept within 0 and 1, estimates the probability of
good text. Null and empty texts count as texts without words. Without any good text the score is
0.5. Repeated ids in ``labels`` count once; equal texts get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlake.session import shared_root

THRESHOLD = 0.3
STEPS = 6
RIDGE = 1e-4

# Kinds of bytes in UTF-8 whose share in the text is a feature.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!", b"#$%&*@^~", b"|<>=_/\\[]{}+`",
         b" ", b"\n", bytes(range(128, 256)))
N_FEATURES = len(KINDS) + 7
_IS_KIND = np.array([[byte in kind for kind in KINDS] for byte in range(256)], dtype=float)


def measure(text: str) -> list[float]:
    """``N_FEATURES`` numbers from 0 to 1."""
    data = text.encode("utf-8", "replace")
    kinds = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256) @ _IS_KIND / max(1, len(data))
    words, lines = data.split(), [line for line in data.split(b"\n") if line]
    n, distinct = max(1, len(words)), len(set(words))
    pairs = len(set(zip(words, words[1:], strict=False)))
    letters = len(data) / n
    return [*np.log2(1 + 255 * kinds) / 8,
            min(1.0, np.log2(1 + n) / 16),
            min(1.0, letters / 16),
            distinct / n,
            pairs / n,
            sum(map(bytes.__eq__, words, words[1:])) / n,
            len(set(lines)) / max(1, len(lines)),
            sum(line[-1:] in b".!?" for line in lines) / max(1, len(lines))]


def spread(features: np.ndarray) -> np.ndarray:
    """Every feature as its nearness to ``STEPS`` values from 0 to 1, and a constant."""
    steps = np.arange(STEPS) / (STEPS - 1)
    near = np.maximum(0, 1 - np.abs(features[:, :, None] - steps) * (STEPS - 1))
    return np.column_stack([near.reshape(len(features), -1), np.ones(len(features))])


@dataclass(frozen=True)
class Model:
    """``weights`` of the spread features, empty without good texts, and the class prior."""

    weights: tuple[float, ...]
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        if not self.weights:
            return np.full(len(features), 0.5)
        return np.clip((spread(features) @ np.array(self.weights) + 1) / 2, 0, 1)


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of every row, stored so that texts are read once."""

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([np.array(measure(t or ""), dtype=np.float32) for t in texts], dtype=object)

    shared_root(docs.sparkSession)
    return docs.select("doc_id", features("text").alias("features")).checkpoint()


def _sums(rows: DataFrame) -> dict[bool, np.ndarray]:
    """Summed products of the spread features, over all rows (False) and over good ones (True)."""
    wide = N_FEATURES * STEPS + 1

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {False: np.zeros((wide, wide)), True: np.zeros((wide, wide))}
        for batch in batches:
            if len(batch):
                x, good = spread(np.stack(batch["features"].to_numpy()).astype(float)), batch["good"].to_numpy(bool)
                sums[False] += x.T @ x
                sums[True] += x[good].T @ x[good]
        for good, sum_ in sums.items():
            at = np.flatnonzero(sum_)
            yield pd.DataFrame({"good": good, "at": at, "value": sum_.ravel()[at]})

    # A fixed number of cells, whatever the number of documents.
    cells = rows.mapInPandas(products, "good boolean, at long, value double").groupBy("good", "at").agg(
        F.sum("value").alias("value")).toPandas()
    out = {}
    for good in (False, True):
        mine, sum_ = cells[cells["good"] == good], np.zeros(wide * wide)
        sum_[mine["at"].to_numpy(int)] = mine["value"]
        out[good] = sum_.reshape(wide, wide)
    return out


def minimise(all_products: np.ndarray, good_products: np.ndarray) -> Model:
    """The model of least non-negative risk, from the summed products."""
    count, good = all_products[-1, -1], good_products[-1, -1]
    if not good:
        return Model((), 0.5)
    every, positive = all_products / count, good_products / good
    mean, good_mean = every[-1], positive[-1]
    ridge = RIDGE * np.eye(len(every))
    prior = float(min(0.999, 1 / (good_mean @ np.linalg.solve(every + ridge, good_mean))))

    def weights(share: float) -> np.ndarray:
        """The least of the first part of the risk plus a share of the second."""
        return np.linalg.solve((1 - share) * prior * positive + share * every + ridge,
                               (1 + share) * prior * good_mean - share * mean)

    def bad_risk(w: np.ndarray) -> float:
        return float(w @ (every - prior * positive) @ w + 2 * w @ (mean - prior * good_mean) + 1 - prior)

    low, high = 0.0, 1.0
    if bad_risk(weights(1.0)) < 0:  # the second part counts only as far as it isn't negative
        for _ in range(40):
            middle = (low + high) / 2
            low, high = (middle, high) if bad_risk(weights(middle)) > 0 else (low, middle)
    return Model(tuple(weights(high).tolist()), prior)


def fit(features: DataFrame, good_ids: DataFrame) -> Model:
    """A model of the rows of ``features`` (see :func:`measured`), of which those in ``good_ids``
    (``doc_id``) are known to be good. Rows to be held out must not be among these."""
    good = good_ids.where("doc_id IS NOT NULL").select("doc_id").distinct().withColumn("good", F.lit(True))
    sums = _sums(features.join(good, "doc_id", "left").select("features", F.coalesce("good", F.lit(False)).alias("good")))
    return minimise(sums[False], sums[True])


def score(features: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on) per row."""

    @F.pandas_udf("double")
    def probability(features: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(features.to_numpy()).astype(float)) if len(features) else [], dtype=float)

    return features.select("doc_id", probability("features").alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
