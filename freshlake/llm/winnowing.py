"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters has a rolling hash. Of each ``WINDOW`` neighbouring hashes
the smallest is kept, the rightmost where several are equal, with its position. Two texts
that share a passage of ``GRAM + WINDOW - 1`` characters therefore share a kept hash, and
the positions say where it stands.

A text shorter than a run is hashed as a whole, and one with fewer runs than a window keeps
its smallest hash. Null and empty texts have an empty fingerprint, and are alike.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 16  # characters, a power of two
WINDOW = 32
BASE = 0x9E3779B97F4A7C15


def gram_hashes(points: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """A 32-bit hash for each run of ``gram`` characters, doubled up from single ones."""
    hashes, power, length = points.astype(np.uint64) + np.uint64(1), BASE, 1
    while length < gram:
        hashes = hashes[:-length] * np.uint64(power) + hashes[length:]
        power, length = power * power % 2**64, length * 2
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes >> np.uint64(32)


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in characters) and hashes kept, in order."""
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), dtype="<u4")
    if not len(points):
        return np.empty(0, np.int64), np.empty(0, np.uint32)
    if len(points) < gram:
        points = np.concatenate([points, np.full(gram - len(points), 0x110000, np.uint32)])
    hashes = gram_hashes(points, gram)
    # The position from the end breaks ties to the right.
    backward = np.arange(len(hashes) - 1, -1, -1, dtype=np.uint64) & np.uint64(0xFFFFFFFF)
    keyed = (hashes << np.uint64(32)) | backward
    width, length = min(window, len(keyed)), 1
    least = keyed
    while length < width:
        step = min(length, width - length)
        least = np.minimum(least[:-step], least[step:])
        length += step
    kept = least[np.concatenate(([True], least[1:] != least[:-1]))]
    positions = len(hashes) - 1 - (kept & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return positions, (kept >> np.uint64(32)).astype(np.uint32)


def encode(positions: np.ndarray, hashes: np.ndarray) -> str:
    """Base64 of pairs of 32-bit numbers: the step from the last position, the hash."""
    steps = np.diff(positions, prepend=0).astype("<u4")
    return base64.b64encode(np.column_stack([steps, hashes.astype("<u4")]).tobytes()).decode()


def decode(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.frombuffer(base64.b64decode(fingerprint), dtype="<u4").reshape(-1, 2)
    return np.cumsum(pairs[:, 0], dtype=np.int64), pairs[:, 1]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared hashes as a share of both sets (Dice); 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b)) if len(a) + len(b) else 1.0


def fingerprint(text: Column) -> Column:
    """The winnowed fingerprint of each text as a string."""

    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([encode(*winnow(t)) for t in texts], dtype=object)

    return fingerprints.asNondeterministic()(text)


def similarity(a: Column, b: Column) -> Column:
    """The likeness of two fingerprints, 0 to 1."""

    @F.pandas_udf("double")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness(decode(x)[1], decode(y)[1]) for x, y in zip(left, right, strict=True)], dtype=float)

    return alike(a, b)


def compare(text: Column, *others: Column) -> Column:
    """A struct of the text's ``fingerprint``, those of the ``others``, and the ``likeness`` of
    each to it; like :func:`fingerprint` and :func:`similarity` together, in one pass."""

    @F.pandas_udf("fingerprint string, others array<string>, likeness array<double>")
    def compared(texts: pd.Series, *more: pd.Series) -> pd.DataFrame:
        rows = []
        for own, *rest in zip(texts, *more, strict=True):
            own, rest = winnow(own), [winnow(other) for other in rest]
            rows.append((encode(*own), [encode(*r) for r in rest], [likeness(own[1], r[1]) for r in rest]))
        return pd.DataFrame(rows, columns=["fingerprint", "others", "likeness"])

    return compared.asNondeterministic()(text, *others)
