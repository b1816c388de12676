"""Words that a text repeats over and over, found with string synchronising sets.

A run is a longest stretch of words with a smallest period ``p`` that holds the period at least
four times (and six words at least). Periods of up to three words show when a text is compared
with itself moved by that many words. Longer ones are searched at the scales 4, 8, 16 and so on;
the scale ``t`` finds the periods from ``t`` to ``2t - 1``:

- A synchronising set chooses about two of ``t`` positions by the hashes of the ``t`` words that
  begin there. Whether a position is chosen depends on the next ``2t`` words alone, so equal
  passages are cut at equal places.
- Two successive chosen positions before the same ``2t`` words propose their distance as a period.
- Blocks that themselves repeat within a quarter of the scale are left out of the choice, or they
  would fill the set. Their runs are known from the scales before, which is where such regions
  are taken from.

Every run holds a proposing pair, as it is at least as long as its period and three scales. A pair
is then extended in both directions as far as the period holds, by comparing blocks of halving
length. Blocks are compared by hashes of 64 bits.

Many texts are searched at once, laid end to end with a mark between them that occurs once.
Null texts and texts without words have no runs. Equal texts have equal runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlake.llm.text import portions

TIMES = 4  # how often a run holds its period, at least
LEAST_WORDS = 6
SHIFTED = 3  # periods up to this are found by comparing a text with itself
FOUND = "runs array<struct<start:long,length:long,period:long>>, n_words long, collapsed string"
_NEVER = np.uint64(2**64 - 1)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = a * np.uint64(0x9E3779B97F4A7C15) + b
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _block_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For every k, the hashes of the 2**k words from each position on."""
    levels = [_mix(words.astype(np.uint64), np.uint64(1))]
    while 2 ** len(levels) <= longest and len(levels[-1]) > 2 ** (len(levels) - 1):
        half = 2 ** (len(levels) - 1)
        levels.append(_mix(levels[-1][:-half], levels[-1][half:]))
    return levels


def _extend(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words agree before and from the positions ``a`` and ``b`` on (a < b)."""
    ahead, back = np.zeros_like(a), np.zeros_like(a)
    # The longest blocks may fit more than once.
    for k in [len(levels) - 1] * 2 + list(range(len(levels) - 1, -1, -1)):
        size, last = 2 ** k, len(levels[k]) - 1
        while True:
            at = b + ahead
            fits = at <= last
            fits[fits] = levels[k][(a + ahead)[fits]] == levels[k][at[fits]]
            ahead[fits] += size
            if k < len(levels) - 1 or not fits.any():
                break
        while True:
            at = a - back - size
            fits = at >= 0
            fits[fits] = levels[k][at[fits]] == levels[k][(b - back - size)[fits]]
            back[fits] += size
            if k < len(levels) - 1 or not fits.any():
                break
    return back, ahead


def _shifted_runs(words: np.ndarray, period: int) -> np.ndarray:
    """(start, length, period) of the runs of a small period."""
    same = np.concatenate(([False], words[period:] == words[:-period], [False]))
    edges = np.flatnonzero(same[1:] != same[:-1])
    start, length = edges[::2], edges[1::2] - edges[::2] + period
    kept = length >= TIMES * period
    for smaller in range(1, period):
        if period % smaller == 0 or smaller == 1:
            constant = np.ones(len(start), dtype=bool)
            for i in range(period - smaller):
                constant &= words[start + i] == words[start + i + smaller]
            kept &= ~constant
    return np.column_stack([start[kept], length[kept], np.full(kept.sum(), period)])


def synchronising_set(levels: list[np.ndarray], scale: int, repetitive: np.ndarray) -> np.ndarray:
    """The chosen positions at a scale (a power of two). ``repetitive`` marks the positions whose
    block of that length repeats within a quarter of it."""
    k = scale.bit_length() - 1
    order = np.where(repetitive[:len(levels[k])], _NEVER, levels[k])
    least, width = order, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    count = len(levels[k + 1])  # positions with two blocks ahead
    least = np.minimum(least[:count], order[scale:scale + count])
    chosen = (least != _NEVER) & ((least == order[:count]) | (least == order[scale:scale + count]))
    return np.flatnonzero(chosen)


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """(start, length, period) of all runs in an array of word numbers, by start, then period.
    No text in it has more than ``longest`` words."""
    runs = [_shifted_runs(words, p) for p in range(1, SHIFTED + 1) if len(words) > p]
    levels = _block_hashes(words, longest)
    scale = SHIFTED + 1
    while TIMES * scale <= longest and scale.bit_length() < len(levels):
        known = np.concatenate(runs)
        known = known[(known[:, 2] * 4 <= scale) & (known[:, 1] >= scale)]
        cover = np.zeros(len(words) + 1, dtype=np.int32)
        np.add.at(cover, known[:, 0], 1)
        np.add.at(cover, known[:, 0] + known[:, 1] - scale + 1, -1)
        chosen = synchronising_set(levels, scale, np.cumsum(cover) > 0)
        context = levels[scale.bit_length()][chosen]
        by_context = np.argsort(context, kind="stable")
        context, at = context[by_context], chosen[by_context]
        distance = np.diff(at)
        pairs = np.flatnonzero((context[1:] == context[:-1]) & (distance >= scale) & (distance < 2 * scale))
        if len(pairs):
            a, period = at[pairs], distance[pairs]
            back, ahead = _extend(levels, a, a + period)
            found = np.column_stack([a - back, back + ahead + period, period])
            runs.append(np.unique(found[found[:, 1] >= TIMES * period], axis=0))
        scale *= 2
    if not runs:
        return np.zeros((0, 3), dtype=np.int64)
    found = np.concatenate(runs)
    found = found[found[:, 1] >= LEAST_WORDS]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def runs_of_texts(texts: list[str]) -> Iterator[tuple[list[tuple[int, int, int]], int, str]]:
    """For each text its runs, its number of words, and its words without the repetitions."""
    split = [text.encode("utf-8", "replace").split() for text in texts]
    lengths = np.array([len(words) for words in split], dtype=np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    numbers, _ = pd.factorize(np.array([word for words in split for word in words], dtype=object))
    ids = np.empty(int(lengths.sum()) + len(texts), dtype=np.int64)
    marks = starts + lengths
    is_word = np.ones(len(ids), dtype=bool)
    is_word[marks] = False
    ids[is_word], ids[marks] = numbers, -1 - np.arange(len(texts))
    runs = find_runs(ids, int(lengths.max(initial=0)))
    dropped = np.zeros(len(ids) + 1, dtype=np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(dropped) == 0
    firsts = np.searchsorted(runs[:, 0], np.append(starts, len(ids)))
    for i, words in enumerate(split):
        mine = runs[firsts[i]:firsts[i + 1]] - np.array([starts[i], 0, 0])
        if len(mine):
            words = [w for w, keep in zip(words, kept[starts[i]:marks[i]].tolist(), strict=True) if keep]
        yield list(map(tuple, mine.tolist())), int(lengths[i]), b" ".join(words).decode("utf-8")


def find_repetitions(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` by start, then period, ``n_words``, and ``collapsed``: the words joined
    by one space, of each run only its first period. One row per input row."""

    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = [row for some in portions([t or "" for t in texts]) for row in runs_of_texts(some)]
        return pd.DataFrame({"runs": [[dict(zip(("start", "length", "period"), r, strict=True)) for r in row[0]] for row in rows],
                             "n_words": [row[1] for row in rows], "collapsed": [row[2] for row in rows]})

    # Marked so that the optimiser never evaluates it once per field that is read.
    return docs.select("doc_id", found.asNondeterministic()("text").alias("found")).select("doc_id", "found.*")
