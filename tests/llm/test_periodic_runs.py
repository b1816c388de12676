"""Periodic runs against a search of every period, on made-up words."""

import random

import pytest

from freshlake.llm import periodic_runs


def all_runs(words):
    """Every maximal stretch of every period, less those with a smaller period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start:start + length]
            if length >= max(6, 4 * period) and not any(run[q:] == run[:-q] for q in range(1, period)):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def without_repetitions(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_text(rng):
    words, kinds = [], rng.choice([1, 2, 3, 6, 50])
    while len(words) < rng.choice([5, 40, 150, 400]):
        block = [f"w{rng.randrange(kinds)}" for _ in range(rng.randrange(1, 40))]
        if rng.random() < 0.4:  # a repetition inside the repeated block
            block = block[:3] * rng.randrange(1, 8) + block[3:6]
        words += (block * rng.randrange(1, 9))[:rng.randrange(1, 200)]
    return " ".join(words)


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_a_search_of_all_periods(seed):
    rng = random.Random(seed)
    texts = [made_up_text(rng) for _ in range(150)]
    for text, (runs, n_words, collapsed) in zip(texts, periodic_runs.runs_of_texts(texts), strict=True):
        words = text.split()
        assert runs == all_runs(words)
        assert n_words == len(words) and collapsed == without_repetitions(words, runs)


def test_a_long_text_keeps_one_period():
    words = [f"w{i}" for i in range(3001)]
    (runs, _, collapsed), = periodic_runs.runs_of_texts([" ".join((words * 5)[:-7])])
    assert runs == [(0, 5 * 3001 - 7, 3001)] and collapsed == " ".join(words)


def test_every_row_has_a_result(spark):
    again = " ".join(["yes no"] * 4)
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n\t", "x"), (4, "one", None), (5, again, "x"), (5, again, "x"), (None, "a a a a a a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    found = {(r["doc_id"], r["n_words"], r["collapsed"]): [tuple(x) for x in r["runs"]]
             for r in periodic_runs.find_repetitions(docs).collect()}
    assert found == {(1, 0, ""): [], (2, 0, ""): [], (3, 0, ""): [], (4, 1, "one"): [], (5, 8, "yes no"): [(0, 8, 2)],
                     (None, 6, "a"): [(0, 6, 1)]}
    assert periodic_runs.find_repetitions(docs).count() == len(rows)
    assert periodic_runs.find_repetitions(docs.limit(0)).collect() == []
