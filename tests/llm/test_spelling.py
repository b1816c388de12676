"""Spelling variants against a comparison of all pairs, on made-up words."""

import random
from collections import Counter

from freshlake.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(occurrences):
    counts = {w: n for w, n in Counter(w for w in occurrences if w).items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    out = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, form, root, counts[word], len(near[word]), counts.get(form)))
    return out


def test_forms_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    occurrences = [None, None, "", "abcd", "abcd", "abcd"]
    for _ in range(40):
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(5, 10)))
        for _ in range(rng.randrange(1, 9)):
            at, edit = rng.randrange(len(word)), rng.randrange(4)
            other = word if not edit else word[:at] + rng.choice(["", "a", "bé"]) + word[at + (edit > 1):]
            occurrences += [other] * rng.choice([1, 3, 4, 8, 20])
    # A chain of forms, each twice as frequent as the one before.
    occurrences += [w for i, w in enumerate(["xxxxxx", "xxxxxy", "xxxxyy", "xxxyyy", "xxyyyy"]) for _ in range(3 * 2 ** i)]
    rows = [(w, 1) for w in occurrences]
    found = spelling.variant_forms(spark.createDataFrame(rows, "word string, n int"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected(occurrences)
    assert ("xxxxxx", "xxxxxy", "xxyyyy", 3, 1, 6) in got


def test_no_words_have_no_forms(spark):
    assert spelling.variant_forms(spark.createDataFrame([], "word string")).collect() == []
