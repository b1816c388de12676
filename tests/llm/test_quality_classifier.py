"""The quality classifier on made-up prose and junk that it has no labels for."""

import random

import numpy as np
from pyspark.sql import functions as F

from freshlake.llm import quality_classifier

WORDS = "the a river town old market people of and in walked sold bread quiet morning boats under bridge".split()


def made_up_text(rng, good):
    words = [rng.choice(WORDS) for _ in range(rng.randrange(20, 200))]
    if good:
        return ". ".join(" ".join(words[i:i + 9]).capitalize() for i in range(0, len(words), 9)) + "."
    return rng.choice([" ".join(w + "###" for w in words), " ".join(words[:2] * 40), " | ".join(words).upper()])


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(1)
    truth = [rng.random() < 0.7 for _ in range(600)]
    docs = spark.createDataFrame([(i, made_up_text(rng, good), "x") for i, good in enumerate(truth)],
                                 "doc_id long, text string, features string")
    known = spark.createDataFrame([(i,) for i in range(300) if truth[i]] * 2 + [(None,)], "doc_id long")
    features = quality_classifier.measured(docs)
    model = quality_classifier.fit(features, known)
    # Half of the good texts are unlabelled, so the prior is no share of labels.
    assert abs(model.prior - np.mean(truth)) < 0.1
    found = {r["doc_id"]: r["score"] for r in quality_classifier.score(features, model).collect()}
    held_out = range(300, 600)
    assert np.mean([(found[i] >= 0.5) == truth[i] for i in held_out]) > 0.97
    assert all(0 <= s <= 1 for s in found.values())


def test_the_risk_on_bad_text_never_falls_below_zero():
    rng = np.random.default_rng(2)
    # Fewer texts than features: without the bound, the model would fit the good ones alone.
    x = quality_classifier.spread(rng.random((60, quality_classifier.N_FEATURES)))
    good = x[:30]
    model = quality_classifier.minimise(x.T @ x, good.T @ good)
    w = np.array(model.weights)
    bad_risk = np.mean((x @ w + 1) ** 2) - model.prior * np.mean((good @ w + 1) ** 2)
    assert bad_risk > -1e-6


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word"), (3, "word"), (None, "x" * 100_000)], "doc_id long, text string")
    features = quality_classifier.measured(docs)
    none = docs.select("doc_id").limit(0)
    scores = quality_classifier.score(features, quality_classifier.fit(features, none))
    assert [r["score"] for r in scores.collect()] == [0.5] * 5
    known = quality_classifier.fit(features, spark.createDataFrame([(3,)], "doc_id long"))
    again = quality_classifier.score(features, known).where(F.col("doc_id") == 3).collect()
    assert len(again) == 2 and again[0] == again[1]
    empty = quality_classifier.measured(docs.limit(0))
    assert quality_classifier.score(empty, quality_classifier.fit(empty, none)).collect() == []
