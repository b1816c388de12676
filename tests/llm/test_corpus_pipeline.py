"""The whole pipeline on a small table with nulls, copies, near copies and a secret, all made up."""

import random

import corpus_pipeline
from freshlake.llm import secret_scan

WORDS = ("harbour morning boats night crates number paper driver quay market people spring winter river bridge "
         "town letter school garden window the a of to and in was that with for on they had from").split()


def prose(rng, words=300):
    text = [rng.choice(WORDS) for _ in range(words)]
    return " ".join(w.capitalize() if i % 11 == 0 else w + "." * (i % 11 == 10) for i, w in enumerate(text))


def test_stages_keep_clean_documents_once(spark, scratch_dir, monkeypatch):
    rng = random.Random(8)
    texts = {i: prose(rng) for i in range(40)}
    texts[40] = texts[1]
    texts[2] = prose(rng, 3000)
    texts[41] = texts[2] + " End."
    texts |= {42: None, 43: "", 44: "too short", 45: "### ||| " * 200}
    texts[3] += " password=hunter2hunter2"
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in texts.items()] + [(None, prose(rng), None, None, None)]
    folder = f"{scratch_dir}/corpus-{rng.random()}"
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{folder}/documents.parquet")
    stored = {}

    def keep(name, stage):
        def run(*args):
            stored[name] = stage(*args)
            return stored[name]
        return name, run
    monkeypatch.setattr(corpus_pipeline, "STAGES", [keep(*stage) for stage in corpus_pipeline.STAGES])
    encoded = corpus_pipeline.run(spark, folder)
    ids = {name: {r["doc_id"] for r in rows.select("doc_id").collect()} for name, rows in stored.items()}
    assert ids["quality rules"] == {*range(42), None}
    assert ids["near duplicates"] == {*range(40), None}
    assert stored["secret scans"].columns == docs.columns
    assert secret_scan.secret_report(stored["secret scans"]).where("n_assign > 0").isEmpty()
    # One and a half times the words are taken, so most documents are in the mix.
    assert ids["source mixing"] <= ids["near duplicates"] and len(ids["source mixing"]) > 30
    assert encoded.count() == stored["source mixing"].count() and encoded.where("NOT lossless").isEmpty()
