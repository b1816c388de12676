"""Operators on documents against brute force, on small rows made up for the tests.

The insults and credentials below are invented to exercise the scans."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from freshlake.llm import fertility, jobs, mixing, secret_scan, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, key string, size string, fp string"
PROSE = ("The harbour was quiet in the morning, and the first boats came back with little to show for the night. "
         "A man on the quay counted the crates, wrote the number on a slip of paper and gave it to the driver. "
         "Nobody spoke much; the wind had turned, and everyone knew that the afternoon would bring rain again.")


def table(spark, rows):
    """Rows of (doc_id, text, lang, source), with columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, lang, s, None if t is None else len(t), "k", "s", "f") for i, t, lang, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], fertility.VOCABULARY)


def test_quality_keeps_prose_and_rejects_the_rest(spark, vocabulary):
    shouting = " ".join(f"{w.upper()}!!" for w in PROSE.split())
    rows = [(1, PROSE, "en", "a"), (1, PROSE, "en", "a"), (2, None, None, None), (3, "", "en", "a"), (4, "word " * 90, "en", "a"),
            (5, shouting, "en", "a"), (None, PROSE, None, None)]
    docs = table(spark, rows)
    report = fertility.quality_report(docs, vocabulary).collect()
    assert sorted((r["doc_id"] or 0, r["kept"]) for r in report) == [
        (0, True), (1, True), (1, True), (2, False), (3, False), (4, False), (5, False)]
    kept = fertility.keep_prose(docs, vocabulary)
    assert kept.columns == docs.columns and kept.count() == 3
    assert fertility.quality_report(docs.where("false"), vocabulary).isEmpty()


def test_quality_rejects_tables_of_many_different_words(vocabulary):
    names = [field.split()[0] for field in fertility.MEASURES.split(", ")]

    def verdict(text):
        row = dict(zip(names, fertility.measure(text, "en", vocabulary), strict=True))
        return row["n_words"], row["kept"]
    assert verdict(PROSE)[1]
    words = PROSE.split()
    assert verdict(" | ".join(words)) == (2 * len(words) - 1, False)


def test_repeated_windows_against_brute_force():
    random.seed(3)
    for n in range(0, 40):
        words = [random.choice("abc").encode() for _ in range(n)]
        windows = list(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert fertility.repeated_window_words(words) == len(covered)


def test_clauses_weigh_more_than_words():
    model = toxicity.Model({"idiot$": 5.0, "moron": 4.0})
    total = lambda text: model.total(text, model.offences())
    assert total("You are an idiot.") > total("An idiot came by.") > total("He is not an idiot.") * 0.99
    assert total("She said you are an idiot.") < total("You are an idiot.")
    assert total("Morons, all of them") > 0 and total("idiotic") == total("") == total("a fine day") == 0
    assert total("idiot " * 3000 + ". " + "x" * 5000 + " idiot") > total("idiot")


def test_grammar_equals_its_parts():
    parts = (toxicity.OFFENCE, toxicity.ADDRESSED, toxicity.NEGATED, toxicity.REPORTED)
    for symbols in itertools.product(range(6), repeat=4):
        states, whole = [0] * 4, 0
        for symbol in symbols:
            whole, factor = toxicity.GRAMMAR.moves[whole][symbol]
            product = 1.0
            for i, part in enumerate(parts):
                states[i], own = part.moves[states[i]][symbol]
                product *= own
            assert factor == pytest.approx(product)


def test_stems_that_clean_texts_hold_once_count_when_they_repeat(spark):
    # Made-up insults: "grumpel" with any ending, thrice in a toxic text, once in some clean ones.
    random.seed(3)
    word = lambda: "".join(random.choice("aeiourstlnm") for _ in range(6))
    rows = []
    for i in range(240):
        words, toxic = [word() for _ in range(20)], int(i % 4 == 0)
        for at in range(3 * toxic or int(i % 8 == 1)):
            words[at * 5] = "grumpel" + random.choice(["", "ig", "chen", "ast", "om"])
        rows.append((i, " ".join(words), toxic))
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(texts.select("doc_id", "text"), texts.select("doc_id", "toxic"))
    assert all("grumpel".startswith(stem[:7]) or stem.startswith("grumpel") for stem in model.insults)
    wrong = toxicity.score(texts, model).join(texts, "doc_id").where("predicted <> toxic")
    assert wrong.count() <= 2


def test_toxicity_learns_and_survives_odd_tables(spark, data_root):
    scores = jobs.toxicity_scores(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    held = scores.where("held_out").join(labels, "doc_id")
    assert held.where("toxic = 0 AND predicted = 1").count() <= 2
    assert held.where("toxic = 1 AND predicted = 1").count() >= 8
    odd = jobs.toxicity_scores(spark, f"{data_root}/odd")
    assert odd.where("score IS NULL OR score < 0 OR score > 1").isEmpty() and odd.count() == 1000
    docs = table(spark, [(1, None, None, None), (2, "You idiot", None, None)])
    model = toxicity.fit(docs, labels.where("false"))
    assert toxicity.score(docs, model).count() == 2


def test_mix_reaches_targets(spark):
    random.seed(5)
    rows = [(i, "w " * random.randint(0, 90), "en", random.choice(["a", "a", "a", "b", None])) for i in range(400)]
    rows += [(7, None, None, "empty"), (400, "long " * 9000, "en", "b"), rows[0], rows[0]]
    mixed = mixing.mix_words(table(spark, rows), 64).toPandas()
    assert len(mixed) == len(rows) and (mixed["taken"] <= 2 * mixed["size"]).all()
    by = mixed.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "max"), taken=("taken", "sum"))
    assert by["target"].sum() == pytest.approx(1.5 * by["size"].sum())
    assert ((by["taken"] - by["target"]).abs() <= 1).all() and (by["target"] <= 2 * by["size"] + 1e-6).all()
    again = mixing.mix_words(table(spark, rows), 64).toPandas()
    assert sorted(map(tuple, mixed.fillna(-1).values)) == sorted(map(tuple, again.fillna(-1).values))
    assert mixing.mix_words(table(spark, []).where("false")).isEmpty()


def targets_by_hand(sizes, weights=(5, 2, 1)):
    """Deals 150% of all words by weight; what a source can't take goes to the others again."""
    weight = {source: weights[i % 3] for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    target, rest, open_ = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values()), set(sizes)
    while open_:
        dealt = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if dealt[s] > 2 * sizes[s]}
        target.update({s: 2 * sizes[s] for s in full} if full else dealt)
        rest -= sum(2 * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    return target


@pytest.mark.parametrize("sizes", [{"b": 100, "a": 100, None: 100, "é": 100}, {"a": 10, "b": 1000, "c": 30, "d": 500, "e": 7},
                                   {"x": 50}, {"Z": 5, "a": 0, "b": 400, None: 3000, "c": 90, "d": 91, "e": 92}])
def test_targets_equal_dealing_by_hand(spark, sizes):
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r["source"]: r["target"] for r in found} == pytest.approx(targets_by_hand(sizes))


def test_every_stretch_of_the_stored_mix_holds_all_sources(spark, scratch_dir):
    rows = [(i, "word " * 16, "en", "abcd"[i % 4]) for i in range(1200)]
    mixed = mixing.mix_documents(table(spark, rows), 16, slot="slot")
    path = f"{scratch_dir}/mix-{random.random()}"
    mixed.write.parquet(path)
    stored = [r for f in sorted(os.listdir(path)) if f.startswith("part-") for r in spark.read.parquet(f"{path}/{f}").collect()]
    assert [r["slot"] for r in stored] == sorted(r["slot"] for r in stored) and len(stored) == 1800
    share = {s: sum(r["source"] == s for r in stored) / len(stored) for s in "abcd"}
    assert len(set(share.values())) > 1
    for at in range(0, len(stored), 60):
        stretch = [r["source"] for r in stored[at:at + 60]]
        assert all(abs(stretch.count(s) - share[s] * 60) <= 6 for s in "abcd")


def test_schedule_spreads_sources(spark):
    targets = spark.createDataFrame([("a", 60, 500.0), ("b", 30, 300.0), (None, 10, 200.0)], "source string, source_size long, target double")
    slots = mixing.schedule(targets, 1).orderBy("slot").collect()
    assert [r["slot"] for r in slots] == list(range(1000))
    share, seen = {"=a": 0.5, "=b": 0.3, "": 0.2}, dict.fromkeys(("=a", "=b", ""), 0)
    for n, row in enumerate(slots, 1):
        assert row["rank"] == seen[row["key"]]
        seen[row["key"]] += 1
        assert all(abs(seen[k] - share[k] * n) < 6 for k in share)


def test_mixed_documents_keep_their_columns(spark):
    docs = table(spark, [(i, "word " * 20, "en", "a" if i % 3 else "b") for i in range(60)] + [(99, None, None, None)])
    mixed = mixing.mix_documents(docs, 16)
    assert mixed.columns == docs.columns and mixed.where("doc_id = 99").isEmpty()
    assert abs(mixed.count() - 90) <= 2


def test_trigram_queries_never_miss():
    matches = {"assign": "API_KEY = 'abcdef12'", "access": "AKIA" + "Q" * 16, "github": "ghp_" + "a1" * 20, "slack": "xoxb-" + "1" * 20,
               "google": "AIza" + "x" * 35, "jwt": "eyJhbGciOi.eyJzdWIiOi." + "s" * 30, "private_key": "-----BEGIN RSA PRIVATE KEY-----"}
    for rule in secret_scan.RULES:
        query = secret_scan.trigram_query(rule.pattern)
        assert (query is None) == (rule.kind == "hex")
        if query:
            assert re.search(rule.pattern, matches[rule.kind])
            assert any(all(g in matches[rule.kind].lower() for g in grams) for grams in query)
    assert secret_scan.trigram_query("(abc|x)d?") is None
    assert secret_scan.trigram_query("a{3}bcd") == [frozenset(["bcd"])]


def test_secret_spans_against_regular_expressions(spark):
    texts = [None, "", "password=hunter22", "é password = \"abcdef\" token: token:abcdefgh", "x" * 50000 + " SECRET=" + "ab12" * 10,
             "AKIA" + "A" * 15 + " AKIA" + "B" * 16, "0123456789abcdef" * 2, "tokentokentoken", "api-key=none apikey:  /a.b-c_d",
             "😀 passwd='" + "f" * 30 + "'", "ghp_" + "a1" * 20]
    docs = table(spark, [(i if i % 4 else None, t, None, None) for i, t in enumerate(texts + texts[2:5])])
    rows = secret_scan.secret_report(docs).collect()

    def base(text):
        found = [(m.start(), order, rule.kind, m.end()) for order, rule in enumerate(secret_scan.BASE)
                 for m in re.finditer(rule.pattern, text, re.A) if len(m[rule.group]) >= rule.least]
        return hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found)).encode()).hexdigest()

    assert sorted(r["base_sha256"] for r in rows) == sorted(base(t or "") for t in texts + texts[2:5])
    clean = secret_scan.redact(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert clean.where("text LIKE '%hunter22%' OR text RLIKE '[0-9a-f]{24}'").isEmpty()
    assert clean.where("text = 'tokentokentoken'").count() == 1 and clean.where("text = '[secret]'").count() >= 3
    assert secret_scan.secret_report(docs.where("false")).isEmpty()


def test_private_keys_are_redacted_whole(spark):
    # Made-up keys: random base64 in the form of PEM files.
    random.seed(8)
    lines = ["".join(random.choices("ABCDEFGHabcdefgh01234567+/", k=64)) for _ in range(300)] + ["Zq9xw=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B2C3D\n"
    body = "\n".join(lines)
    keys = [f"{begin}\n{body}\n{end}", f"{begin}\n{headers}\n{body}\n{end}", f"{begin}\\n" + "\\n".join(lines) + f"\\n{end}",
            f"{begin}\n{body}", f"{begin}\r\n{headers}\n{body}", f"{begin} " + " ".join(lines), f"{begin}\n{lines[0]}\nZqxw", begin]
    docs = table(spark, [(i, f"Before it.\n{key}\n\nAfter it - {PROSE}", None, None) for i, key in enumerate(keys)]
                 + [(99, f"{keys[3]}\n\nBetween.\n{keys[0]}", None, None)])
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(docs).collect()}
    assert clean.pop(99) == "[secret]\n\nBetween.\n[secret]"
    assert set(clean.values()) == {f"Before it.\n[secret]\n\nAfter it - {PROSE}"} and len(clean) == len(keys)


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_against_brute_force(spark):
    random.seed(11)
    words = [f"w{i}" for i in range(60)]
    rows = [(None, "", None, None), (900, None, None, None), (901, "One", None, None), (902, "one", None, None)]
    for group in range(12):
        text = [random.choice(words) for _ in range(150)]
        for copy in range(random.choice([1, 2, 12])):
            changed = list(text)
            for _ in range(copy % 4):
                changed[random.randrange(150)] = "new"
            rows.append((group * 50 + copy, " ".join(changed), "en", "a"))
    rows.append(rows[-1])
    prints = [_fingerprint(r[1]) for r in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i, j in itertools.combinations(range(len(rows)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                root[i] = root[j] = min(root[i], root[j])
    ids = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in set(root)}
    want = sorted((str(rows[i][0]), f"{prints[i]:016x}", ids[root[i]]) for i in range(len(rows)))
    docs = table(spark, rows)
    found = simhash.near_duplicates(docs)
    assert sorted((str(r["doc_id"]), r["fingerprint"], r["component_id"]) for r in found.collect()) == want
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(set(ids.values()))
    assert simhash.near_duplicates(docs.where("false")).isEmpty()


def test_links_at_exactly_three_bits(spark):
    random.seed(2)
    values = [random.getrandbits(63) for _ in range(40)]
    pairs = [(v, v ^ sum(1 << b for b in random.sample(range(63), n))) for v in values for n in (3, 4)]
    prints = spark.createDataFrame([(i, v) for i, v in enumerate(itertools.chain(*pairs))], "doc_id long, fp long")
    group = {r["fp"]: r["component_id"] for r in simhash.group_fingerprints(prints).collect()}
    assert all(group[a] == group[b] for a, b in pairs[::2])
    assert sum(group[a] != group[b] for a, b in pairs[1::2]) == 40
