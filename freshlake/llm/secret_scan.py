"""Secret scans by way of a trigram index, with DataFrame functions only.

From every rule's regular expression a Boolean trigram query is derived: the sets of three
letters one of which any match must contain whole. The index holds, for the trigrams that
occur in queries, which documents contain them. Intersecting its postings leaves the
candidates of each rule, and only there the expression itself runs. A rule without mandatory
trigrams, such as a run of hexadecimal digits, scans every text.

Spans are whole matches in characters, first from 0, end exclusive, leftmost and not
overlapping within a kind. Null and empty texts have none. Repeated rows are scanned one by
one, and documents without ``doc_id`` are indexed by their text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshlake.llm.text import whole_text


@dataclass(frozen=True)
class Rule:
    """Matches count if their group ``group`` has at least ``least`` characters. ``rough`` is
    a quicker expression that every text with such a match contains."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    rough: str | None = None


BASE = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24, rough=r"[0-9a-f]{24}"),
)
# What follows the first line of a private key: all up to its last line or, where that is missing,
# headers and runs of base64 with a short one at the end. Line breaks may be written out as \n.
# Repeats are possessive, as others would use up the stack on long texts.
KEY_TO_END = r"(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
KEY_WITHOUT_END = (r"(?:(?:\s|\\[nr])*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
                   r"(?:(?:(?:[\s>\"']|\\[nr])*+[A-Za-z0-9+/=]{16,}+)++"
                   r"(?:(?:\r?\n|\\n|\x20)(?=[A-Za-z]*[0-9+/=])[A-Za-z0-9+/=]++|(?:\r?\n|\\n)[A-Za-z]++(?![^\r\n\\\"']))?+)?+")
RULES = (
    *BASE,
    Rule("github", r"gh[opsu]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abps]-[A-Za-z0-9-]+", 20),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("private_key", rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{KEY_TO_END}|{KEY_WITHOUT_END})"),
)
MOST_BRANCHES = 64


def _spellings(tree) -> list[str]:
    """What a parsed expression can match, with a zero character wherever anything may stand.
    Choices beyond ``MOST_BRANCHES`` are left open, which asks for less but loses nothing."""
    done = [""]
    for op, value in tree:
        name = str(op)
        if name == "LITERAL":
            part = [chr(value)]
        elif name == "IN" and len(value) <= 4 and all(str(o) == "LITERAL" for o, _ in value):
            part = [chr(c) for _, c in value]
        elif name == "SUBPATTERN":
            part = _spellings(value[3])
        elif name == "BRANCH":
            part = [s for branch in value[1] for s in _spellings(branch)]
        elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[1] == 1:
            part = _spellings(value[2]) + [""] * (value[0] == 0)
        elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[0] > 0:
            part = [s + "\0" + s for s in _spellings(value[2])] if value[1] > value[0] else ["\0"]
            part = ["\0".join(["", *s.split("\0"), ""]) for s in part]
        else:
            part = ["\0"]
        done = [a + b for a in done for b in part] if len(done) * len(part) <= MOST_BRANCHES else [a + "\0" for a in done]
    return done


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams: every match contains all of one of them. None if a match
    need not contain any."""
    sets = set()
    for spelling in _spellings(re._parser.parse(pattern)):
        grams = {run[i:i + 3].lower() for run in spelling.split("\0") for i in range(len(run) - 2)}
        if not grams:
            return None
        sets.add(frozenset(grams))
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def row_key() -> Column:
    """What postings name a document by. Different rows may share a key: candidates are
    verified, so this costs time only."""
    return F.coalesce(F.col("doc_id"), F.xxhash64("text"))


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: (``gram``, ``key``), where ``gram`` is a place in ``trigrams``."""
    folded = docs.select(row_key().alias("key"), F.lower("text").alias("folded"))
    present = F.array(*(F.when(F.contains("folded", F.lit(g)), F.lit(i)) for i, g in enumerate(trigrams)))
    return folded.select("key", F.explode(F.array_compact(present)).alias("gram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, dict[str, Column]]:
    """The documents that some rule with trigrams may match, as (``key``, ``grams``), and the
    condition on ``grams`` for each such rule."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({g for query in queries.values() for grams in query for g in grams})
    if len(trigrams) > 63:
        raise ValueError("the rules need more than 63 trigrams; scan in two groups of rules")
    place = {g: i for i, g in enumerate(trigrams)}

    def met(query: list[frozenset[str]]) -> Column:
        masks = [sum(1 << place[g] for g in grams) for grams in query]
        return reduce(Column.__or__, (F.col("grams").bitwiseAND(F.lit(m).cast("long")) == F.lit(m).cast("long") for m in masks))

    conditions = {kind: met(query) for kind, query in queries.items()}
    found = (postings(docs, trigrams).groupBy("key").agg(F.expr("bit_or(shiftleft(1L, gram))").alias("grams"))
             .where(reduce(Column.__or__, conditions.values())))
    return found, conditions


def spans(rule: Rule) -> Column:
    """(``start``, ``kind_order``, ``end``, ``kind``) of the rule's matches in ``text``: the
    text is split at the matches, and the lengths of gaps and matches add up to places."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all("text", pattern, F.lit(0))
    counted = F.regexp_extract_all("text", pattern, F.lit(rule.group)) if rule.group else whole
    parts = F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"), whole.alias("whole"), counted.alias("counted"))
    kind = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"))
    begin = F.struct(F.lit(0).alias("at"), F.filter(F.array(kind), lambda s: F.lit(False)).alias("out"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["whole"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(part["counted"]) >= rule.least, F.concat(state["out"], span))
                        .otherwise(state["out"]).alias("out"))

    return F.aggregate(parts, begin, add, lambda state: state["out"])


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds ``secrets``, an array of (``start``, ``kind_order``, ``kind``, ``end``) in order, to
    ``docs``, which needs ``doc_id`` and ``text``."""
    found, conditions = candidates(docs, rules)
    matched = docs.withColumn("key", row_key()).join(found, "key", "left").drop("key")
    none = F.expr("CAST(array() AS array<struct<start: int, end: int>>)")

    def matches(order: int, rule: Rule) -> Column:
        test = conditions.get(rule.kind, F.col("text").rlike(rule.rough or rule.pattern))
        return F.transform(F.when(test, spans(rule)).otherwise(none), lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("kind_order"), F.lit(rule.kind).alias("kind"), s["end"].alias("end")))

    kinds = [matches(order, rule) for order, rule in enumerate(rules)]
    return matched.withColumn("secrets", F.array_sort(F.concat(*kinds))).drop("grams")


def span_list(secrets: Column) -> Column:
    """kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """For every row the counts of the three base kinds, a digest of their spans, and all
    spans."""
    found = scan(docs.select("doc_id", whole_text().alias("text"))).select("doc_id", "secrets")
    count = {r.kind: F.size(F.array_remove(F.col("secrets.kind"), r.kind)) for r in BASE}
    count = {kind: (F.size("secrets") - others).cast("long") for kind, others in count.items()}
    base = F.filter("secrets", lambda s: s["kind_order"] < len(BASE))
    return found.select("doc_id", *(n.alias(f"n_{kind}") for kind, n in count.items()),
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret replaced by ``mark``; overlapping ones are replaced as one."""
    own = F.struct(*docs.columns)
    found = scan(docs.select(own.alias("doc"), "doc_id", whole_text().alias("text")))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(state: Column, s: Column) -> Column:
        gap = F.substr("text", state["at"] + 1, s["start"] - state["at"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when((s["start"] >= state["at"]), F.concat(state["out"], gap, F.lit(mark)))
                        .otherwise(state["out"]).alias("out"))

    clean = F.aggregate("secrets", begin, add, lambda state: F.concat(state["out"], F.substr("text", state["at"] + 1)))
    text = F.when(F.size("secrets") > 0, clean).otherwise(F.col("doc.text"))
    kept = {"text": text, "n_chars": F.when(F.size("secrets") > 0, F.length(clean)).otherwise(F.col("doc.n_chars"))}
    return found.select(*(kept[c].cast(t).alias(c) if c in kept else F.col("doc")[c].alias(c) for c, t in docs.dtypes))
