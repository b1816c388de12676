"""Toxicity scores from a weighted finite-state grammar of clauses.

Words are mapped to symbols (insult, threat, target, negation, reporting verb, other). Four
small transducers read the symbols of a clause: one weighs insults and threats, the others
raise the weight when somebody is addressed and lower it behind a negation or a reporting
verb. They are composed into one machine, which runs over each clause that has an insult or
a threat; a word's weight counts only by the clause it stands in.

The insults are learned: stems and words that significantly more of the texts labelled toxic
hold, weighed by how much more. A stem that clean texts hold now and then weighs little, so one
match proves nothing and several do. Stems are chosen one after another as long as each adds to
the texts that fewer than ``COVER`` chosen ones explain; otherwise copies of a toxic text would
make insults of all its words. A logistic curve turns a text's sum into a probability.
Both are fitted on at most ``MAX_PER_CLASS`` labelled texts of each class; everything is scored.

Null and empty texts have no clauses and get the score of a sum of zero. Without labels
nothing is known about insults, and only threats count. Equal texts get equal scores.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlake.llm.text import whole_text
from freshlake.session import shared_root

MAX_PER_CLASS = 5000
STEM_LENGTHS = (5, 6, 7, 8)
MIN_TEXTS = 5  # toxic texts that a stem must help to explain
COVER = 3
MIN_LOG_ODDS = 1.5
MIN_EVIDENCE = 20.0  # likelihood ratio statistic of a stem's counts in toxic and clean texts
MAX_WEIGHT = 6.0
THREAT_WEIGHT = 3.0
THRESHOLD = 0.7

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = range(6)
THREATS = ("kill", "murder", "stab", "strangle", "töten", "umbringen", "tuer", "étrangler", "matar", "asesinar")
WORDS = {
    TARGET: "you your yourself he she they him her them du dich dir ihr euch sie tu toi te vous il elle tú ti vosotros usted él ella",
    NEGATION: "not no never neither isn aren nicht kein keine nie pas jamais ni nunca",
    REPORT: "said says called calls wrote claimed quoted sagte nannte schrieb dit appelé écrit dijo llamó escribió",
}
CLASS_OF = {word: symbol for symbol, words in WORDS.items() for word in words.split()} | dict.fromkeys(THREATS, THREAT)
TOKEN = re.compile(r"\w+")
CLAUSE_END = re.compile(r"[.,;:!?\n]")


@dataclass(frozen=True)
class Transducer:
    """``moves[state][symbol]`` is the next state and the factor put out; state 0 starts."""

    moves: tuple[tuple[tuple[int, float], ...], ...]

    def compose(self, other: Transducer) -> Transducer:
        """Both machines read the same symbols side by side; their factors multiply."""
        wide = len(other.moves)
        return Transducer(tuple(
            tuple((a * wide + b, f * g) for (a, f), (b, g) in zip(mine, theirs, strict=True))
            for mine, theirs in product(self.moves, other.moves)))


def _machine(states: int, step, factor) -> Transducer:
    return Transducer(tuple(tuple((step(state, symbol), factor(state, symbol)) for symbol in range(6))
                            for state in range(states)))


OFFENCE = _machine(1, lambda s, x: 0, lambda s, x: 1.0 if x in (INSULT, THREAT) else 0.0)
ADDRESSED = _machine(2, lambda s, x: int(s or x == TARGET),
                     lambda s, x: (1.5 if s else 1.0) if x == INSULT else (1.0 if s else 0.3))
# A negation reaches over the next two words, a reporting verb to the end of the clause.
NEGATED = _machine(3, lambda s, x: 2 if x == NEGATION else max(0, s - 1), lambda s, x: 0.4 if s else 1.0)
REPORTED = _machine(2, lambda s, x: int(s or x == REPORT), lambda s, x: 0.5 if s else 1.0)
GRAMMAR = OFFENCE.compose(ADDRESSED).compose(NEGATED).compose(REPORTED)


@dataclass(frozen=True)
class Model:
    """``insults``: weights by stem, or by whole word with a final ``$``."""

    insults: dict[str, float]
    intercept: float = -4.0
    slope: float = 2.0

    def offences(self) -> re.Pattern:
        """Where an insult or a threat may begin. The first letters are enough to find its
        clause, and far fewer than all stems."""
        begins = sorted({re.escape(s.rstrip("$")[:4]) for s in self.insults})
        return re.compile(r"\b(?:" + "|".join(begins + [t + r"\b" for t in THREATS]) + ")")

    def weight(self, word: str) -> float:
        found = [self.insults.get(word + "$", 0.0), *(self.insults.get(word[:n], 0.0) for n in STEM_LENGTHS)]
        return max(found)

    def clause(self, clause: str) -> float:
        state, total = 0, 0.0
        for word in TOKEN.findall(clause):
            weight = self.weight(word)
            symbol = INSULT if weight else CLASS_OF.get(word, OTHER)
            state, factor = GRAMMAR.moves[state][symbol]
            total += factor * (weight or THREAT_WEIGHT)
        return total

    def total(self, text: str, offences: re.Pattern) -> float:
        """The sum over all clauses with an insult or a threat."""
        text, total, hit = text.lower(), 0.0, None
        hit = offences.search(text)
        while hit:
            start = max(text.rfind(mark, 0, hit.start()) for mark in ".,;:!?\n") + 1 if len(text) < 4096 else _clause_start(text, hit.start())
            end = CLAUSE_END.search(text, hit.end())
            end = end.start() if end else len(text)
            total += self.clause(text[start:end])
            hit = offences.search(text, end)
        return total

    def probability(self, total: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.intercept + self.slope * total))))


def _clause_start(text: str, at: int) -> int:
    """The start of the clause around ``at``, looking back in growing steps."""
    step = 256
    while True:
        low = max(0, at - step)
        ends = [m.end() for m in CLAUSE_END.finditer(text, low, at)]
        if ends or not low:
            return ends[-1] if ends else 0
        step *= 4


def training_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(``id``, ``text``, ``toxic``): at most ``MAX_PER_CLASS`` labelled texts of each class,
    picked by a hash of their id. Of repeated ids the greatest text counts, once."""
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic").distinct()
    picked = [known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_PER_CLASS)
              for toxic in (0, 1)]
    # At most 2 * MAX_PER_CLASS rows of two numbers.
    few = F.broadcast(picked[0].union(picked[1]))
    return (docs.join(few, "doc_id").groupBy(F.col("doc_id").alias("id"), "toxic")
            .agg(F.max(whole_text()).alias("text")))


def learn_insults(texts: DataFrame) -> dict[str, float]:
    """Log odds, at most ``MAX_WEIGHT``, of the stems and words that mark toxic texts."""
    sizes = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return {}
    stems = F.expr("array_distinct(flatten(transform(words, w -> array(%s, concat(w, '$')))))"
                   % ", ".join(f"substring(w, 1, {n})" for n in STEM_LENGTHS))
    words = F.array_distinct(F.expr(r"regexp_extract_all(lower(text), '[\\p{L}\\p{M}\\p{N}_]{3,}', 0)"))
    expected = (F.col("hits") + F.col("misses")) * toxic / (toxic + clean)
    evidence = 2 * (F.col("hits") * F.log(F.col("hits") / expected) + F.when(
        F.col("misses") > 0, F.col("misses") * F.log(F.col("misses") / (F.col("hits") + F.col("misses") - expected))).otherwise(0))
    odds = F.log((F.col("hits") + 0.5) / (toxic + 1)) - F.log((F.col("misses") + 0.5) / (clean + 1))
    found = (texts.select("id", "toxic", words.alias("words")).select("id", "toxic", F.explode(stems).alias("stem"))
             .groupBy("stem").agg(F.sum("toxic").alias("hits"), F.sum(1 - F.col("toxic")).alias("misses"),
                                  F.collect_set(F.when(F.col("toxic") == 1, F.col("id"))).alias("ids"))
             .where(F.col("hits") >= MIN_TEXTS)
             .select("stem", "ids", odds.alias("odds"), evidence.alias("evidence"))
             .where((F.col("odds") >= MIN_LOG_ODDS) & (F.col("evidence") >= MIN_EVIDENCE)))
    # Bounded by the training texts: a few thousand stems.
    left = [(set(row["ids"]), row["stem"], row["odds"]) for row in found.select("ids", "stem", "odds").collect()]
    chosen: dict[str, float] = {}
    times: Counter[int] = Counter()
    least = max(MIN_TEXTS, toxic // 200)
    while left:
        best, stem, odds = max(left, key=lambda x: (len(x[0]), x[2], -len(x[1]), x[1]))
        if len(best) < least:
            break
        chosen[stem] = min(MAX_WEIGHT, odds)
        times.update(best)
        explained = {i for i in best if times[i] == COVER}
        left = [(ids - explained, s, o) for ids, s, o in left if len(ids) >= least and s != stem]
    return chosen


def fit_curve(totals: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression with a slight pull to zero."""
    x, w = np.column_stack([np.ones(len(totals)), np.minimum(totals, 10.0)]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 1e-1])
        w += np.linalg.solve(hessian, x.T @ (toxic - p) - np.array([1e-3, 1e-1]) * w)
    return float(w[0]), float(w[1])


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """A model of the given labels. Rows to be held out must not be among them."""
    shared_root(docs.sparkSession)
    texts = training_texts(docs.select("doc_id", "text"), labels).checkpoint()
    model = Model(learn_insults(texts))
    rows = texts.select(_totals(model)("text").alias("total"), "toxic").toPandas()
    if rows["toxic"].nunique() < 2:
        return model
    return Model(model.insults, *fit_curve(rows["total"].to_numpy(float), rows["toxic"].to_numpy(float)))


def _totals(model: Model):
    @F.pandas_udf("double")
    def totals(texts: pd.Series) -> pd.Series:
        offences = model.offences()
        return pd.Series([model.total(t or "", offences) for t in texts], dtype=float)
    return totals


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on) per row."""

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        offences = model.offences()
        return pd.Series([model.probability(model.total(t or "", offences)) for t in texts], dtype=float)

    return docs.select("doc_id", probability("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
