"""Text quality by a sparse ensemble of rules.

Small decision trees are grown over statistics of labelled texts. Every path
from a root is a rule: a conjunction of thresholds. A logistic regression with
a lasso penalty weighs the rules and drops most of them. The remaining ones
are compiled into one Spark column expression, so scoring runs without Python.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.llm.frames import column, read_table, with_fields, with_outputs

#: At most about so many labelled documents are learned from, chosen by a hash of their id.
MAX_TRAINING_DOCS = 20_000
TREES = 40
DEPTH = 3
PENALTY = 0.002
#: Score from which a text counts as good.
ACCEPT = 0.3

#: One condition: statistic, True for "at most", and the threshold.
Condition = tuple[str, bool, float]


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text; each is defined for a null or empty text too."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(F.trim(text), r"\s+")
    size = F.length(text)

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / F.greatest(size, F.lit(1))

    return {
        "length": F.log1p(size.cast("double")),
        "word_length": size / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "upper_case": share(r"\p{Lu}"),
        "symbols": share(r"[^\p{L}\p{N}\s]"),
        "digits": share(r"\p{Nd}"),
    }


NAMES = ["length", "word_length", "distinct_words", "upper_case", "symbols", "digits"]


def grow_rules(x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> set[tuple[Condition, ...]]:
    """The paths of one tree, grown on a random half of the rows with a random part of the statistics."""
    rules: set[tuple[Condition, ...]] = set()
    rows = rng.choice(len(y), max(1, len(y) // 2), replace=False)
    features = rng.choice(len(NAMES), max(2, len(NAMES) // 2), replace=False)

    def split(rows: np.ndarray, path: tuple[Condition, ...]) -> None:
        if path:
            rules.add(path)
        if len(path) == DEPTH or len(rows) < 20 or y[rows].min() == y[rows].max():
            return
        best = (1e-9, 0, 0.0)
        total = y[rows].var() * len(rows)
        for f in features:
            values = x[rows, f]
            for cut in np.unique(np.quantile(values, np.linspace(0.02, 0.98, 33))):
                low = values <= cut
                if 5 <= low.sum() <= len(rows) - 5:
                    left = y[rows[low]].var() * low.sum() + y[rows[~low]].var() * (~low).sum()
                    best = max(best, (total - left, f, cut))
        gain, f, cut = best
        if gain > 1e-9:
            low = x[rows, f] <= cut
            split(rows[low], (*path, (NAMES[f], True, float(cut))))
            split(rows[~low], (*path, (NAMES[f], False, float(cut))))

    split(rows, ())
    return rules


def holds(rule: tuple[Condition, ...], x: np.ndarray) -> np.ndarray:
    met = np.ones(len(x), bool)
    for name, at_most, cut in rule:
        met &= (x[:, NAMES.index(name)] <= cut) == at_most
    return met


def lasso_logistic(a: np.ndarray, y: np.ndarray, penalty: float = PENALTY, rounds: int = 500) -> tuple[float, np.ndarray]:
    """Intercept and weights by accelerated proximal gradient steps; the intercept isn't penalised."""
    a = np.column_stack([np.ones(len(y)), a]).astype(float)
    step = 4 * len(y) / np.linalg.norm(a, 2) ** 2
    weights = ahead = np.zeros(a.shape[1])
    pace = 1.0
    for _ in range(rounds):
        gradient = a.T @ (1 / (1 + np.exp(-a @ ahead)) - y) / len(y)
        new = ahead - step * gradient
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - step * penalty, 0)
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / next_pace * (new - weights)
        weights, pace = new, next_pace
    return float(weights[0]), weights[1:]


@dataclass
class RuleEnsemble:
    """Weighted rules over the statistics of a text."""

    intercept: float = 0.0
    rules: list[tuple[float, tuple[Condition, ...]]] = field(default_factory=list)

    def score(self, stats: Column) -> Column:
        """Probability of good quality from a struct of :func:`statistics`."""
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            met = F.lit(True)
            for name, at_most, cut in rule:
                value = stats.getField(name)
                met = met & (value <= cut if at_most else value > cut)
            total = total + F.when(met, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, seed: int = 7) -> RuleEnsemble:
    """Learn from statistics (columns as in ``NAMES``) and labels 0 or 1."""
    rng = np.random.default_rng(seed)
    rules = sorted(set().union(*[grow_rules(x, y, rng) for _ in range(TREES)])) if len(y) else []
    if not rules:  # one class only, or too few texts to tell apart: score the share of good ones, kept off 0 and 1
        share = (y.sum() + 1) / (len(y) + 2)
        return RuleEnsemble(float(np.log(share / (1 - share))))
    intercept, weights = lasso_logistic(np.column_stack([holds(r, x) for r in rules]), y)
    return RuleEnsemble(intercept, [(float(w), r) for w, r in zip(weights, rules) if abs(w) > 1e-3])


def train(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Learn from the documents that ``labels`` (doc_id, quality) marks 0 or 1.

    At most about :data:`MAX_TRAINING_DOCS` of them are read. Without any, every
    text scores one half; with too few to grow a rule, the share of good ones.
    A document with both labels is learned from once with each.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)")
    share = min(1.0, MAX_TRAINING_DOCS / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).distinct()
    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by MAX_TRAINING_DOCS
    stats = F.struct(*[value.alias(name) for name, value in statistics(F.col("text")).items()])
    rows = joined.select("quality", stats.alias("s")).select("quality", *[f"s.{name}" for name in NAMES]).toArrow()
    table = [rows.column(name).to_numpy() for name in ("quality", *NAMES)]
    return fit(np.column_stack(table[1:]).astype(float), table[0].astype(float))


def score_documents(docs: DataFrame, model: RuleEnsemble, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from :data:`ACCEPT` on).

    Null texts count as empty, and empty texts are scored like any other.
    Existing columns of these two names are replaced.
    """
    stats = F.struct(*[value.alias(name) for name, value in statistics(column(text_col)).items()])
    measured = with_fields(docs, F.struct(stats.alias("quality_statistics")), ["quality_statistics"])
    scored = with_outputs(measured, {"score": model.score(F.col("quality_statistics"))}).drop("quality_statistics")
    return with_outputs(scored, {"predicted": (F.col("score") >= ACCEPT).cast("int")})


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that is never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from the labels outside the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    scored = score_documents(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
