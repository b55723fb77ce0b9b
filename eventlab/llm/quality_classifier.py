"""Quality score from a sparse ensemble of rules on text statistics.

A small random forest proposes conjunctions of thresholds (the paths of its trees), a
lasso-penalised logistic regression weighs them and drops most, and the surviving rules
are compiled into one Spark column expression.  Scoring needs no model object.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlab.llm.text import whole_text, words

# Characters left after removing the matches are counted per character of the text.
_CHARACTERS = {
    "upper_share": r"[^\p{Lu}]+",
    "symbol_share": r"[^#*$%&|<>]+",
    "digit_share": r"[^\p{N}]+",
    "stop_share": r"[^.,;:!?]+",
}
STATISTICS = ("log_words", "word_length", "distinct_share", "repeated_lines", *_CHARACTERS)


def statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the :data:`STATISTICS` of whole texts as doubles; all are 0 for empty ones."""
    whole = whole_text(F.col(text))
    lines = F.split(whole, "\n")

    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    return docs.withColumn("_words", words(F.col(text))).withColumns({
        "log_words": F.log1p(F.size("_words")),
        "word_length": ratio(F.length(F.array_join("_words", "")), F.size("_words")),
        "distinct_share": ratio(F.size(F.array_distinct("_words")), F.size("_words")),
        "repeated_lines": 1.0 - ratio(F.size(F.array_distinct(lines)), F.size(lines)),
        **{name: ratio(F.length(F.regexp_replace(whole, outside, "")), F.length(whole))
           for name, outside in _CHARACTERS.items()},
    }).drop("_words")


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds: (statistic, "<=" or ">", value)."""

    conditions: tuple[tuple[str, str, float], ...]

    def column(self) -> Column:
        out = F.lit(True)
        for name, sign, value in self.conditions:
            out = out & ((F.col(name) <= value) if sign == "<=" else (F.col(name) > value))
        return out


@dataclass(frozen=True)
class RuleEnsemble:
    rules: tuple[tuple[Rule, float], ...]
    intercept: float

    def score(self) -> Column:
        """Probability of label 1 as an expression over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(rule.column(), weight).otherwise(0.0)
        return 1.0 / (1.0 + F.exp(-total))


def tree_paths(description: str, names: tuple[str, ...] = STATISTICS) -> list[Rule]:
    """Every path from a root to an inner node or leaf in a forest's printed trees."""
    found: dict[Rule, None] = {}
    path: list[tuple[int, tuple[str, str, float]]] = []
    for line in description.splitlines():
        test = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not test:
            continue
        depth = len(test[1])
        path = [p for p in path if p[0] < depth] + [(depth, (names[int(test[2])], test[3], float(test[4])))]
        found[Rule(tuple(sorted({p[1] for p in path})))] = None
    return list(found)


def fit_rules(counted: DataFrame, label: str, trees: int = 20, depth: int = 3, penalty: float = 0.002,
              seed: int = 7) -> RuleEnsemble:
    """Learn the ensemble from rows with :data:`STATISTICS` and a 0/1 label.

    All labelled rows are used; rows with a null label are ignored.  With one class or
    none, the ensemble has no rules and gives that class's share (0.5 without rows).
    """
    rows = counted.where(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("label"), *STATISTICS)
    positive, total = rows.agg(F.sum("label"), F.count("*")).first()
    if not total or positive in (0, total):
        return RuleEnsemble((), 0.0 if not total else 6.0 if positive else -6.0)
    assembled = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(assembled)
    rules = tree_paths(forest.toDebugString)
    if not rules:
        share = positive / total
        return RuleEnsemble((), math.log(share / (1 - share)))
    names = [f"rule{i}" for i in range(len(rules))]
    fired = rows.select("label", *[r.column().cast("double").alias(n) for r, n in zip(rules, names)])
    weighed = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(fired))
    kept = [(r, float(w)) for r, w in zip(rules, weighed.coefficients) if w]
    return RuleEnsemble(tuple(kept), float(weighed.intercept))


def score_quality(counted: DataFrame, ensemble: RuleEnsemble, score: str = "score") -> DataFrame:
    """Add the ensemble's score to rows that carry the statistics."""
    return counted.withColumn(score, ensemble.score())
