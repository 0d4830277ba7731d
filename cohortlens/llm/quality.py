"""Quality classifier: a sparse ensemble of rules over text statistics.

Trees fitted to labelled documents suggest rules: the conditions on the way
from the root to any node. A logistic regression with an L1 penalty weighs the
rules and sets most weights to zero. What remains is compiled into one column
expression, so that scoring is part of Spark's generated code.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.toxicity import labelled_sample

CONDITION = re.compile(r"(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text that tell prose from noise; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    n_chars = F.greatest(F.length(text), F.lit(1))
    n_words = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    return {
        "words": n_words.cast("double"),
        "word_length": n_chars / n_words,
        "upper_case": count("[A-Z]") / n_chars,
        "symbols": count(r"[!#$%&*+/<=>@\[\]\\^_`{|}~]") / n_chars,
        "stops": count("[.?!]") / n_words,
        "repeated_words": count(r"(?<!\S)(\S++) \1(?!\S)") / n_words,
    }


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; a rule is a tuple of (statistic, "<=" or ">", threshold)."""

    rules: tuple[tuple[tuple[tuple[str, str, float], ...], float], ...]
    intercept: float

    def score(self, statistics: dict[str, Column]) -> Column:
        """Probability of good quality."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(rule_column(rule, statistics), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def rule_column(rule: tuple[tuple[str, str, float], ...], statistics: dict[str, Column]) -> Column:
    """Whether all conditions of a rule hold."""
    holds = F.lit(True)
    for name, sign, threshold in rule:
        holds = holds & (statistics[name] <= threshold if sign == "<=" else statistics[name] > threshold)
    return holds


def tree_rules(tree: str, names: list[str]) -> set[tuple[tuple[str, str, float], ...]]:
    """The path to every node of a tree, from its printed form, as conditions in a fixed order."""
    rules, path = set(), []
    for line in tree.splitlines():
        if match := CONDITION.search(line):
            depth = len(line) - len(line.lstrip())
            path = [(d, c) for d, c in path if d < depth]
            path.append((depth, (names[int(match[1])], match[2], float(match[3]))))
            rules.add(tuple(sorted(c for _, c in path)))
    return rules


def fit_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000, trees: int = 8, depth: int = 3,
                penalty: float = 0.001, label: str = "quality") -> RuleEnsemble:
    """Fit the ensemble on ``max_documents`` labelled documents at the most.

    If all labels are equal, if there are none, or if no statistic tells them
    apart, the ensemble has no rules and scores their mean, or 1 without any.
    """
    sample = labelled_sample(docs, labels, label, max_documents)
    names = list(text_statistics(F.col("text")))
    rows = sample.select("label", *(c.alias(n) for n, c in text_statistics(F.col("text")).items())).checkpoint().coalesce(4)
    seen = rows.agg(F.min("label").alias("low"), F.max("label").alias("high")).first()
    if seen["low"] is None or seen["low"] == seen["high"]:
        return RuleEnsemble((), -10.0 if seen["high"] == 0 else 10.0)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, minInstancesPerNode=2, subsamplingRate=0.5,
                                    featureSubsetStrategy="onethird", seed=7).fit(vectors)
    rules = sorted(set().union(*(tree_rules(t.toDebugString, names) for t in forest.trees)))
    if not rules:
        share = rows.agg(F.avg("label")).first()[0]
        return RuleEnsemble((), math.log(share / (1 - share)))
    statistics = {n: F.col(n) for n in names}
    held = rows.select("label", F.array(*(rule_column(r, statistics).cast("double") for r in rules)).alias("held"))
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=30).fit(
        held.select("label", array_to_vector("held").alias("features")))
    weighted = tuple((r, float(w)) for r, w in zip(rules, lasso.coefficients) if w)
    return RuleEnsemble(weighted, float(lasso.intercept))


def score_quality(docs: DataFrame, model: RuleEnsemble, carry: list[str], text_column: str = "text") -> DataFrame:
    """``doc`` (a struct of the ``carry`` columns) and ``score`` (0 to 1) of every whole text.

    Null and empty texts are scored by their statistics like any other text.
    """
    statistics = text_statistics(docs[text_column])
    # Inlined from a one-element array, the statistics are computed once a text:
    # the optimiser doesn't copy them into every rule, nor into later filters.
    rows = docs.select(F.struct(*(docs[c] for c in carry)).alias("doc"), F.inline(F.array(F.struct(*(c.alias(n) for n, c in statistics.items())))))
    return rows.select("doc", model.score({n: F.col(n) for n in statistics}).alias("score"))
