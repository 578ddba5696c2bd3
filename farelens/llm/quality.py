"""A quality classifier made of readable rules, run as Spark column expressions.

Shallow decision trees over text statistics propose rules: every path from a root to a node is
a conjunction of comparisons. A logistic model with a lasso penalty picks and weighs a few of
them, and those are compiled into one column expression, so scoring needs no Python.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.logistic import Marks, fit

#: (statistic, "<=" or ">", threshold); a rule holds when all its comparisons do.
Comparison = tuple[str, str, float]
Rule = tuple[Comparison, ...]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; all are 0 for a null or empty one."""
    text = F.coalesce(text.cast("string"), F.lit(""))

    def per_char(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / F.greatest(F.length(text), F.lit(1))

    words = F.split(text, r"\s+")
    return {
        "chars": F.length(text).cast("double"),
        "upper_share": per_char(r"\p{Lu}"),
        "digit_share": per_char(r"\p{Nd}"),
        "symbol_share": per_char(r"[^\p{L}\p{N}\s.,;:'\"()-]"),
        "bar_share": per_char(r"\|"),
        "stop_share": per_char(r"[.!?]"),
        "line_share": per_char(r"\n"),
        "word_length": F.length(text) / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
    }


def _tree_rules(x: np.ndarray, y: np.ndarray, names: list[str], depth: int, least: int, path: Rule = ()) -> list[Rule]:
    """The rules of a tree grown greedily by Gini impurity; thresholds are quantiles of the node's rows."""
    if depth == 0 or len(y) < 2 * least or y.min() == y.max():
        return []
    best = (1e-9, 0, 0.0)
    for j in range(x.shape[1]):
        for cut in np.unique(np.quantile(x[:, j], np.linspace(0.02, 0.98, 33), method="nearest")):
            left = x[:, j] <= cut
            n, positive = left.sum(), y[left].sum()
            if least <= n <= len(y) - least:
                p, q, all_ = positive / n, (y.sum() - positive) / (len(y) - n), y.mean()
                gain = all_ * (1 - all_) - (n * p * (1 - p) + (len(y) - n) * q * (1 - q)) / len(y)
                best = max(best, (gain, j, float(cut)))
    gain, j, cut = best
    if gain <= 1e-9:
        return []
    left, rules = x[:, j] <= cut, []
    for side, sign in ((left, "<="), (~left, ">")):
        here = (*path, (names[j], sign, cut))
        rules += [here, *_tree_rules(x[side], y[side], names, depth - 1, least, here)]
    return rules


def _holds(rule: Rule, x: np.ndarray, names: list[str]) -> np.ndarray:
    return np.logical_and.reduce([x[:, names.index(n)] <= cut if sign == "<=" else x[:, names.index(n)] > cut
                                  for n, sign, cut in rule])


def learn_rules(x: np.ndarray, y: np.ndarray, names: list[str], trees: int = 24, depth: int = 3,
                penalty: float = 1e-3, seed: int = 11) -> tuple[list[tuple[Rule, float]], float]:
    """Weighted rules and the intercept; ``x`` holds one row of statistics for each label in ``y``."""
    random, rules = np.random.default_rng(seed), {}
    for _ in range(trees if len(y) else 0):
        rows = random.choice(len(y), min(len(y), 4000))
        columns = np.sort(random.choice(len(names), max(1, len(names) * 2 // 3), replace=False))
        found = _tree_rules(x[np.ix_(rows, columns)], y[rows], [names[c] for c in columns], depth, max(5, len(rows) // 200))
        rules.update(dict.fromkeys(found))
    held = [_holds(rule, x, names) for rule in rules]
    row, column = np.nonzero(np.array(held).T) if held else (np.zeros(0, int), np.zeros(0, int))
    weights, bias = fit(Marks(row, column, len(y), len(held), np.zeros((len(y), 0))), y, penalty, 400)
    return [(rule, float(w)) for rule, w in zip(rules, weights) if w], bias


def rules_column(rules: list[tuple[Rule, float]], bias: float) -> Column:
    """The probability of a good text as an expression over the statistics' columns."""
    def holds(rule: Rule) -> Column:
        return reduce(lambda a, b: a & b, [F.col(n) <= cut if sign == "<=" else F.col(n) > cut for n, sign, cut in rule])
    total = reduce(lambda a, b: a + b, [F.when(holds(rule), w).otherwise(0.0) for rule, w in rules], F.lit(bias))
    return 1 / (1 + F.exp(-total))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, train_rows: int = 20_000) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 where ``score >= threshold``).

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a null in either are
    ignored. At most ``train_rows`` labelled documents, picked by a hash of their id, train the
    rules; every document is scored on its whole text. Null and empty texts get the score of a
    text whose statistics are all 0. With no labels of one kind, all scores are equal. Repeated
    rows get equal scores.
    """
    sample = labels.select(F.col("doc_id").alias("__id"), F.col("quality").cast("double").alias("__y")) \
        .filter("__id is not null and __y is not null").distinct().orderBy(F.xxhash64("__id"), "__id", "__y").limit(train_rows)
    statistics = text_statistics(F.col("text"))
    names = list(statistics)
    train = docs.join(F.broadcast(sample), F.col("doc_id") == F.col("__id")).select("__y", *[c.alias(n) for n, c in statistics.items()]).toPandas()
    rules, bias = learn_rules(train[names].to_numpy(float), train["__y"].to_numpy(float), names)
    return docs.select("doc_id", *[c.alias(n) for n, c in statistics.items()]).select("doc_id", rules_column(rules, bias).alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
