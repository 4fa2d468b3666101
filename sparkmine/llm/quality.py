"""Text quality classifier: a sparse ensemble of rules over simple statistics of a text.

Shallow trees are grown on labelled documents. Every path from a root is a rule,
a conjunction of a few thresholds. A logistic regression with an L1 penalty keeps
the rules that matter and weighs them. Rules and weights then become one Spark
column expression, so scoring a corpus needs no model object and no Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.common import let, save

#: Labelled documents that a model is fitted to, at most; chosen by a hash of their id.
TRAINING_ROWS = 20_000

#: A condition: index of the statistic, threshold, whether the statistic lies above it.
Condition = tuple[int, float, bool]


def statistics(text: Column) -> dict[str, Column]:
    """The statistics of a whole text that rules may use. All are 0 for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"\s+"), "")
    n = F.greatest(F.size(words), F.lit(1))
    without = lambda signs: F.length(text) - F.length(F.translate(text, signs, ""))
    return {
        "log_words": F.log1p(F.size(words)),
        "word_length": F.length(text) / n,
        "distinct": F.size(F.array_distinct(words)) / n,
        "signs": without("#$%&*+<=>@[]^_{}~\\") / n,
        "bars": (F.length(text) - F.length(F.replace(text, F.lit("|"), F.lit("")))) / n,
        "shouts": (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))) / n,
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}\p{Lu}")) / n,
        "repeats": let(words, lambda w: F.size(F.filter(w, lambda x, i: (i > 0) & (x == F.get(w, i - 1))))) / n,
    }


@dataclass
class RuleModel:
    """Rules with their weights; the score is the logistic function of the weights of all rules that hold."""

    names: list[str]
    rules: list[tuple[Condition, ...]]
    weights: list[float]
    intercept: float

    def score(self, values: dict[str, Column]) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights, strict=True):
            total = total + F.when(holds(rule, [values[n] for n in self.names]), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...], values: list[Column]) -> Column:
    return reduce(and_, (values[i] > F.lit(t) if above else values[i] <= F.lit(t) for i, t, above in rule))


def tree_rules(model) -> list[tuple[Condition, ...]]:
    """Every path from a tree's root to any of its nodes, each path once."""
    found: set[tuple[Condition, ...]] = set()

    def walk(node, path: dict[tuple[int, bool], float]) -> None:
        if path:
            found.add(tuple(sorted((i, t, above) for (i, above), t in path.items())))
        if node.getClass().getSimpleName() == "InternalNode":
            i, t = node.split().featureIndex(), node.split().threshold()
            walk(node.leftChild(), path | {(i, False): min(t, path.get((i, False), t))})
            walk(node.rightChild(), path | {(i, True): max(t, path.get((i, True), t))})

    for tree in model.trees:
        walk(tree._call_java("rootNode"), {})
    return sorted(found)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS, trees: int = 16, depth: int = 3, penalty: float = 2e-4, seed: int = 7) -> RuleModel:
    """Fits the rules to at most ``rows`` labelled documents.

    ``labels`` has doc_id and a column of 0 and 1; null labels don't count. With
    no label, or only one kind, the model has no rule and scores the smoothed share of 1.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    values = statistics(F.col("text"))
    names = list(values)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    known = save(known.select("label", *(v.cast("double").alias(n) for n, v in values.items())), "labelled").coalesce(8).cache()
    n, ones = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, n):
        known.unpersist()
        share = (ones + 1) / (n + 2)
        return RuleModel(names, [], [], math.log(share / (1 - share)))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird", minInstancesPerNode=5)
    rules = tree_rules(forest.fit(VectorAssembler(inputCols=names, outputCol="features").transform(known)))
    columns = [F.col(n) for n in names]
    hits = known.select("label", array_to_vector(F.array(*(holds(r, columns).cast("double") for r in rules))).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(hits)
    known.unpersist()
    kept = [(r, float(w)) for r, w in zip(rules, lasso.coefficients, strict=True) if w]
    return RuleModel(names, [r for r, _ in kept], [w for _, w in kept], lasso.intercept)


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """The documents with score, 0 to 1, for their whole text; higher means that label 1 is likelier.

    Null and empty texts get the score of a text whose statistics are all 0. An
    input column named score gives way.
    """
    values = statistics(F.col("text"))
    row = F.struct(*(c for c in docs.columns if c != "score")).alias("row")
    # A filter on the score must not pass below the statistics: they would be computed anew in each of its rules. Row numbers hold it up.
    measured = docs.select(row, *(v.alias(n) for n, v in values.items()), F.monotonically_increasing_id().alias("number"))
    measured = measured.where("number >= 0")
    return measured.select("row.*", model.score({n: F.col(n) for n in values}).alias("score"))
