"""A quality classifier made of few rules.

Shallow trees are grown on text statistics of labelled documents.  Every path
from a root is a conjunction of thresholds, that is a rule.  A logistic
regression with an L1 penalty then gives most rules no weight, and the rest
become one column expression, so scoring runs no model code.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.text import let, words_of
from trafficlens.operators.materialize import materialize
from trafficlens.tables import table_path

STATISTICS = ("words", "mean_word_chars", "distinct_words", "distinct_line_share", "words_per_line", "symbols",
              "marks", "bars", "capitals", "digits", "non_ascii")
#: Most labelled documents that a fit reads; beyond it, those with the lowest hash of their id are used.
FIT_ROWS = 20_000


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and the statistics of each text, most of them per word; all are finite, also for empty texts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counts = docs.select("doc_id", text.alias("text"), F.split(text, "\n").alias("lines"), let(
        words_of(text), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))
        .alias("words"))
    words = F.greatest(F.col("words.all"), F.lit(1))

    def per_word(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern)) / words

    values = {
        "words": F.log1p(F.col("words.all")),
        "mean_word_chars": F.char_length("text") / words,
        "distinct_words": F.col("words.distinct") / words,
        "distinct_line_share": F.size(F.array_distinct("lines")) / F.size("lines"),
        "words_per_line": F.log1p(words / F.size("lines")),
        "symbols": per_word(r"[#*$%&<>{}\[\]=+~^\\]"),
        "marks": per_word("[!?]"),
        "bars": per_word(r"\|"),
        "capitals": per_word("[A-Z]"),
        "digits": per_word("[0-9]"),
        "non_ascii": per_word(r"[^\x00-\x7F]"),
    }
    return counts.select("doc_id", F.xxhash64("text").alias("text_hash"), *(values[name].cast("double").alias(name) for name in STATISTICS))


#: Statistic, whether its value must be above the threshold (else at most it), threshold.
Condition = tuple[str, bool, float]


def tree_rules(description: str) -> list[tuple[Condition, ...]]:
    """Every path from a root in the text that Spark prints for a tree ensemble, once each."""
    rules: dict[tuple[Condition, ...], None] = {}
    path: list[tuple[int, Condition]] = []
    for indent, feature, sign, threshold in re.findall(
            r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", description, re.M):
        path = [(outer, condition) for outer, condition in path if outer < len(indent)]
        path.append((len(indent), (STATISTICS[int(feature)], sign == ">", float(threshold))))
        rules[tuple(sorted({condition for _, condition in path}))] = None
    return list(rules)


def rule_column(rule: tuple[Condition, ...]) -> Column:
    tests = [F.col(name) > threshold if above else F.col(name) <= threshold for name, above, threshold in rule]
    return reduce(Column.__and__, tests)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a document's log odds are the intercept and the weights of the rules that hold."""

    intercept: float
    weights: dict[tuple[Condition, ...], float]

    def score(self) -> Column:
        held = [F.when(rule_column(rule), weight).otherwise(0.0) for rule, weight in self.weights.items()]
        return 1 / (1 + F.exp(-reduce(Column.__add__, held, F.lit(self.intercept))))


def fit_rules(labelled: DataFrame, trees: int = 24, depth: int = 3, penalty: float = 0.002,
              rows: int = FIT_ROWS, seed: int = 7) -> RuleModel:
    """Learn from ``doc_id``, the statistics and ``label`` (0 or 1).

    At most ``rows`` documents are used.  With one class only, or no rows, the
    model is that class's (or an even) score for everything.
    """
    sample = labelled.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(rows)
    sample = materialize(sample.withColumn("features", array_to_vector(F.array(*STATISTICS)))
                         .withColumn("label", F.col("label").cast("double")))
    count, positive = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if positive in (0, count):
        return RuleModel(0.0 if count == 0 else 9.0 if positive else -9.0, {})
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird",
                                    subsamplingRate=0.5, minInstancesPerNode=5, seed=seed).fit(sample)
    rules = tree_rules(forest.toDebugString)
    held = sample.select("label", array_to_vector(F.array(*(rule_column(r).cast("double") for r in rules)))
                         .alias("features"))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(
        held.persist())
    held.unpersist()
    weights = {rule: float(w) for rule, w in zip(rules, fitted.coefficients.toArray(), strict=True) if w}
    return RuleModel(float(fitted.intercept), weights)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``score`` (0 to 1, higher is better) of each document, null and empty texts too.

    The hash tells apart different texts that share an id or have none.

    ``labels`` has ``doc_id`` and ``quality``; rows with a null in either are skipped.
    """
    statistics = materialize(text_statistics(docs))
    labelled = statistics.join(labels.filter("quality is not null").select("doc_id", F.col("quality").alias("label")),
                               "doc_id")
    return statistics.select("doc_id", "text_hash", fit_rules(labelled).score().alias("score"))


def may_learn(doc_id: Column) -> Column:
    """True for two thirds of the documents; the others are held out to measure the classifier."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, having learned from the labels of those not held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels")).filter(may_learn(F.col("doc_id")))
    return score_quality(docs, labels).select(
        "doc_id", (~may_learn(F.col("doc_id"))).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
