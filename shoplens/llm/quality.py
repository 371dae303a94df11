"""A quality score for texts that a reader can check: a short weighted list of rules.

Decision trees over plain statistics of the text (share of capitals, repeated words, symbols,
...) propose rules: each way from a tree's root to a node is a conjunction of thresholds. A
logistic regression with an L1 penalty keeps the few rules that matter and weighs them. The
outcome is a Spark column, so scoring a corpus needs no model file and no Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.shared import WORD, documents, free_name, stored, word_count

# Labelled documents that the rules are learned from, at most.
SAMPLE = 20_000
TREES, DEPTH = 24, 3
PENALTY = 0.0003


STATISTICS = ("words", "word_length", "distinct_words", "capitals", "digits", "symbols", "stops", "lines", "repeats")


def text_statistics(text: Column) -> Column:
    """The ``STATISTICS`` of a whole text as an array; a null text counts as empty.

    Shares are of the text's characters or words.
    """
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = word_count(text)
    some = F.greatest(words, F.lit(1))
    distinct = F.size(F.array_distinct(F.split(text, " ")))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    values = {
        "words": F.log1p(words),
        "word_length": F.length(text) / some,
        "distinct_words": distinct / some,
        "capitals": count(r"\p{Lu}") / chars,
        "digits": count("[0-9]") / chars,
        "symbols": count(r"[^\p{L}\p{N}\s.,]") / chars,
        "stops": count(r"[.?!](\s|$)") / some,
        "lines": count("\n") / some,
        "repeats": count(r"(?<!\S)(\S++) \1(?!\S)") / some,
    }
    return F.array(*[values[k].cast("double") for k in STATISTICS])


@dataclass(frozen=True)
class Rule:
    """Holds where every statistic in ``tests`` is at most (True) or above (False) its threshold."""

    tests: tuple[tuple[str, bool, float], ...]

    def column(self, statistics: Column) -> Column:
        out = F.lit(True)
        for name, at_most, limit in self.tests:
            value = statistics[STATISTICS.index(name)]
            out &= (value <= limit) if at_most else (value > limit)
        return out.cast("double")


@dataclass(frozen=True)
class RuleModel:
    """Rules with their weights; the score is the logistic function of their weighted sum."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, statistics: Column) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total += rule.column(statistics) * weight
        return 1 / (1 + F.exp(-total))


def tree_rules(tree: str) -> set[Rule]:
    """The rule for every node below the root of a tree in Spark's text form."""
    rules, above = set(), []
    for line in tree.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            above = [x for x in above if x[0] < depth] + [(depth, STATISTICS[int(found[2])], found[3] == "<=", float(found[4]))]
            # A later test of the same kind on the same statistic is the tighter one.
            rules.add(Rule(tuple(sorted({(x[1], x[2]): x[1:] for x in above}.values()))))
    return rules


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``statistics`` and ``label`` of up to ``most`` labelled documents, drawn by a hash of their ids."""
    drawn = (
        labels.filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
        .withColumnRenamed("doc_id", "of")
    )
    # At most ``most`` pairs of numbers.
    joined = docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("of"))
    return stored(joined.select("label", text_statistics(F.col("text")).alias("statistics")), "sample")


def learn_rules(sample: DataFrame, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY, seed: int = 7) -> RuleModel:
    """Fit rules on ``label`` (0 or 1) and ``statistics``.

    With labels of one kind only, or none, the score is the same for all texts.
    """
    n, good = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        share = (good + 1) / (n + 2)
        return RuleModel(math.log(share / (1 - share)), ())
    rows = sample.select("label", "statistics", array_to_vector("statistics").alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(rows)
    rules = sorted(set().union(*(tree_rules(t.toDebugString) for t in forest.trees)), key=lambda x: x.tests)
    if not rules:
        return RuleModel(math.log(good / (n - good)), ())
    # Most texts hold the same few sets of rules, so the sample shrinks to those sets with their counts.
    held = rows.select("label", F.array(*[r.column(F.col("statistics")) for r in rules]).alias("held"))
    sets = held.groupBy("held", "label").agg(F.count("*").alias("n")).collect()
    intercept, weights = sparse_logistic(*(np.array([r[k] for r in sets], float) for k in ("held", "label", "n")), penalty)
    return RuleModel(intercept, tuple((r, float(w)) for r, w in zip(rules, weights) if w))


def sparse_logistic(x: np.ndarray, y: np.ndarray, counts: np.ndarray, penalty: float, rounds: int = 3000) -> tuple[float, np.ndarray]:
    """Logistic regression of 0/1 labels with an L1 penalty on all weights but the intercept.

    Accelerated proximal gradient steps on rows with counts.
    """
    x, share = np.column_stack([np.ones(len(x)), x]), counts / counts.sum()
    step = 4 / np.linalg.eigvalsh((x * share[:, None]).T @ x)[-1]
    limit = np.append(0, np.full(x.shape[1] - 1, step * penalty))
    weights = ahead = np.zeros(x.shape[1])
    pace = 1.0
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ ahead, -500, 500)))
        moved = ahead - step * (x.T @ (share * (chance - y)))
        new = np.sign(moved) * np.maximum(np.abs(moved) - limit, 0)
        faster = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        weights, ahead, pace = new, new + (pace - 1) / faster * (new - weights), faster
    return float(weights[0]), weights[1:]


def held_out(doc_id: Column) -> Column:
    """Documents that no label is learned from, a third of all."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def quality_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> RuleModel:
    """Learn what ``labels.quality`` marks, from documents that aren't held out."""
    known = labels.filter(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return learn_rules(labelled_sample(docs, known, sample))


def with_score(docs: DataFrame, model: RuleModel, name: str = "score") -> DataFrame:
    """All rows with the further column ``score``, from 0 to 1; a null text counts as empty."""
    # The function's argument stands for the statistics, so a filter on the score computes them once too.
    scores = F.transform(F.array(text_statistics(F.col("text"))), model.score)
    return docs.select(*[F.col(f"`{c}`") for c in docs.columns], scores[0].alias(name))


def keep_good(docs: DataFrame, model: RuleModel, least: float = 0.5) -> DataFrame:
    """The rows that score at least ``least``, with the columns of ``docs``."""
    score = free_name(docs, "score")
    return with_score(docs, model, score).filter(F.col(score) >= least).drop(score)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    docs = documents(spark, folder).select("doc_id", "text")
    model = quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return with_score(docs, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
