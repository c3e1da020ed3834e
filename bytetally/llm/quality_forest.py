"""Quality rules by an isolation forest on rule statistics.

Ordinary documents resemble each other in their rule statistics; junk differs in
one or more of them. Random splits divide the space of the statistics, and a
document that few splits set apart from good ones is anomalous. Splits fall
anywhere in the range of all labelled documents, so a statistic that is the same
for every good document, such as no symbols at all, still sets junk apart. The
forest is fitted on a bounded sample of labelled rows (``SAMPLE``); the threshold is
calibrated on the scores of all labelled rows,
and every document is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TREES = 128
PER_TREE = 2048
MAX_DEPTH = 11
SAMPLE = 30_000      # labelled rows that the forest may be fitted on
SCORE_STEPS = 10_000
MAX_LOSS = 0.002    # share of good labelled documents that may be rejected
MIN_WORDS = 50
MAX_REPEATED = 50   # percent of words in repeated 3-word windows


def rule_features(counts: Column) -> Column:
    """Ratios of the counts of a text, as an array; they don't depend on its length.

    Square roots spread small shares, which matter as much as large ones.
    """
    words = F.greatest(counts["n_words"], F.lit(1))
    lines = F.greatest(counts["n_lines"], F.lit(1))
    letters = F.greatest(counts["n_letters"], F.lit(1))
    return F.array(*map(F.sqrt, (
        counts["word_chars"] / words, counts["n_symbols"] / words, counts["n_marks"] / words,
        counts["n_dup_lines"] / lines, counts["n_repeat_words"] / words,
        counts["n_upper"] / letters)))


@dataclass
class IsolationForest:
    """Trees as arrays: the children of node i are 2i + 1 and 2i + 2.

    ``feature`` is -1 at a leaf, where ``cut`` holds the length of the path.
    """

    feature: np.ndarray
    cut: np.ndarray
    usual: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly from 0 to 1 of each row; short paths score high."""
        depth = np.zeros(len(rows))
        each = np.arange(len(rows))
        for feature, cut in zip(self.feature, self.cut):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(MAX_DEPTH):
                split = feature[node]
                right = rows[each, split] >= cut[node]
                node = np.where(split < 0, node, 2 * node + 1 + right)
            depth += cut[node]
        return 2.0 ** (-depth / len(self.feature) / self.usual)


def _usual_path(rows: int) -> float:
    """Mean path length of an unsuccessful search in a binary tree of ``rows`` keys."""
    return 2 * (np.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows if rows > 2 else float(rows == 2)


def fit_forest(good: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int = 1) -> IsolationForest:
    """Random splits between ``low`` and ``high`` until they part the rows of ``good``."""
    random = np.random.default_rng(seed)
    feature = np.full((TREES, 2 ** (MAX_DEPTH + 1)), -1, dtype=np.int8)
    cut = np.zeros(feature.shape, dtype=np.float32)
    per_tree = min(PER_TREE, len(good))
    for tree in range(TREES):
        todo = [(0, 0, good[random.choice(len(good), per_tree, replace=False)], low, high)]
        while todo:
            node, depth, rows, least, most = todo.pop()
            varied = np.flatnonzero(most > least)
            if depth == MAX_DEPTH or len(rows) < 2 or not len(varied):
                cut[tree, node] = depth + _usual_path(len(rows))
                continue
            chosen = random.choice(varied)
            feature[tree, node] = chosen
            cut[tree, node] = at = random.uniform(least[chosen], most[chosen])
            right = rows[:, chosen] >= at
            inner = np.arange(len(low)) == chosen
            todo += [(2 * node + 1, depth + 1, rows[~right], least, np.where(inner, at, most)),
                     (2 * node + 2, depth + 1, rows[right], np.where(inner, at, least), most)]
    return IsolationForest(feature, cut, max(_usual_path(per_tree), 1.0))


def _anomaly(forest: IsolationForest, features: Column) -> Column:
    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(forest.scores(np.stack(rows.to_numpy())) if len(rows) else [], dtype="float64")

    return score(features)


def _base_failed(counts: Column) -> Column:
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED * counts["n_words"])


@dataclass
class QualityRules:
    """A fitted forest and the anomaly from which a document is rejected."""

    forest: IsolationForest | None
    threshold: float


def fit_rules(counted: DataFrame, labels: DataFrame) -> QualityRules:
    """Fit on ``counted(doc_id, counts)`` and ``labels(doc_id, quality)``, quality 1 being good.

    Only documents that pass the base rules count, since the others go anyway.
    A document with several labels is good only if all are; null labels don't
    count. Without labelled documents of both kinds nothing is rejected.
    """
    verdicts = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = (counted.where(~_base_failed(F.col("counts"))).join(verdicts, "doc_id")
             .select("quality", rule_features(F.col("counts")).alias("features")))
    sample = known.orderBy(F.xxhash64("features"), "quality").limit(SAMPLE).toPandas()
    if sample["quality"].nunique() < 2:
        return QualityRules(None, 1.0)
    rows = np.stack(sample["features"].to_numpy())
    forest = fit_forest(rows[sample["quality"] > 0], rows.min(axis=0), rows.max(axis=0))
    step = F.floor(_anomaly(forest, F.col("features")) * SCORE_STEPS).cast("int")
    scored = (known.withColumn("step", step).groupBy("step")
              .agg(F.sum("quality").alias("good"), F.count("*").alias("all")).toPandas().sort_values("step"))
    good_from = scored["good"][::-1].cumsum()[::-1]
    allowed = scored["step"][good_from <= MAX_LOSS * scored["good"].sum()]
    return QualityRules(forest, (allowed.min() if len(allowed) else SCORE_STEPS) / SCORE_STEPS)


def judge(counted: DataFrame, rules: QualityRules) -> DataFrame:
    """Add ``base_failed``, ``anomaly`` and ``kept`` to rows with ``counts``.

    Texts that are too short or repeat themselves fail whatever the forest says;
    null and empty texts are too short.
    """
    counts = F.col("counts")
    anomaly = _anomaly(rules.forest, rule_features(counts)) if rules.forest else F.lit(0.0)
    return (counted.withColumn("base_failed", _base_failed(counts)).withColumn("anomaly", anomaly)
            .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < rules.threshold)))
