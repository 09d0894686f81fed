"""Quality filtering with two fixed rules, plus an isolation forest for low-quality text they miss.

The forest is trained unsupervised on the corpus's text statistics. Labels are used only to
calibrate the anomaly score threshold above which a document is rejected.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, ceil, col, lit

from clickloom.llm.documents import DOC_KEY, exclude_documents
from clickloom.llm.samples import collect_matrix, clean_binary_labels, bounded_sample
from clickloom.llm.statistics import ratio_columns, text_statistics
from clickloom.llm.tasks.isolation import IsolationForest
from clickloom.sources.workspace import checkpoint

_log = logging.getLogger(__name__)

# The fixed rules handle length and repetition: long texts are outliers, but not low quality.
_FOREST_RATIOS = (
    "word_length",
    "symbols_per_word",
    "alphanumeric_share",
    "capital_share",
    "plain_word_share",
    "top_word_share",
)

# Candidate thresholds are multiples of 1 / _STEPS.
_STEPS = 1000


@dataclass(frozen=True)
class QualityRules:
    """Settings for the fixed rules and the isolation forest.

    Each of the ``n_trees`` trees is trained on ``tree_rows`` documents. ``default_threshold`` is
    used if the labels lack either good or bad documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    n_trees: int = 200
    tree_rows: int = 256
    default_threshold: float = 0.65
    seed: int = 42

    def base_failed(self) -> Column:
        """Return a predicate for ``text_statistics`` rows that are too short or too repetitive."""
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        return (col("n_words") < self.min_words) | is_repetitive


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``text_statistics`` with ``base_failed``, ``anomaly``, ``threshold`` and ``kept``.

    A document is kept if it passes the fixed rules and its anomaly score is at most the threshold.
    The threshold minimises classification errors over all ``labels`` (``doc_id``, ``quality``).

    Null and empty texts count as too short. Each input row produces one output row, and identical
    texts get identical results. Calibration ignores null ids and null or conflicting labels. If
    fewer than two documents pass the fixed rules, every anomaly score is 0.5. Empty input returns
    an empty result.
    """
    statistics = checkpoint(
        text_statistics(docs).withColumn("base_failed", rules.base_failed())
    )
    passes_rules = ~col("base_failed")
    features = [ratio_columns()[name] for name in _FOREST_RATIOS]
    sample = bounded_sample(
        statistics.filter(passes_rules), DOC_KEY, rules.n_trees * rules.tree_rows
    )
    feature_matrix = collect_matrix(sample, features)
    forest = IsolationForest.grow(
        feature_matrix, rules.n_trees, rules.tree_rows, rules.seed
    )

    anomaly_score = arrow_udf(forest.anomaly_of_columns, "double")(*features)
    scored = checkpoint(statistics.withColumn("anomaly", anomaly_score))
    labelled = scored.filter(passes_rules).join(
        clean_binary_labels(labels, "quality"), "doc_id"
    )
    threshold = calibrate_threshold(labelled, rules.default_threshold)
    _log.info("documents with an anomaly above %.3f are rejected", threshold)
    is_accepted = passes_rules & (col("anomaly") <= threshold)
    return scored.withColumns({"threshold": lit(threshold), "kept": is_accepted})


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    return exclude_documents(
        docs, evaluate_quality(docs, labels, rules).filter(~col("kept"))
    )


def calibrate_threshold(labelled: DataFrame, default: float) -> float:
    """Return the median of the ``anomaly`` thresholds that minimise classification errors.

    Label 1 means good quality. Falls back to ``default`` if either class is missing.
    """
    score_bin = ceil(col("anomaly") * _STEPS)
    counts = np.zeros((2, _STEPS + 1), np.int64)
    for label, bin_index, count in (
        labelled.groupBy(col("label").cast("int"), score_bin).count().collect()
    ):
        counts[label, bin_index] = count
    false_positives, true_positives = counts.cumsum(axis=1)
    if not (false_positives[-1] and true_positives[-1]):
        return default
    errors = false_positives + true_positives[-1] - true_positives
    best_bins = np.flatnonzero(errors == errors.min())
    return int(best_bins[len(best_bins) // 2]) / _STEPS
