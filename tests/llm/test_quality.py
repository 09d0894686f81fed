"""Tests for text statistics, the isolation forest and the rule ensemble."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickloom.llm.jobs import quality_scores, quality_verdicts
from clickloom.llm.logistic import log_loss, minimize
from clickloom.llm.quality_rules import calibrate_threshold
from clickloom.llm.rule_ensemble import (
    SplitCondition,
    RuleEnsemble,
    RuleFitConfig,
    fit_rule_ensemble,
)
from clickloom.llm.samples import clean_binary_labels, bounded_sample
from clickloom.llm.statistics import text_statistics
from clickloom.llm.tasks.counting import COUNTS, count_texts
from clickloom.llm.tasks.isolation import IsolationForest
from clickloom.sources.memory import create_local_df
from tests.llm.corpus import generate_text, create_documents_df, split_words
from tests.support import assert_same_rows, read_rows, collect_rows


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeats),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text("aab  \n\n\r\x0b\x1c\xa0é😀#|", max_size=40), min_size=1, max_size=6
    )
)
def test_counts_match_reference_and_respect_text_boundaries(texts):
    counts = count_texts(pa.array(["not counted", *texts])[1:])
    assert list(zip(*(counts[name] for name in COUNTS[:5]))) == list(
        map(base_counts, texts)
    )


def test_additional_counts_match_known_values():
    counts = count_texts(pa.array(["Go go, go 42\n\nGO!! é go"]))
    assert [counts[name][0] for name in COUNTS[5:]] == [2, 11, 3, 2, 5, 6, 2]


@pytest.mark.parametrize("tables", ["larger_sample", "odd_texts"])
def test_verdicts_match_reference_counts_and_reject_rule_failures(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for doc_id, text, *_ in read_rows(data_dir, "documents"):
        counts = base_counts(text)
        expected.append((doc_id, *counts, counts[0] < 50 or 2 * counts[4] > counts[0]))
    verdicts = quality_verdicts(spark, data_dir).collect()
    assert_same_rows([row[:7] for row in verdicts], expected)
    assert all(
        row.kept != (row.base_failed or row.anomaly > row.threshold) for row in verdicts
    )


def test_isolation_forest_rejects_low_quality_docs_that_pass_base_rules(
    spark, larger_sample
):
    labels = {
        doc_id: quality for doc_id, quality, _ in read_rows(larger_sample, "labels")
    }
    passed = quality_verdicts(spark, larger_sample).filter("NOT base_failed").collect()
    assert np.mean([row.kept for row in passed if labels.get(row.doc_id) == 1]) > 0.98
    assert np.mean([row.kept for row in passed if labels.get(row.doc_id) == 0]) < 0.1
    unlabelled = [row for row in passed if row.doc_id not in labels]
    assert (
        np.mean([row.kept == (row.n_symbols < row.n_words / 5) for row in unlabelled])
        > 0.97
    )


def test_anomaly_score_is_highest_for_outlier_and_neutral_for_constant_data():
    rows = np.vstack([np.random.default_rng(0).normal(size=(300, 2)), [[9, 9]]])
    scores = IsolationForest.grow(rows, 100, 256, seed=0).anomaly(rows)
    assert scores.argmax() == 300 and np.median(scores) < 0.5 < 0.75 < scores[300]
    for constant_rows in (np.ones((1, 2)), np.ones((9, 2))):
        assert IsolationForest.grow(constant_rows, 5, 256, 0).anomaly(
            rows
        ) == pytest.approx(0.5)


@pytest.mark.parametrize(
    ("labelled", "threshold"),
    [
        ([(0.3, 1), (0.5, 1), (0.7, 0), (0.8, 0), (0.9, 1)], 0.6),
        ([(0.3, 1)], 0.65),
        ([], 0.65),
    ],
)
def test_threshold_is_midpoint_of_optimal_range_or_default(spark, labelled, threshold):
    labelled_df = create_local_df(spark, labelled, "anomaly double, label int")
    assert calibrate_threshold(labelled_df, 0.65) == pytest.approx(threshold, abs=0.002)


def test_drops_invalid_and_conflicting_labels(spark):
    rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (3, 0), (4, 7), (None, 1)]
    labels_df = clean_binary_labels(
        create_local_df(spark, rows, "doc_id long, quality int"), "quality"
    )
    assert_same_rows(labels_df, [(1, 1.0), (3, 0.0)])


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        collect_rows(bounded_sample(spark.range(0, 9000, 1, n), ["id"], 50))
        for n in (1, 7)
    )
    assert first == second and len(first) == 50
    assert bounded_sample(spark.range(20), ["id"], 50).count() == 20


def test_lasso_solution_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(200, 8))
    labels = (features[:, 0] - features[:, 1] + rng.normal(size=200) > 0).astype(float)
    loss = log_loss(features, labels, np.ones(200))
    weights = minimize([loss], np.full(8, 0.08))
    gradient = loss(weights)[1]
    assert (
        np.flatnonzero(weights).tolist() == [0, 1] and abs(gradient[2:]).max() <= 0.08
    )
    assert gradient[:2] == pytest.approx([-0.08, 0.08], abs=1e-4)


def test_rules_compile_to_one_expression(spark):
    rule = (
        SplitCondition("n_words", True, 1.5),
        SplitCondition("symbols_per_word", False, 0.5),
    )
    ensemble = RuleEnsemble(-1.0, {rule: 3.0, rule[:1]: 0.5})
    stats_df = text_statistics(create_documents_df(spark, ["a b#", "a# b#", None]))
    scores_df = stats_df.select("doc_id", ensemble.score())
    assert_same_rows(
        scores_df,
        [(n, 1 / (1 + np.exp(-logit))) for n, logit in enumerate([2.5, -0.5, -1])],
    )
    assert "+3.000 if n_words > 1.5 and symbols_per_word <= 0.5" in str(ensemble)


def test_sparse_rule_ensemble_learns_feature_interaction(spark):
    rng = random.Random(5)
    flags = [(rng.random() < 0.5, rng.random() < 0.3) for _ in range(600)]
    texts = [
        generate_text(n, 30 + 60 * is_long) + " #" * 9 * is_noisy
        for n, (is_long, is_noisy) in enumerate(flags)
    ]
    labels = [
        (n, int(is_long == is_noisy)) for n, (is_long, is_noisy) in enumerate(flags)
    ]
    stats_df = text_statistics(create_documents_df(spark, texts))
    labels_df = create_local_df(spark, labels[:400], "doc_id long, quality int")
    ensemble = fit_rule_ensemble(stats_df, labels_df, RuleFitConfig(max_labels=300))
    assert 0 < len(ensemble.weights) <= 20
    predicted = collect_rows(
        stats_df.select("doc_id", F.round(ensemble.score()).cast("int"))
    )
    assert len(set(predicted) & set(labels[400:])) >= 196


def test_quality_predictions_are_accurate_on_held_out_documents(spark, larger_sample):
    labels = {
        doc_id: quality for doc_id, quality, _ in read_rows(larger_sample, "labels")
    }
    held_out = quality_scores(spark, larger_sample).filter("held_out").collect()
    correct = [
        row.predicted == labels[row.doc_id] for row in held_out if row.doc_id in labels
    ]
    assert np.mean(correct) > 0.97
