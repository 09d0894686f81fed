"""Tests for source mixing: targets against a reference allocation, and sampling probabilities."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from clickloom.llm.jobs import source_mixture
from clickloom.llm.mixing import (
    MixtureConfig,
    apply_mixture,
    plan_mixture,
    compute_document_weights,
)
from clickloom.sources.memory import create_local_df
from tests.llm.corpus import split_words
from tests.support import assert_same_rows, read_rows, collect_rows


def compute_expected_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget = 1.5 * sizes.total() - sum(capped.values())
        shares = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {s: 2.0 * sizes[s] for s in uncapped if shares[s] > 2 * sizes[s]}
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def create_weights_df(spark, weights):
    return create_local_df(spark, weights.items(), "source string, weight double")


@pytest.mark.parametrize("tables", ["larger_sample", "odd_texts"])
def test_sources_meet_targets_with_whole_epochs_and_documents(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sizes = Counter()
    by_source = defaultdict(list)
    docs = [
        (row[0], len(split_words(row[1])), row[3])
        for row in read_rows(data_dir, "documents")
    ]
    for _, size, source in docs:
        sizes[source] += size
    targets = compute_expected_targets(sizes)
    mixture = source_mixture(spark, data_dir).collect()
    expected = [
        (doc_id, size, sizes[source], targets[source]) for doc_id, size, source in docs
    ]
    assert_same_rows([row[:4] for row in mixture], expected)

    for row, n_rows in Counter(mixture).items():
        by_source[row.source].append((row.copies, row.size * n_rows))
        assert row.taken == row.copies * row.size <= 2 * row.size
    for source, rows in by_source.items():
        sampled_size = sum(copies * size for copies, size in rows)
        epochs = targets[source] // sizes[source]
        assert abs(sampled_size - targets[source]) <= max(size for _, size in rows) / 2
        assert {copies for copies, _ in rows} <= {epochs, epochs + 1}


def test_sampling_is_quality_weighted_without_replacement(cramped):
    docs_df = cramped.range(8000).selectExpr(
        "id AS doc_id", "'word' AS text", "'s' AS source"
    )
    weighted_df = compute_document_weights(docs_df, 1 + 3 * (col("doc_id") % 2))
    plans = [
        plan_mixture(
            weighted_df,
            create_weights_df(cramped, {"s": 1.0}),
            MixtureConfig(0.3, seed=seed),
        )
        for seed in (1, 2)
    ]
    sampling_rates = dict(collect_rows(plans[0].groupBy("quality").avg("copies")))
    assert sampling_rates[1] + sampling_rates[4] == pytest.approx(0.6)
    assert 1 - sampling_rates[4] == pytest.approx(
        (1 - sampling_rates[1]) ** 4, abs=0.04
    )
    assert not plans[0].exceptAll(plans[1]).isEmpty()


def test_handles_unweighted_or_empty_sources_and_invalid_quality(spark):
    rows = [
        (0, "a b", "unlisted", 1.0),
        (1, None, "silent", 1.0),
        (2, "a b", None, 1.0),
    ]
    rows += [
        (3, "a b", None, None),
        (4, "a b", None, float("nan")),
        (5, "a b", None, -1.0),
    ]
    docs_df = create_local_df(
        spark, rows, "doc_id long, text string, source string, rating double"
    )
    weighted_df = compute_document_weights(docs_df, col("rating"))
    source_weights_df = create_weights_df(
        spark, {None: 1.0, "silent": 9.0, "absent": 9.0}
    )
    for scale, expected_ids in ((0.2, [2]), (99, [2, 3, 4, 5] * 2), (0, [])):
        mixture_df = apply_mixture(
            docs_df, plan_mixture(weighted_df, source_weights_df, MixtureConfig(scale))
        )
        assert_same_rows(
            mixture_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
        )
