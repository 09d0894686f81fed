"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from clickloom.operators.features import parse_lines
from clickloom.operators.hashing import hash_encode
from clickloom.operators.onehot import onehot_encode
from clickloom.operators.scoring import score, score_vectors, score_with_models
from clickloom.plans import profiling, serving
from clickloom.sources.models import Catalog
from clickloom.sources.tables import read_table
from tests.support import physical_plan


@pytest.fixture
def rows(spark, sample):
    return parse_lines(read_table(spark, sample, "click_log")).select(
        "row_id", "features"
    )


def test_hashing_and_narrow_scoring_avoid_shuffles_and_python_udfs(spark, sample, rows):
    for df in (
        hash_encode(rows),
        score(rows, Catalog(spark, sample).model("hashed_small")),
    ):
        plan = physical_plan(df)
        assert not re.search("Exchange|Python|Arrow", plan)
        assert plan.count("md5(") == plan.count("split(") == 1


def test_lookups_within_broadcast_limit_avoid_shuffles(spark, sample, rows):
    onehot, wide = map(Catalog(spark, sample).model, ["onehot_base", "hashed_wide"])
    vectors_df = onehot_encode(rows, onehot.dictionary)
    for df in (
        vectors_df,
        score_vectors(vectors_df, onehot),
        score(rows, onehot),
        score(rows, wide),
    ):
        plan = physical_plan(df)
        assert not re.search("Exchange|Generate|BatchEvalPython", plan)
        assert plan.count("split(") == 1


def test_hashed_models_of_different_widths_share_one_digest(spark, sample, rows):
    names = ["hashed_current", "hashed_small", "hashed_wide"]
    models = {name: Catalog(spark, sample).model(name) for name in names}
    assert physical_plan(score_with_models(rows, models)).count("md5(") == 1


@pytest.mark.parametrize(
    "job", [profiling.category_click_rates, profiling.unseen_feature_rates]
)
def test_profiling_parses_once_prunes_columns_and_uses_partial_aggregation(
    spark, sample, job
):
    plan = physical_plan(job(spark, sample))
    assert plan.count("FileScan") == plan.count("split(replace") == 1
    assert "partial_count" in plan and "logged_at" not in plan


@pytest.mark.parametrize(
    "job",
    [
        profiling.sorted_distinct_features,
        serving.threshold_curve,
        serving.recalibrate_scorers,
    ],
)
def test_no_window_spans_entire_table_or_group(spark, sample, job):
    plan = physical_plan(job(spark, sample))
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)
    partition_specs = re.findall(r"- Window \[.*?\], \[(.*?)\]", plan)
    # Partitioning by ``_group`` is safe: it only exists on the totals (one row per range).
    assert all(
        re.fullmatch(r"_group#\d+|(\w+#\d+, )*_range#\d+", keys)
        for keys in partition_specs
    )


@pytest.mark.parametrize("job", [serving.threshold_curve])
def test_running_totals_do_not_reshuffle_sorted_ranges(spark, sample, job):
    assert not re.search(r"\bExchange|Sort", physical_plan(job(spark, sample)))
