"""Side outputs written by jobs, and their use in downstream jobs."""

from datetime import datetime

import pytest
from clickloom.model import HASHED, LinearModel
from clickloom.operators.sketches import merge_sketches
from clickloom.plans import hashing, ingest, onehot, serving, sketches
from clickloom.sources.folder import Folder
from clickloom.sources.models import save_model
from tests import by_hand
from tests.support import add_file, assert_same_rows, read_rows, collect_rows


def stored(spark, path):
    return spark.read.parquet(str(path))


def test_validation_splits_raw_rows_into_clean_and_quarantine(spark, odd, tmp_path):
    ingest.validate_click_log(spark, odd, tmp_path)
    raw_rows = read_rows(odd, "click_log")
    valid_ids = {row.id for row in by_hand.archived(odd)}
    for table, is_valid in (("clean", True), ("quarantine", False)):
        actual = [row[:4] for row in collect_rows(stored(spark, tmp_path / table))]
        assert_same_rows(
            actual, [row for row in raw_rows if (row[0] in valid_ids) == is_valid]
        )


def test_nan_among_valid_probabilities_is_rejected(spark, tmp_path):
    probabilities = enumerate([0.2, float("nan"), 0.4])
    predictions = [(n, "scorer", datetime(2025, 1, 1), p) for n, p in probabilities]
    add_file(tmp_path, "served_predictions", predictions * 2)
    add_file(tmp_path, "click_reports", [])
    serving.prediction_row_loss(spark, tmp_path, tmp_path / "output")
    assert [
        row[0] for row in collect_rows(stored(spark, tmp_path / "output" / "rejected"))
    ] == [1]


def test_stored_sketches_can_be_merged_over_other_date_ranges(spark, odd, tmp_path):
    sketches.approx_rolling_dictionary_size(spark, odd, tmp_path)
    rows = [row for row in by_hand.archived(odd) if row.moment]
    n_rows, n_distinct = merge_sketches(
        stored(spark, tmp_path / "daily_sketches")
    ).first()
    assert n_rows == len(rows)
    assert n_distinct == pytest.approx(
        len({pair for row in rows for pair in row.pairs}), rel=0.05
    )


def test_fitted_dictionary_can_be_loaded_by_path(spark, odd, tmp_path):
    onehot.fit_observation_dictionary(spark, odd, tmp_path)
    encoded_df = onehot.onehot_ignore_unseen(
        spark, odd, dictionary=str(tmp_path / "dictionary")
    )
    assert {n_dropped for *_, n_dropped in collect_rows(encoded_df)} == {0}


@pytest.mark.parametrize(("binned_counters", "n_categories"), [(0, 3), (1, 2)])
def test_explain_hashed_weights_uses_model_hashing_settings(
    spark, tmp_path, binned_counters, n_categories
):
    add_file(
        tmp_path,
        "click_log",
        [(0, None, None, "1,1000,x"), (1, None, None, "0,1001,x")],
    )
    weights_df = spark.range(100).selectExpr("id AS idx", "id / 100 AS weight")
    model = LinearModel(HASHED, 100, 0.0, weights_df, binned_counters=binned_counters)
    save_model(model, Folder(spark, str(tmp_path / "model")))
    buckets = hashing.explain_hashed_weights(
        spark, tmp_path, str(tmp_path / "model")
    ).collect()
    assert sum(row.n_categories for row in buckets) == n_categories
    for row in buckets:
        assert row.bucket == by_hand.bucket(f"{row.top_value}{row.top_feature_id}", 100)
        assert row.weight == row.bucket / 100


def test_explain_hashed_weights_rejects_onehot_model(spark, odd):
    with pytest.raises(ValueError, match="no buckets"):
        hashing.explain_hashed_weights(spark, odd, "onehot_base")


@pytest.mark.parametrize("job", [onehot.onehot_encode_log, hashing.hash_encode_log])
def test_encoder_quarantines_invalid_lines_with_reason(spark, tmp_path, job):
    lines = ["1,a", None, "\n", "2,a", "label,f", "0.0"]
    add_file(
        tmp_path, "click_log", [(n, None, None, line) for n, line in enumerate(lines)]
    )
    job(spark, tmp_path, tmp_path / "output")
    quarantine_df = stored(spark, tmp_path / "output" / "quarantine")
    reasons = ["missing_line", "blank_line", "bad_label", "bad_label"]
    expected = list(zip(range(1, 5), lines[1:], reasons))
    assert_same_rows(quarantine_df.select("row_id", "line", "problem"), expected)
