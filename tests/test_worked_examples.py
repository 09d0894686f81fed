"""Profiling and evaluation jobs, checked against hand-computed results on small tables."""

from datetime import datetime, timedelta
from math import log, nan

import pytest

from clickloom.plans import hashing, onehot, profiling, scoring, serving
from tests.by_hand import split_of
from tests.support import Case, add_file, assert_same_rows, parametrize_cases

DAYS = [datetime(2025, 1, 6) + timedelta(days=n) for n in range(4)]

# ID 10 is assigned to the test split, 11 and 18 to validation, and the rest to train.
LOG = [
    (0, DAYS[0], "1,a,x"),
    (1, DAYS[0], "0,a,y"),
    (2, DAYS[1], "0,b"),
    (3, DAYS[1], "?,invalid"),
    (4, None, "1,a,x"),
    (10, DAYS[1], "0,a,z"),
    (11, DAYS[3], "1,c,x"),
    (18, DAYS[3], "0,c"),
]
SERVED = [(1, 0.9), (1, 0.9), (2, 0.6), (3, 0.6), (4, 0.2), (5, 0.5), (6, nan)]
OUTCOMES = [(1, 1.0), (2, 1.0), (3, 0.0), (4, 1.0), (4, 0.0), (5, None), (6, 1.0)]
TABLES = {
    "click_log": [(row_id, None, timestamp, line) for row_id, timestamp, line in LOG],
    "live_log": [
        (n, None, None, DAYS[3], line) for n, line in [(1, "1,a,x"), (2, "0,d")] * 2
    ],
    "served_predictions": [(n, "s", DAYS[0], probability) for n, probability in SERVED],
    "click_reports": [
        (n, impression_id, DAYS[0], label)
        for n, (impression_id, label) in enumerate(OUTCOMES)
    ],
    "feature_dictionaries": [
        ("log_base", 0, "a", 0),
        ("log_base", 1, "x", 1),
        *(("faulty", 0, value, idx) for value, idx in zip("abcd", (0, 0, 4, -1))),
    ],
    "stored_models": [
        ("onehot_base", "onehot", 2, 0.0, "log_base"),
        ("hashed_small", "hashed", 100, 0.0, None),
    ],
    "model_weights": [
        ("onehot_base", 0, log(3)),
        ("onehot_base", 1, log(3)),
        ("hashed_small", 38, -0.5),
    ],
}

# With 100 buckets, keys a0 and z1 hash to 38, b0 to 29, c0 to 96, x1 to 37 and y1 to 36.
SETTINGS = {
    hashing.explain_hashed_weights: {"model": "hashed_small"},
    hashing.hash_collision_sweep: {"widths": (4, 100, 32768)},
}
FULL_LOSS = (2 * log(10 / 9) + 2 * log(4) + log(4 / 3) + 2 * log(2)) / 7
EXPECTED = {
    profiling.feature_cardinality: [(0, 2), (1, 2)],
    profiling.category_frequency_histogram: [
        *((0, band, 1, band) for band in (1, 2, 4)),
        (1, 1, 2, 2),
        (1, 2, 1, 3),
    ],
    profiling.unseen_feature_rates: [
        ("test", 0, 1, 0, 0, 0.0),
        ("test", 1, 1, 1, 1, 1.0),
        ("validation", 0, 2, 2, 1, 1.0),
        ("validation", 1, 1, 0, 0, 0.0),
    ],
    profiling.nonzero_counts: [
        ("train", 7, 7, 7, 7),
        ("validation", 3, 1, 3, 3),
        ("test", 2, 1, 2, 2),
    ],
    profiling.dictionary_growth: [
        (DAYS[0].date(), 2, 3, 3),
        (DAYS[1].date(), 2, 2, 5),
        (DAYS[3].date(), 2, 1, 6),
    ],
    profiling.feature_drift: [(0, 0.5, 0.5), (1, 0.4, 0.0)],
    hashing.hash_collision_sweep: [
        (4, 6, 3, 6, 2),
        (100, 6, 5, 2, 2),
        (32768, 6, 6, 0, 1),
    ],
    hashing.explain_hashed_weights: [
        (38, -0.5, 2, 0, "a", 4),
        (29, 0.0, 1, 0, "b", 1),
        (96, 0.0, 1, 0, "c", 2),
        (37, 0.0, 1, 1, "x", 3),
        (36, 0.0, 1, 1, "y", 1),
    ],
    onehot.audit_dictionaries: [
        ("log_base", 2, 2, 0, 0, 0, True),
        ("faulty", 4, 1, 1, 2, 3, False),
    ],
    scoring.feature_ablation: [
        (0, FULL_LOSS, (3 * log(4 / 3) + 4 * log(2)) / 7),
        (1, FULL_LOSS, (2 * log(4 / 3) + 2 * log(4) + 3 * log(2)) / 7),
    ],
    serving.scorer_loss_report: [
        ("s", 1, 1, 4, 2.3, 2, -log(0.9 * 0.6 * 0.4 * 0.8) / 4)
    ],
    serving.scorer_auc: [("s", 2, 2, 3.5 / 4)],
    serving.threshold_curve: [
        ("s", 0.9, 1, 0, 1.0, 0.5, 0.0),
        ("s", 0.6, 2, 1, 2 / 3, 1.0, 0.5),
        ("s", 0.2, 2, 2, 0.5, 1.0, 1.0),
    ],
    serving.lift_by_decile: [
        ("s", 1, 1, 1, 2.0, 0.5),
        ("s", 3, 1, 1, 2.0, 1.0),
        ("s", 6, 1, 0, 0.0, 1.0),
        ("s", 8, 1, 0, 0.0, 1.0),
    ],
    serving.calibration_table: [
        ("s", 9, 1, 1, 0.9, 1.0),
        ("s", 6, 2, 1, 0.6, 0.5),
        ("s", 2, 1, 0, 0.2, 0.0),
    ],
}


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("worked")
    for table, rows in TABLES.items():
        add_file(data_dir, table, rows)
    return str(data_dir)


@parametrize_cases(
    Case(job, "worked", settings=SETTINGS.get(job, {})) for job in EXPECTED
)
def test_job_matches_hand_computed_result(case, outcome):
    assert_same_rows(outcome, EXPECTED[case.job])


def test_features_0_and_10_can_produce_same_hash_key(spark, tmp_path):
    lines = ["1,1" + ",q" * 9 + ",", "0,1", "0,2" + ",q" * 9 + ","]
    add_file(
        tmp_path, "click_log", [(n, None, None, line) for n, line in enumerate(lines)]
    )
    merged_keys_df = hashing.merged_hash_keys(spark, tmp_path)
    assert_same_rows(merged_keys_df, [(0, "1", "10", 2, 1), (10, "", "10", 2, 1)])
    assert_same_rows(
        profiling.nonzero_counts(spark, tmp_path), [("train", 23, 23, 22, 22)]
    )
