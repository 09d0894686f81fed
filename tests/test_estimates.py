"""Test approximation and fitting jobs against their error bounds and optimal solutions."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest

from clickloom.plans import serving, sketches
from clickloom.plans.scoring_sql import SCORE_HASHED_MODEL
from clickloom.plans.serving_sql import PREDICTION_ROW_LOSS
from tests import by_hand
from tests.support import (
    Case,
    assert_same_rows,
    parametrize_cases,
    collect_rows,
    run_sql,
)


def build_cases(job) -> list[Case]:
    return [Case(job, "larger_sample"), Case(job, "odd", "cramped"), Case(job, "empty")]


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


@parametrize_cases(build_cases(sketches.approx_feature_cardinality))
def test_cardinality_is_within_tolerance_and_counts_are_exact(case, data_dir, outcome):
    values = defaultdict(list)
    for row in by_hand.archived(data_dir):
        for feature_id, value in row.pairs:
            values[feature_id].append(value)
    assert outcome.num_rows == len(values)
    for feature_id, n_rows, n_empty, estimate in collect_rows(outcome):
        assert (n_rows, n_empty) == (
            len(values[feature_id]),
            values[feature_id].count(""),
        )
        assert is_within_tolerance(estimate, len(set(values[feature_id])))


@parametrize_cases(build_cases(sketches.approx_frequent_categories))
def test_finds_all_frequent_categories_and_excludes_rare_ones(case, data_dir, outcome):
    rows = by_hand.archived(data_dir)
    counts = Counter(pair for row in rows for pair in row.pairs)
    n = len(rows)
    actual = {
        (feature_id, value): stats
        for feature_id, value, *stats in collect_rows(outcome)
    }
    assert len(actual) == outcome.num_rows
    assert actual.keys() >= {
        pair for pair, count in counts.items() if count >= 0.01 * n
    }
    for pair, (estimate, total) in actual.items():
        assert counts[pair] >= 0.005 * n >= abs(estimate - counts[pair])
        assert total == n


@parametrize_cases(build_cases(sketches.approx_score_quantiles))
def test_quantiles_are_within_rank_error_bound(case, data_dir, outcome):
    scores = np.sort(run_sql(SCORE_HASHED_MODEL, data_dir)["probability"].to_numpy())
    n = len(scores)
    assert sorted(outcome["pct"].to_pylist()) == (
        [1, 10, 25, 50, 75, 90, 99] if n else []
    )
    for pct, n_rows, probability in collect_rows(outcome):
        ranks = np.flatnonzero(np.isclose(scores, probability, rtol=1e-9, atol=0)) + 1
        assert n_rows == n
        assert np.abs(ranks - n * pct / 100).min() <= 0.001 * n + 1


@parametrize_cases(build_cases(sketches.approx_rolling_dictionary_size))
def test_rolling_dictionary_size_covers_seven_calendar_days(case, data_dir, outcome):
    rows = [row for row in by_hand.archived(data_dir) if row.moment]
    assert sorted(outcome["day"].to_pylist()) == sorted(
        {row.moment.date() for row in rows}
    )
    for day, n_rows, estimate in collect_rows(outcome):
        window_rows = [
            row for row in rows if day - timedelta(days=6) <= row.moment.date() <= day
        ]
        assert n_rows == len(window_rows)
        assert is_within_tolerance(
            estimate, len({pair for row in window_rows for pair in row.pairs})
        )


@parametrize_cases(build_cases(serving.recalibrate_scorers))
def test_recalibration_matches_isotonic_regression(case, data_dir, outcome):
    label_counts = run_sql(
        f"SELECT scorer, probability, count(*), sum(label) FROM ({PREDICTION_ROW_LOSS})"
        " WHERE label IN (0, 1) GROUP BY ALL ORDER BY ALL",
        data_dir,
    )
    expected = []
    for _, points in groupby(collect_rows(label_counts), key=lambda point: point[0]):
        points = list(points)
        fitted = by_hand.fit_isotonic([point[2:] for point in points])
        expected += [(*point[:3], rate) for point, rate in zip(points, fitted)]
    assert_same_rows(outcome, expected)
