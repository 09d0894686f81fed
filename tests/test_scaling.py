"""Driver result size, shuffle volume and per-task load in training and scoring."""

import math

import pytest

from clickloom.limits import BROADCAST_BYTES, GROUP_BYTES
from clickloom.model import HASHED, INTERCEPT_CATEGORY, LinearModel
from clickloom.operators import scoring
from clickloom.plans import sites
from clickloom.sources.memory import create_local_df
from clickloom.training import trainer as trainer_module
from clickloom.training.trainer import Fit, Trainer
from tests import by_hand
from tests.odd_tables import START
from tests.support import add_file, assert_same_rows, physical_plan, stages_run


class CoefficientStoreChosen(Exception):
    """Raised to abort a job as soon as the trainer selects a coefficient store."""


@pytest.fixture
def placement_of(spark, tmp_path, monkeypatch):
    """Return a function that reports a job's coefficient placement and number of fits.

    By default, one model is within the broadcast limit but fifty exceed it.
    """
    # Synthetic log lines.
    add_file(
        tmp_path, "click_log", [(n, 1, START, f"{n % 2},a{n},b{n}") for n in range(300)]
    )
    session = spark.newSession()
    session.conf.set(GROUP_BYTES.setting, 1000)

    def make_store_stub(placement):
        def store_stub(blocks, n_tasks, start, settings):
            raise CoefficientStoreChosen(placement, len(settings))

        return store_stub

    def get_placement(job, broadcast_bytes=32_000):
        session.conf.set(BROADCAST_BYTES.setting, broadcast_bytes)
        with pytest.raises(CoefficientStoreChosen) as exc_info:
            job(session, str(tmp_path))
        return exc_info.value.args

    monkeypatch.setattr(
        trainer_module, "BroadcastCoefficients", make_store_stub("driver")
    )
    monkeypatch.setattr(
        trainer_module, "ShardedCoefficients", make_store_stub("executors")
    )
    return get_placement


def measure_pass_result_bytes(spark, indices_expr: str) -> int:
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.setting, 1 << 20)
    df = session.range(8, numPartitions=4).selectExpr(
        "'train' AS split", "1d AS label", indices_expr
    )
    with Trainer(df, [Fit()]) as trainer, stages_run(session) as stages:
        trainer.step(1, {0: ["train"]})
    return sum(stage.resultSize() for stage in stages)


def test_wide_model_gradient_is_not_collected_to_driver(spark):
    disjoint_indices_expr = "sequence(id * 7500, id * 7500 + 7499) AS indices"
    assert 0 < measure_pass_result_bytes(spark, disjoint_indices_expr) < 4 * 60_000


def test_score_per_group_shuffles_only_distinct_categories(cramped):
    weights = [
        (week, f, str(v), week / 4)
        for week in (0, 1)
        for f in range(4)
        for v in range(20)
    ]
    weights += [(week, *INTERCEPT_CATEGORY, 0.0) for week in (0, 1)]
    weights_df = create_local_df(
        cramped, weights, "week long, feature_id int, value string, weight double"
    )
    df = cramped.range(3000, numPartitions=2).selectExpr(
        "id", "int(id % 3) AS week", "array_repeat(string(id % 20), 5) AS features"
    )
    with stages_run(cramped) as stages:
        scored = scoring.score_per_group(df, weights_df, "week").toArrow()
    expected_by_week = [(0.5, 1), (1 / (1 + math.exp(-1)), 1), (None, 5)]
    assert_same_rows(
        scored, [(n, n % 3, *expected_by_week[n % 3]) for n in range(3000)]
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 3000


def test_task_gradients_are_aggregated_before_collection(spark, monkeypatch):
    monkeypatch.setattr(trainer_module, "_MAX_TASK_ENTRIES", 10_002)
    vector_bytes = 12 * 5000
    result_bytes = measure_pass_result_bytes(spark, "sequence(1, 5000) AS indices")
    assert vector_bytes < result_bytes < 2 * vector_bytes


def test_score_hashed_avoids_per_model_digest_conversion(spark):
    def make_model(width):
        weights = [(by_hand.bucket("a0", width), 1.0)]
        return LinearModel(
            HASHED, width, 0.0, create_local_df(spark, weights, "idx int, weight float")
        )

    feature_lists = [["a"], [], ["a", None], None]
    df = create_local_df(
        spark, enumerate(feature_lists), "id long, features array<string>"
    )
    scored_df = scoring.score_hashed(
        df, {"narrow": make_model(100), "wide": make_model(2**31 - 1)}
    )
    assert "conv(" not in physical_plan(scored_df)
    p = 1 / (1 + math.exp(-1))
    assert_same_rows(
        scored_df, [(0, p, p), (1, 0.5, 0.5), (2, None, p), (3, None, 0.5)]
    )
