"""Trainer parity with MLlib's optimiser, and edge cases that jobs do not exercise."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.mllib.classification import LogisticRegressionWithSGD
from pyspark.mllib.linalg import SparseVector
from pyspark.mllib.regression import LabeledPoint

from clickloom.limits import BROADCAST_BYTES
from clickloom.model import HASHED
from clickloom.sources.folder import Folder
from clickloom.sources.memory import create_local_df
from clickloom.sources.workspace import get_shared_folder
from clickloom.tasks.descent import Descent
from clickloom.training import sharded
from clickloom.training import trainer as trainer_module
from clickloom.training.trainer import Fit, Trainer
from tests import by_hand
from tests.support import assert_same_rows, stages_run

ROWS = [
    (1.0, [2, 3], [1.0, 1.0]),
    (0.0, [1, 4, 5], [1.0, 2.0, 0.5]),
    (0.0, [0, 3, 6], [1.0, 1.0, -1.0]),
    (1.0, [], []),
]


def examples(spark):
    schema = "split string, label double, indices array<int>, amounts array<double>"
    return create_local_df(spark, [("train", *row) for row in ROWS], schema)


def assert_matches_reference_model(model, iterations):
    rows = [(label, Counter(dict(zip(*vector)))) for label, *vector in ROWS]
    expected = by_hand.run_gradient_descent(rows, iterations)
    assert_same_rows(model.weights, list(expected.weights.items()))
    assert model.intercept == pytest.approx(expected.intercept)


@pytest.mark.filterwarnings("ignore:Deprecated in 2.0.0")
@pytest.mark.parametrize(
    ("session", "descent", "stops_early"),
    [
        ("spark", Descent(), False),
        ("spark", Descent(step=1.0, penalty=0.5), True),
        ("spark", Descent(iterations=3, intercept=False), False),
        ("cramped", Descent(step=1.0, intercept=False, tolerance=0.3), True),
        (
            "spark",
            Descent(iterations=9, step=2.0, penalty=0.08, penalty_type="l1"),
            False,
        ),
        (
            "cramped",
            Descent(iterations=3, step=2.0, penalty=0.08, penalty_type="l1"),
            False,
        ),
        ("spark", Descent(iterations=3, penalty=0.5, penalty_type="none"), False),
    ],
)
def test_training_matches_mllib_gradient_descent(
    request, session, descent, stops_early
):
    spark = request.getfixturevalue(session)
    points = [LabeledPoint(label, SparseVector(7, *vector)) for label, *vector in ROWS]
    expected = LogisticRegressionWithSGD.train(
        spark.sparkContext.parallelize(points, 1),
        iterations=descent.iterations,
        step=descent.step,
        regParam=descent.penalty,
        regType=None if descent.penalty_type == "none" else descent.penalty_type,
        intercept=descent.intercept,
        convergenceTol=descent.tolerance,
    )
    with Trainer(examples(spark), [Fit(descent)], amounts="amounts") as trainer:
        model = trainer.run().model(HASHED, 7)
    assert_same_rows(
        model.weights, list(enumerate(expected.weights.toArray().tolist()))
    )
    assert model.intercept == pytest.approx(expected.intercept)
    assert (model.iterations < descent.iterations) == stops_early


def test_tree_aggregation_of_task_sums_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(trainer_module, "_MAX_TASK_ENTRIES", 1)
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.setting, "128")
    with Trainer(
        examples(session), [Fit(Descent(iterations=2))], amounts="amounts"
    ) as trainer:
        assert_matches_reference_model(trainer.run().model(HASHED, 7), 2)


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_clearing_cache_does_not_affect_training_or_earlier_models(request, session):
    spark = request.getfixturevalue(session)
    with Trainer(examples(spark), [Fit()], amounts="amounts") as trainer:
        trainer.step(1, {0: ["train"]})
        first_model = trainer.model(HASHED, 7)
        spark.catalog.clearCache()
        trainer.step(2, {0: ["train"]})
        assert_matches_reference_model(trainer.model(HASHED, 7), 2)
    assert_matches_reference_model(first_model, 1)


def test_sharded_passes_skip_routing_hot_indices_and_clean_up_scratch_tables(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.setting, "64")
    df = session.range(40, numPartitions=4).selectExpr(
        "'train' AS split",
        "double(id % 2) AS label",
        "array(0, 1 + id % 2, 10 + id) AS indices",
    )
    shared_dir = Path(get_shared_folder(spark).path)
    scratch_before = set(shared_dir.glob("scratch-*"))
    with Trainer(
        df, [Fit(Descent(iterations=2))], progress=Folder(session, str(tmp_path))
    ) as trainer:
        model = trainer.run().model(HASHED, 50)
        trainer.save()
        routed_df = trainer._coefficients.routes({(0, "train")}).select("idx")
        assert_same_rows(routed_df, [(10 + n,) for n in range(40)])
    assert set(shared_dir.glob("scratch-*")) == scratch_before
    expected = by_hand.run_gradient_descent(
        [(n % 2, Counter([0, 1 + n % 2, 10 + n])) for n in range(40)], 2
    )
    assert_same_rows(model.weights, list(expected.weights.items()))


def wide_examples(spark, n_rows):
    """Build rows with one index common to all, ten shared within a group and ten unique per row."""
    return spark.range(n_rows, numPartitions=4).selectExpr(
        "'train' AS split",
        "double(id % 3 = 0) AS label",
        "concat(array(0L), sequence(1 + id % 7 * 10, 10 + id % 7 * 10),"
        " sequence(100 + id * 10, 109 + id * 10)) AS indices",
    )


def test_sharded_pass_shuffles_arrays_instead_of_one_row_per_weight(cramped):
    fits = [
        Fit(Descent(penalty_type=penalty_type)) for penalty_type in ("none", "l1", "l2")
    ]
    splits_by_fit = dict.fromkeys(range(3), ["train"])
    with Trainer(wide_examples(cramped, 500), fits) as trainer:
        trainer.step(1, splits_by_fit)
        with stages_run(cramped) as stages:
            trainer.step(2, splits_by_fit)
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 100


def test_sharded_weights_are_recomputed_from_last_checkpoint(cramped, monkeypatch):
    monkeypatch.setattr(sharded, "_PASSES_PER_CHECKPOINT", 2)
    df = wide_examples(cramped, 30)
    with Trainer(df, [Fit()]) as trainer:
        for iteration in range(1, 5):
            trainer.step(iteration, {0: ["train"]})
            for cached_rdd in cramped.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
        model = trainer.model(HASHED, 400)
    expected = by_hand.run_gradient_descent(
        [(row.label, Counter(row.indices)) for row in df.collect()], 4
    )
    assert_same_rows(model.weights, list(expected.weights.items()))


def test_sharded_fits_support_different_hot_indices(cramped):
    df = cramped.range(40, numPartitions=4).selectExpr(
        "string(id % 2) AS split",
        "double(id % 3 = 0) AS label",
        "array(id % 2, 2 + id) AS indices",
    )
    with Trainer(
        df, [Fit(Descent(iterations=2), [split]) for split in "01"]
    ) as trainer:
        weights_df = trainer.run().weights()
    expected = []
    for fit_id in (0, 1):
        fit_rows = [
            (float(n % 3 == 0), Counter([fit_id, 2 + n])) for n in range(fit_id, 40, 2)
        ]
        expected += [
            (fit_id, *entry)
            for entry in by_hand.run_gradient_descent(fit_rows, 2).weights.items()
        ]
    assert_same_rows(weights_df, expected)


def test_step_rejects_splits_not_configured_for_fit(spark):
    with Trainer(examples(spark), [Fit()]) as trainer, pytest.raises(
        ValueError, match="set up"
    ):
        trainer.step(1, {0: ["validation"]})


def test_non_binary_labels_are_rejected(spark):
    with pytest.raises(PythonException, match="labels of 0 or 1"):
        Trainer(examples(spark).replace(0.0, -1.0, "label"), [Fit()])


@pytest.mark.parametrize(
    "setting", [{"iterations": 0}, {"step": 0.0}, {"penalty": -1.0}]
)
def test_invalid_hyperparameters_are_rejected(setting):
    with pytest.raises(ValueError, match="must be positive"):
        Descent(**setting)


def test_unknown_penalty_type_is_rejected():
    with pytest.raises(ValueError, match="penalty_type"):
        Descent(penalty_type="elastic")
