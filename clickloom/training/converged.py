"""Train hashed-feature models to convergence with Spark ML's quasi-Newton solvers.

A solver that reaches ``max_iterations`` logs a warning and its model has ``converged=False``.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    size,
    spark_partition_id,
    struct,
    unwrap_udt,
)

from clickloom.functions.categories import bin_counters
from clickloom.functions.vectors import to_ml_vector
from clickloom.model import HASHED, LinearModel
from clickloom.operators.hashing import count_buckets, with_buckets
from clickloom.operators.metrics import click_counts, loss_summary
from clickloom.operators.scoring import score_with_models
from clickloom.operators.splits import TRAIN, VALIDATION, filter_splits
from clickloom.sources.memory import create_local_df
from clickloom.sources.workspace import checkpoint

_log = logging.getLogger(__name__)

_TOLERANCE = 1e-4

# Spark ML broadcasts every weight, which takes 32 MiB at this width. ``Trainer`` has no such limit.
_MAX_WIDTH = 2**22

# Every task returns a dense gradient; below this row count, sending it costs more than computing it.
_MIN_TASK_ROWS = 25_000

# The solver caches 12 bytes per entry, so a task reads about 150 MB at most in each pass.
_MAX_TASK_ENTRIES = 12_000_000

# Gradients merged at each level of the solver's tree aggregation. The driver is the last level.
_FAN_IN = 4


class _Examples(NamedTuple):
    """Labelled feature vectors in size-bounded partitions, with row and click counts."""

    vectors: DataFrame
    n_rows: int
    n_clicks: int


def _prepare_ml_examples(df: DataFrame, width: int) -> _Examples:
    """Build hashed feature vectors, checkpointed because the solver reads them before caching.

    Vectors are several times larger than their input file splits, so the rows are repartitioned
    if any partition has too many entries.
    """
    if width > _MAX_WIDTH:
        raise ValueError(
            f"Spark ML takes at most {_MAX_WIDTH} buckets here, not {width}"
        )
    hashed_df = checkpoint(with_buckets(df.select("label", "features"), width))
    entry_count = F.sum(size("indices") + 1).alias("n_entries")
    partition_stats = hashed_df.groupBy(spark_partition_id()).agg(
        *click_counts(), entry_count
    )
    totals = partition_stats.agg(
        *map(F.sum, ["n_rows", "n_clicks", "n_entries"]), F.max("n_entries")
    )
    n_rows, n_clicks, n_entries, max_partition_entries = (
        total or 0 for total in totals.first()
    )
    min_partitions = max(1, math.ceil(n_entries / _MAX_TASK_ENTRIES))
    target_partitions = math.ceil(n_rows / _MIN_TASK_ROWS)
    if max_partition_entries > _MAX_TASK_ENTRIES:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        hashed_df = hashed_df.repartition(
            max(min_partitions, min(parallelism, target_partitions))
        )
    else:
        hashed_df = hashed_df.coalesce(max(min_partitions, target_partitions))
    vector = to_ml_vector(width, col("indices"), col("counts")).alias("features")
    return _Examples(
        checkpoint(count_buckets(hashed_df).select("label", vector)), n_rows, n_clicks
    )


def _solve(examples: DataFrame, width: int, **params: float) -> LinearModel:
    depth = max(2, math.ceil(math.log(examples.rdd.getNumPartitions(), _FAN_IN)))
    solver = LogisticRegression(family="binomial", standardization=False, **params)
    fitted = solver.setTol(_TOLERANCE).setAggregationDepth(depth).fit(examples)
    iterations = fitted.summary.totalIterations
    converged = iterations < solver.getMaxIter()
    if not converged:
        _log.warning(
            "the solver stopped at its limit of %d iterations: %s", iterations, params
        )
    dense = fitted.coefficients.toArray()
    nonzero = np.flatnonzero(dense)
    weights = examples.sparkSession.createDataFrame(
        pa.table({"idx": nonzero, "weight": dense[nonzero]})
    )
    model = LinearModel(HASHED, width, fitted.intercept, weights)
    return replace(model, iterations=iterations, converged=converged)


def fit_sparse(
    df: DataFrame, width: int, penalty: float, max_iterations: int
) -> LinearModel | None:
    """Minimise mean log loss plus ``penalty`` times the L1 norm of the non-intercept weights.

    The model includes every bucket observed in ``df``, even those with zero weight. Returns None
    unless both classes are present, as there is no minimum otherwise.
    """
    examples, n_rows, n_clicks = _prepare_ml_examples(df, width)
    if not 0 < n_clicks < n_rows:
        return None
    model = _solve(
        examples, width, regParam=penalty, elasticNetParam=1.0, maxIter=max_iterations
    )
    bucket = explode(unwrap_udt("features")["indices"].cast("array<long>")).alias("idx")
    observed_buckets = examples.select(bucket).distinct()
    return replace(
        model, weights=observed_buckets.join(model.weights, "idx", "left").fillna(0.0)
    )


def fit_best(
    df: DataFrame,
    width: int,
    n_counters: int,
    priors: Sequence[float],
    max_iterations: int,
) -> LinearModel:
    """Fit an L2-regularised model per prior and return the one with the lowest validation loss.

    Models are fitted on the train split; test rows are not read. The first ``n_counters`` features
    are binned by magnitude. Each prior is the precision of a Gaussian prior on the weights; unlike
    a penalty on the mean loss, it suits any dataset size. Falls back to the first prior if there
    are no validation rows, and to an intercept-only model if either class is missing.
    """
    df = df.withColumn("features", bin_counters(col("features"), n_counters))
    examples, n_rows, n_clicks = _prepare_ml_examples(filter_splits(df, TRAIN), width)
    if not 0 < n_clicks < n_rows:
        log_odds = float(np.log((n_clicks + 1) / (n_rows - n_clicks + 1)))
        empty_weights = create_local_df(df.sparkSession, [], "idx long, weight double")
        return LinearModel(HASHED, width, log_odds, empty_weights)

    def fit_with_prior(prior: float) -> LinearModel:
        return _solve(examples, width, regParam=prior / n_rows, maxIter=max_iterations)

    with ThreadPoolExecutor(len(priors)) as pool:
        models = pool.map(
            inheritable_thread_target(df.sparkSession)(fit_with_prior), priors
        )
        candidates = {str(i): model for i, model in enumerate(models)}
    losses = loss_summary(
        score_with_models(filter_splits(df, VALIDATION), candidates), "model_name"
    )
    best_name = (
        losses.agg(F.min(struct("log_loss", "model_name"))["model_name"]).first()[0]
        or "0"
    )
    return replace(candidates[best_name], binned_counters=n_counters)
