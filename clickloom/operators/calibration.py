"""Measure and correct the calibration of each scorer against observed click rates."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, explode, floor, last, least, lit, sequence

from clickloom.limits import GROUP_BYTES
from clickloom.operators.metrics import click_counts
from clickloom.operators.ordering import (
    RANGE_ID,
    global_position,
    sort_into_ranges,
    with_position,
)
from clickloom.operators.ranking import count_by_probability
from clickloom.sources.workspace import checkpoint
from clickloom.tasks.pooling import POOL_SCHEMA, pool_violators

_ORDER = ["scorer", "probability"]

# Estimated task memory per pool, including Arrow and Python overhead.
_POOL_BYTES = 128


def calibration_bins(labelled: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare mean probability with click rate in equal-width bins. The last bin includes 1."""
    bin_index = least(floor(n_bins * col("probability")), lit(n_bins - 1)).cast("int")
    return (
        labelled.groupBy("scorer", bin_index.alias("band"))
        .agg(*click_counts(), avg("probability").alias("mean_probability"))
        .withColumn("click_rate", col("n_clicks") / col("n_rows"))
    )


def fit_isotonic_calibration(labelled: DataFrame) -> DataFrame:
    """Fit a least-squares isotonic regression from each scorer's probabilities to click rates.

    The pool adjacent violators algorithm gives the same result in any merge order. Sorted pools
    are therefore split into bounded chunks and merged independently, repeating with shifted
    boundaries until nothing merges. The pool count drops quickly, so two iterations are typical.
    """
    points = sort_into_ranges(count_by_probability(labelled), _ORDER)
    pools = points.select(
        "scorer",
        "probability",
        col(RANGE_ID).alias("first_range"),
        col(RANGE_ID).alias("last_range"),
        "n_rows",
        "n_clicks",
        global_position(points).alias("position"),
    )
    chunk_size = max(GROUP_BYTES.of(labelled.sparkSession) // _POOL_BYTES, 2)
    prev_n_pools = points.count()
    unchanged_iterations = 0
    for offset in cycle([0, chunk_size // 2]):
        chunks = pools.withColumn(
            "piece", floor((col("position") + offset) / chunk_size)
        )
        by_chunk = chunks.groupBy("scorer", "piece")
        merged = checkpoint(by_chunk.applyInArrow(pool_violators, POOL_SCHEMA))
        n_pools = merged.count()
        unchanged_iterations = (
            unchanged_iterations + 1 if n_pools == prev_n_pools else 0
        )
        if prev_n_pools + offset <= chunk_size or unchanged_iterations == 2:
            return _with_pool_rates(points, merged)
        pools = with_position(merged, _ORDER)
        prev_n_pools = n_pools


def _with_pool_rates(points: DataFrame, pools: DataFrame) -> DataFrame:
    """Insert each pool's start into the ranges it spans and forward-fill its rate to the points."""
    pool_starts = pools.select(
        "scorer",
        "probability",
        explode(sequence("first_range", "last_range")).alias(RANGE_ID),
        (col("n_clicks") / col("n_rows")).alias("rate"),
    )
    fill_window = (
        Window.partitionBy("scorer", RANGE_ID)
        .orderBy("probability", col("rate").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        points.unionByName(pool_starts, allowMissingColumns=True)
        .withColumn("calibrated", last("rate", ignorenulls=True).over(fill_window))
        .filter(col("rate").isNull())
        .select("scorer", "probability", "n_rows", "calibrated")
    )
