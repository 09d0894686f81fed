"""Row numbers, running totals and top-N rows without moving a whole table or group to one task.

An unpartitioned window, or a window over a heavily skewed group, runs in a single task. These
operators range-partition and sort the rows instead. Each partition is processed independently
and then offset by the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from clickloom.functions.vectors import array_literal
from clickloom.operators.lookup import fits_broadcast
from clickloom.sources.workspace import checkpoint
from clickloom.tasks.running import running_sums

Order = Sequence[str | Column]
Amounts = Mapping[str, str | Column]

RANGE_ID = "_range"
_RANGE_POSITION = "_place"
_GROUP = "_group"

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33

# Number of salt buckets each group is spread over in the first top-N pass.
_SALT_BUCKETS = 1024


def with_position(df: DataFrame, order_by: Order, name: str = "position") -> DataFrame:
    """Add a consecutive, zero-based row number in the given sort order."""
    ranged_df = sort_into_ranges(df, order_by)
    return ranged_df.select(*df.columns, global_position(ranged_df).alias(name))


def running_totals(
    df: DataFrame, order_by: Order, amounts: Amounts, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add inclusive cumulative sums of the integer ``amounts`` in the given sort order.

    With ``group_by``, sums are computed per group and ``<name>_overall`` holds the group total.
    Nulls count as 0. The rows are shuffled once, then sorted and summed in the same stage.
    """
    cumsum_udf = arrow_udf(running_sums, "long").asNondeterministic()
    amounts = {
        name: zeroifnull(amount).cast("long") for name, amount in amounts.items()
    }
    local_sums = {name: cumsum_udf(amount) for name, amount in amounts.items()}
    ranged_df = checkpoint(_ranged(df, [*group_by, *order_by]).withColumns(local_sums))
    if group_by:
        totals = _apply_group_offsets(ranged_df, amounts, group_by)
    else:
        offsets = _compute_range_offsets(ranged_df, amounts)
        totals = ranged_df.withColumns(
            {name: offsets[name] + col(name) for name in amounts}
        )
    return totals.drop(RANGE_ID, _RANGE_POSITION)


def top_n_per_group(
    df: DataFrame, n: int, order_by: Order, group_by: Sequence[str]
) -> DataFrame:
    """Return the top ``n`` rows of each group with a one-based ``rank``.

    Below the window group limit threshold, Spark limits each task to ``n`` rows per group.
    There can be a million tasks, so a salted first pass reduces those candidates further. At or
    above the threshold Spark would shuffle whole groups, so ranking uses range partitions.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n < threshold:
        salted = df.withColumn("_heat", spark_partition_id() % _SALT_BUCKETS)
        candidates = _filter_by_rank(salted, n, order_by, [*group_by, "_heat"]).select(
            df.columns
        )
        return _filter_by_rank(candidates, n, order_by, group_by)
    ranked = running_totals(df, order_by, {"rank": lit(1)}, group_by).filter(
        col("rank") <= n
    )
    return ranked.select(*df.columns, col("rank").cast("int"))


def _filter_by_rank(
    df: DataFrame, n: int, order_by: Order, group_by: Sequence[str]
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def sort_into_ranges(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort the rows, adding ``RANGE_ID`` and the position within the range.

    The result can be reused for several row numberings. It is checkpointed because Spark
    resamples the range boundaries for each query.
    """
    return checkpoint(_ranged(df, order_by))


def global_position(df: DataFrame) -> Column:
    """Return the consecutive global row number for the output of ``sort_into_ranges``."""
    return _compute_range_offsets(df, {"n_rows": lit(1)})["n_rows"] + col(
        _RANGE_POSITION
    )


def _ranged(df: DataFrame, order_by: Order) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position = monotonically_increasing_id() % _ROWS_PER_PARTITION
    return sorted_df.withColumns(
        {RANGE_ID: spark_partition_id(), _RANGE_POSITION: position}
    )


def _sum_aggregates(amounts: Amounts) -> list[Column]:
    return [F.sum(amount).alias(name) for name, amount in amounts.items()]


def _compute_range_offsets(df: DataFrame, amounts: Amounts) -> dict[str, Column]:
    """Return each amount's total over all preceding ranges. Collects one row per range."""
    totals = {
        row[RANGE_ID]: row
        for row in df.groupBy(RANGE_ID).agg(*_sum_aggregates(amounts)).collect()
    }
    offsets = {}
    for name in amounts:
        sums = (
            totals[r][name] if r in totals else 0 for r in range(max(totals, default=0))
        )
        offsets[name] = array_literal(list(accumulate(sums, initial=0)), "long")[
            col(RANGE_ID)
        ]
    return offsets


def _apply_group_offsets(
    df: DataFrame, amounts: Amounts, group_by: Sequence[str]
) -> DataFrame:
    """Convert per-range running sums to per-group running sums.

    Uses a join because the number of groups is unbounded. A group's rows are contiguous within
    a range, so they share one offset, derived from the running sum of their last row.
    """
    # Struct equality is null-safe for fields, so a null key is treated as a regular group.
    keyed_df = df.withColumn(_GROUP, struct(*group_by))
    window = Window.partitionBy(_GROUP)
    last_sums = [
        max_by(name, _RANGE_POSITION).alias(f"_last_{name}") for name in amounts
    ]
    subtotals = keyed_df.groupBy(_GROUP, RANGE_ID).agg(
        *_sum_aggregates(amounts), *last_sums
    )
    offset_cols = [
        (F.sum(name).over(window.orderBy(RANGE_ID)) - col(f"_last_{name}")).alias(name)
        for name in amounts
    ]
    overall = [F.sum(name).over(window).alias(f"{name}_overall") for name in amounts]
    offsets = checkpoint(
        subtotals.select(
            _GROUP, RANGE_ID, struct(*offset_cols).alias("_shift"), *overall
        )
    )
    if fits_broadcast(offsets):
        offsets = broadcast(offsets)
    totals = {name: col(name) + col("_shift")[name] for name in amounts}
    return (
        keyed_df.join(offsets, [_GROUP, RANGE_ID])
        .withColumns(totals)
        .drop(_GROUP, "_shift")
    )
