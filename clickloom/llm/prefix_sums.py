"""Global prefix sums computed from per-range totals, using only Spark SQL functions.

Rows are range-partitioned at fixed boundary keys. A row's range depends only on its key and is
stable across queries and retries, so totals from a narrow projection also apply to the full rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    from_json,
    get,
    lit,
    row_number,
    sort_array,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from clickloom.functions.vectors import array_literal
from clickloom.operators.long_form import unique_column_name

# Key sampling affects only partition balance, not the resulting sums.
_SAMPLES_PER_RANGE = 200
_MAX_SAMPLES = 1_000_000


def bisect_right(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    steps = [1 << power for power in reversed(range(length.bit_length()))]
    return aggregate(array_literal(steps, "int"), lit(0), advance)


@dataclass(frozen=True)
class RangeBoundaries:
    """Range start keys, with the cumulative amount and row count preceding each range."""

    bounds: Column
    amounts_before: list[int]
    rows_before: list[int]

    @classmethod
    def measure(cls, df: DataFrame, key: Column, amount: Column) -> RangeBoundaries:
        """Compute boundaries and totals for one range of the struct ``key`` per shuffle partition.

        ``df`` must already be materialised.
        """
        n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        keyed = df.select(key.alias("key"), amount.alias("amount"))
        fraction = min(
            1.0, min(_SAMPLES_PER_RANGE * n_ranges, _MAX_SAMPLES) / max(df.count(), 1)
        )
        sorted_keys = transform(
            sort_array(collect_list("key")), lambda key: to_json(key)
        )
        sample = keyed.sample(fraction, seed=0).agg(sorted_keys).first()[0]
        split_keys = [
            sample[i * len(sample) // n_ranges] for i in range(1, n_ranges) if sample
        ]
        bounds = from_json(
            lit(f"[{','.join(split_keys)}]"), ArrayType(keyed.schema[0].dataType)
        )

        by_range = keyed.groupBy(bisect_right(bounds, len(split_keys), col("key")))
        amounts = [0] * (len(split_keys) + 1)
        counts = [0] * (len(split_keys) + 1)
        for range_id, total, count in by_range.agg(
            F.sum("amount"), F.count("*")
        ).collect():
            amounts[range_id], counts[range_id] = total, count
        return cls(bounds, [0, *accumulate(amounts)], [0, *accumulate(counts)])

    @property
    def total(self) -> int:
        return self.amounts_before[-1]

    @property
    def has_hot_key(self) -> bool:
        """Whether any range has a heavily skewed row count, which only duplicate keys can cause."""
        sizes = [end - start for start, end in pairwise(self.rows_before)]
        return max(sizes) > 2 * sum(sizes) / len(sizes) + _SAMPLES_PER_RANGE

    def with_sums(
        self,
        df: DataFrame,
        key: Column,
        amount: Column,
        offset_col: str,
        position_col: str,
    ) -> DataFrame:
        """Add the preceding rows' total amount as ``offset_col`` and count as ``position_col``.

        ``df`` must have the same keys and amounts that were passed to ``measure``. It is shuffled
        once, and each output partition holds one range, sorted by key.
        """
        n_ranges = len(self.rows_before) - 1
        range_col = unique_column_name(df, "range")
        with_range = df.withColumn(
            range_col, bisect_right(self.bounds, n_ranges - 1, key)
        )
        window = Window.partitionBy(range_col).orderBy(key)
        running_sum = F.sum(amount).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        amounts_before = array_literal(self.amounts_before, "long")[col(range_col)]
        rows_before = array_literal(self.rows_before, "long")[col(range_col)]
        prefix_sums = {
            offset_col: amounts_before + running_sum - amount,
            position_col: rows_before + row_number().over(window) - 1,
        }
        return (
            with_range.repartitionById(n_ranges, range_col)
            .withColumns(prefix_sums)
            .drop(range_col)
        )
