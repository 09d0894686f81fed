"""Reproducible train, validation and test splits.

``DataFrame.randomSplit`` depends on how the rows are partitioned. These splits hash the row id
and the seed instead, so they are stable across file layouts, task retries and appends to the log.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, floor, lit, when

from clickloom.functions.hashing import hex_to_long, md5_digits

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
DEFAULT_SEED = 42


def uniform_draw(row_id: Column, seed: int) -> Column:
    """Map the first 32 bits of the MD5 digest of ``<seed>:<row_id>`` to a number in [0, 1)."""
    digest = md5_digits(concat(lit(f"{seed}:"), row_id.cast("string")))
    return hex_to_long(digest, 1, 8) / 2**32


def assign_fold(row_id: Column, n_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign each row to one of ``n_folds`` equally likely folds, numbered from 0."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {n_folds}")
    return floor(n_folds * uniform_draw(row_id, seed)).cast("int")


@dataclass(frozen=True)
class SplitRule:
    """Split names, their relative weights and the hash seed."""

    weights: Sequence[float] = (0.8, 0.1, 0.1)
    seed: int = DEFAULT_SEED
    names: Sequence[str] = (TRAIN, VALIDATION, TEST)

    def __post_init__(self) -> None:
        if not len(self.weights) == len(self.names) == len(set(self.names)):
            raise ValueError(
                f"need one weight for each of the distinct splits {self.names}"
            )
        if not all(0 <= weight < math.inf for weight in self.weights) or not any(
            self.weights
        ):
            raise ValueError(
                f"weights must be finite, non-negative, not all 0: {self.weights}"
            )
        # Convert to tuples so that rules built from lists (e.g. from JSON) still compare equal.
        object.__setattr__(self, "weights", tuple(self.weights))
        object.__setattr__(self, "names", tuple(self.names))

    def split_of(self, row_id: Column) -> Column:
        """Return the name of the split whose interval in [0, 1) contains the row's uniform draw."""
        draw = uniform_draw(row_id, self.seed)
        total_weight = math.fsum(self.weights)
        split = lit(self.names[-1])
        for end in reversed(range(1, len(self.names))):
            upper_bound = math.fsum(self.weights[:end]) / total_weight
            split = when(draw < upper_bound, self.names[end - 1]).otherwise(split)
        return split


def with_split(
    rows: DataFrame, rule: SplitRule = SplitRule(), id_col: str = "row_id"
) -> DataFrame:
    """Add a ``split`` column with each row's assigned split."""
    return rows.withColumn("split", rule.split_of(col(id_col)))


def filter_splits(rows: DataFrame, *names: str) -> DataFrame:
    """Return the rows in the named splits."""
    return rows.filter(col("split").isin(*names))


@contextmanager
def cached_splits(
    rows: DataFrame, rule: SplitRule = SplitRule()
) -> Iterator[dict[str, DataFrame]]:
    """Yield a DataFrame per split, cached from one scan for reuse and unpersisted on exit."""
    cached_df = with_split(rows, rule).persist()
    try:
        yield {name: filter_splits(cached_df, name) for name in rule.names}
    finally:
        cached_df.unpersist()
