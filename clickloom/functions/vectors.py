"""Numeric vectors stored as plain arrays, which Catalyst can read, prune and compare.

A sparse vector consists of a size, 0-based ``indices`` and the corresponding values (``amounts``).
Null indices denote a dense vector, in which case ``amounts`` holds every element.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    forall,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructField, StructType


def array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build an array that Catalyst constant-folds into a single literal.

    ``F.lit`` would build one expression per element, which takes seconds for a long list.
    """
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def array_sum(values: Column) -> Column:
    """Sum an array, treating null elements and a null array as 0."""
    zero = lit(0.0)
    total = aggregate(values, zero, lambda acc, x: acc + coalesce(x, zero))
    return coalesce(total, zero)


def _all_match(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return forall(items, lambda item: item.isNotNull() & predicate(item))


def is_well_formed(size: Column, indices: Column, amounts: Column) -> Column:
    """Check that the vector has finite values at unique, in-bounds indices. Never returns null."""
    all_finite = _all_match(amounts, lambda amount: F.abs(amount) < float("inf"))
    is_valid_dense = F.size(amounts) == size
    is_valid_sparse = (
        (F.size(indices) == F.size(amounts))
        & (F.size(array_distinct(indices)) == F.size(indices))
        & _all_match(indices, lambda index: (index >= 0) & (index < size))
    )
    has_valid_shape = when(indices.isNull(), is_valid_dense).otherwise(is_valid_sparse)
    return coalesce((size >= 1) & all_finite & has_valid_shape, lit(False))


def sorted_entries(indices: Column, amounts: Column) -> Column:
    """Return the ``(idx, amount)`` entries of a well-formed vector, sorted by index.

    Explicit zeros are kept for sparse vectors; zeros are dropped for dense vectors.
    """

    def make_entry(amount: Column, index: Column) -> Column:
        return struct(index.alias("idx"), amount.alias("amount"))

    dense = F.filter(transform(amounts, make_entry), lambda entry: entry["amount"] != 0)
    sparse = sort_array(zip_with(amounts, indices, make_entry))
    return when(indices.isNull(), dense).otherwise(sparse)


def to_ml_vector(size: int, indices: Column, amounts: Column) -> Column:
    """Convert an index-sorted sparse vector to a ``VectorUDT`` for ``pyspark.ml`` estimators.

    Spark cannot cast a struct to this type but can parse it from JSON, which avoids a Python UDF.
    """
    sparse = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        amounts.alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(sparse.alias("vector"))), schema)["vector"]
