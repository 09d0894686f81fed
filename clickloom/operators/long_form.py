"""Explode rows into one entry per array element, and aggregate the entries back into rows.

No row id is required. Entries are grouped by their row's other columns and a 128-bit digest of its
array. Rows that match on both are duplicates, which are aggregated once and then replicated. Unlike
a generated sequential id, this key is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    posexplode_outer,
    xxhash64,
)

PLACE, ITEM = "_place", "_item"
_DIGEST = ("_digest_high", "_digest_low")


def unnested(rows: DataFrame, items: str) -> DataFrame:
    """Explode an array into ``ITEM`` and its index ``PLACE``. An empty array gives a null entry."""
    keyed = rows.withColumns({name: xxhash64(lit(name), items) for name in _DIGEST})
    return keyed.select("*", posexplode_outer(items).alias(PLACE, ITEM)).drop(items)


def regroup_entries(
    entries: DataFrame, row_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return one row per original row, with its ``row_cols`` and the results of ``agg_exprs``.

    Duplicate rows share a group, so use duplicate-insensitive aggregates: sets or ``row_sum``.
    """
    aggregated = entries.groupBy(*row_cols, *_DIGEST).agg(
        *agg_exprs, _copies().alias("_copies")
    )
    return repeated(aggregated, col("_copies")).drop(*_DIGEST, "_copies")


def row_sum(value: Column) -> Column:
    """Sum ``value`` over the entries of one original row, defaulting to 0."""
    return coalesce(F.sum(value) / _copies(), lit(0.0))


def repeated(rows: DataFrame, n_copies: Column) -> DataFrame:
    """Return ``n_copies`` copies of each row."""
    temp_col = unique_column_name(rows, "copy")
    copies = explode(array_repeat(lit(False), n_copies.cast("int")))
    return rows.withColumn(temp_col, copies).drop(temp_col)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def _copies() -> Column:
    return count_if(coalesce(PLACE, lit(0)) == 0)
