"""Skew-aware joins against a lookup table with unique keys, such as a dictionary."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    octet_length,
    struct,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from clickloom.limits import BROADCAST_BYTES, HOT_KEY_SAMPLING
from clickloom.sources.workspace import checkpoint
from clickloom.tasks.lists import BroadcastLookup

_log = logging.getLogger(__name__)

# Optional lookup table column holding the number of input rows with each key.
USES = "n_uses"

# Bytes used by a broadcast hash table per row and per fixed-width column.
_ROW_OVERHEAD = 24
_COLUMN_BYTES = 8


def _row_bytes(table: DataFrame, measured_cols: Sequence[str]) -> Column:
    """Estimate the row size of ``table`` in bytes, including the contents of ``measured_cols``."""
    size = lit(_ROW_OVERHEAD + _COLUMN_BYTES * len(table.columns)).cast("long")
    for name in measured_cols:
        if isinstance(table.schema[name].dataType, StringType | ArrayType | StructType):
            size += coalesce(octet_length(col(name).cast("string")), lit(0))
    return size


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a table to check whether its estimated size is within the broadcast limit."""
    size = table.agg(F.sum(_row_bytes(table, table.columns))).first()[0]
    return (size or 0) <= BROADCAST_BYTES.of(table.sparkSession)


def hot_key_condition(
    table: DataFrame, uses: Column, size: Column, max_bytes: float = math.inf
) -> Column:
    """Build a predicate selecting the rows with the most uses per byte, up to the broadcast limit.

    The threshold comes from a histogram of a few hundred bins, which avoids sorting the table.
    ``max_bytes`` can lower the limit.
    """
    bin_index = floor(8 * log2(uses / size))
    remaining_bytes = min(max_bytes, BROADCAST_BYTES.of(table.sparkSession))
    min_bin = math.inf
    for index, bin_bytes in sorted(
        table.groupBy(bin_index).agg(F.sum(size)).collect(), reverse=True
    ):
        remaining_bytes -= bin_bytes
        if remaining_bytes >= 0:
            min_bin = index
    return bin_index >= min_bin


def lookup_array(
    keys: Column, table: DataFrame, key: Column, *value_cols: str
) -> Column | None:
    """Map each element of the array ``keys`` to a struct of ``value_cols`` from ``table``, or null.

    Unlike a join, this does not explode the rows, so no shuffle is needed to regroup them.
    Returns None if the table exceeds the broadcast limit; fall back to ``lookup`` in that case.
    """
    keyed = table.select(key.alias("_key"), *value_cols)
    if not fits_broadcast(keyed):
        return None
    pairs = keyed.select("_key", struct(*value_cols).alias("entry"))
    columns = [column.combine_chunks() for column in pairs.toArrow()]
    broadcast_lookup = BroadcastLookup(
        table.sparkSession.sparkContext.broadcast(columns)
    )
    return arrow_udf(
        broadcast_lookup.entries_of, ArrayType(pairs.schema["entry"].dataType)
    )(keys)


def lookup(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str,
    explode_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join ``df`` to ``table`` while avoiding partition skew from hot keys.

    A table within the broadcast limit is broadcast in full. Otherwise only hot-key entries are
    broadcast and the remaining rows use a sort-merge join, which also keeps most rows out of the
    shuffle. Hot keys are detected from the table's ``USES`` column, or else by sampling ``df``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Both sides may be read more
    than once, so they must be deterministic, and ``table`` should be materialized or cheap to
    recompute. If given, ``explode_fn`` is applied before the join, and ``df`` is computed once.
    """
    join_keys, entries = list(join_keys), table.drop(USES)
    if fits_broadcast(entries):
        return (explode_fn(df) if explode_fn else df).join(
            broadcast(entries), join_keys, how
        )
    _log.info(
        "the table for %s exceeds the broadcast limit; only hot keys are broadcast",
        join_keys,
    )
    if explode_fn:
        df = explode_fn(checkpoint(df))
    counts = table if USES in table.columns else _sampled_uses(df, join_keys)
    counts = counts.filter(col(USES) > 1)
    is_hot = hot_key_condition(counts, col(USES), _row_bytes(entries, join_keys))
    hot_keys = broadcast(
        counts.filter(is_hot).select(*join_keys, lit(True).alias("_hot"))
    )
    hot_entries = broadcast(entries.join(hot_keys, join_keys, "left_semi"))
    # Null keys never match, but a shuffle would still send all of their rows to the same task.
    skip_shuffle = reduce(
        or_, (col(key).isNull() for key in join_keys), col("_hot").isNotNull()
    )
    flagged = df.join(hot_keys, join_keys, "left")
    broadcast_joined = flagged.filter(skip_shuffle).join(hot_entries, join_keys, how)
    merge_joined = flagged.filter(~skip_shuffle).join(
        entries.hint("merge"), join_keys, how
    )
    return broadcast_joined.unionByName(merge_joined).drop("_hot")


def _sampled_uses(df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Count keys in a sample. The counts affect only a row's join strategy, never the result."""
    fraction = 1 / HOT_KEY_SAMPLING.of(df.sparkSession)
    sample = df.select(join_keys).sample(fraction=fraction, seed=0)
    return checkpoint(sample.groupBy(join_keys).agg(count("*").alias(USES)))
