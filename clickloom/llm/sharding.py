"""Contiguous, size-balanced sharding based on global prefix sums, using only SQL functions."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from clickloom.functions.vectors import array_literal
from clickloom.llm.documents import text_or_empty
from clickloom.llm.prefix_sums import RangeBoundaries, bisect_right
from clickloom.operators.long_form import unique_column_name
from clickloom.sources.folder import Folder
from clickloom.sources.workspace import checkpoint


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Add ``size``, ``byte_offset``, ``shard`` and ``slot`` to every row of ``docs``.

    A document's size is its UTF-8 byte length plus one for a separator. Documents are ordered by
    ``doc_id``, the total byte range is split into ``n_shards`` equal ranges, and each document is
    assigned to the range containing its midpoint. No shard therefore deviates from its target size
    by more than the largest document. ``slot`` is a consecutive zero-based index within the shard.

    Null ids sort first and ties are broken by text hash. Duplicate rows each get their own slot.
    A shard can be empty if there are too few documents or one document spans it. Existing columns
    with the four output names are overwritten. Text is shuffled once, by range, so no task holds a
    whole shard.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    salt_col = unique_column_name(docs, "serial")
    position_col = unique_column_name(docs, "position")
    size = octet_length(text_or_empty()).cast("long") + 1
    sized_docs = docs.withColumns({"size": size, salt_col: lit(0)})
    key = struct("doc_id", xxhash64("text").alias("text_hash"), salt_col)
    sizes, ranges = _compute_size_ranges(sized_docs, key)
    if ranges.has_hot_key:
        # Only a materialised row id can distinguish duplicates and spread them across partitions.
        sized_docs = checkpoint(
            sized_docs.withColumn(salt_col, monotonically_increasing_id())
        )
        sizes, ranges = _compute_size_ranges(sized_docs, key)
    shard = _shard_by_midpoint(ranges.total, n_shards)

    offsets = ranges.with_sums(
        sizes, col("key"), col("size"), "byte_offset", "position"
    )
    counts = dict(offsets.groupBy(shard).count().collect())
    shard_starts = [
        0,
        *accumulate(counts.get(shard_id, 0) for shard_id in range(n_shards)),
    ]

    positioned = ranges.with_sums(
        sized_docs, key, col("size"), "byte_offset", position_col
    )
    slot = col(position_col) - array_literal(shard_starts, "long")[col("shard")]
    return (
        positioned.withColumn("shard", shard)
        .withColumn("slot", slot)
        .drop(position_col, salt_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new folder, partitioned by shard.

    Reading a shard's files in filename order yields its documents in slot order.
    """
    sorted_docs = sharded.sortWithinPartitions("shard", "slot")
    Folder(sharded.sparkSession, path).write(sorted_docs, partition_by=["shard"])


def _compute_size_ranges(
    sized_docs: DataFrame, key: Column
) -> tuple[DataFrame, RangeBoundaries]:
    sizes = checkpoint(sized_docs.select(key.alias("key"), "size"))
    return sizes, RangeBoundaries.measure(sizes, col("key"), col("size"))


def _shard_by_midpoint(total_bytes: int, n_shards: int) -> Column:
    """Return the shard containing a document's midpoint. Half-byte units avoid fractions."""
    boundaries = [
        -(-2 * total_bytes * shard_id // n_shards) for shard_id in range(1, n_shards)
    ]
    midpoint = 2 * col("byte_offset") + col("size")
    return bisect_right(array_literal(boundaries, "long"), len(boundaries), midpoint)
