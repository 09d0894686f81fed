"""Time-ordered backfill of a stream from files with unordered rows."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from clickloom.sources.folder import Folder
from clickloom.sources.tables import stream_files
from clickloom.streaming.runner import StreamOptions, build_batch_writer

# Approximate input bytes per write task.
_RANGE_BYTES = 32 << 20


def start_ordered_backfill(
    stream: DataFrame,
    timestamp_col: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    folder: Folder,
    options: StreamOptions,
) -> StreamingQuery:
    """Range-partition the backlog by ``timestamp_col`` and run a job on each chunk in order.

    ``stream`` is a file stream with no batch size limit. ``start_job`` resumes a query that stops
    once it has caught up. Each chunk is released only after the previous one is processed, so the
    order does not depend on file modification times. The chunks, a full copy of the input, remain
    in ``folder``.
    """
    released_stream = stream_files(folder / "delivery-*" / "released-*", stream.schema)

    def process_backlog(backlog: DataFrame, batch_id: int) -> None:
        staging = folder / f"delivery-{batch_id}"
        if staging.exists():
            # An interrupted run may have released a chunk without fully processing it.
            start_job(released_stream).awaitTermination()
        else:
            staging.write(
                _assign_time_ranges(backlog, timestamp_col, options.batch_bytes),
                ["piece"],
            )
        for chunk_id in staging.numbered("piece"):
            (staging / f"piece={chunk_id}").rename(staging / f"released-{chunk_id}")
            start_job(released_stream).awaitTermination()

    file_metadata = struct("_metadata.file_path", "_metadata.file_size")
    return build_batch_writer(
        stream.withColumn("_file", file_metadata), process_backlog, folder, options
    ).start()


def _assign_time_ranges(
    backlog: DataFrame, timestamp_col: str, batch_bytes: int
) -> DataFrame:
    """Add each row's chunk id as ``piece``. Like micro-batches, chunks never outnumber files."""
    files = backlog.select("_file.*").distinct()
    n_files, n_bytes = files.agg(
        count("*"), coalesce(F.sum("file_size"), lit(1))
    ).first()
    n_chunks = min(math.ceil(n_bytes / batch_bytes), max(n_files, 1))
    ranges_per_chunk = math.ceil(n_bytes / n_chunks / _RANGE_BYTES)
    # The row id breaks ties to avoid skew when many rows have the same timestamp.
    return (
        backlog.drop("_file")
        .withColumn("_row", monotonically_increasing_id())
        .repartitionByRange(n_chunks * ranges_per_chunk, timestamp_col, "_row")
        .withColumn("piece", floor(spark_partition_id() / ranges_per_chunk))
        .drop("_row")
    )
