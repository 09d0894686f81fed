"""Shared streaming utilities: job options, deduplication and query startup."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickloom.sources.folder import Folder
from clickloom.sources.workspace import is_local_mode
from clickloom.tasks.copies import drop_nearby_copies

# Keep deduplication state on executor disks and checkpoint only the changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and batch size options for a streaming job.

    Attributes:
        every: The trigger interval for a job that runs until stopped, such as ``"1 minute"``.
            By default the job processes all available data and then stops.
        batch_bytes: The approximate input size of each micro-batch, in bytes.
    """

    every: str | None = None
    batch_bytes: int = 16 << 30


def deduplicate_within_partitions(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop most duplicates map-side, before the shuffle.

    Streaming ``dropDuplicates`` shuffles every row, so a hot key would overload a single task.
    """
    return stream.mapInArrow(partial(drop_nearby_copies, list(keys)), stream.schema)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, regardless of how late rows or their duplicates arrive."""
    return deduplicate_within_partitions(stream, keys).dropDuplicates(list(keys))


def deduplicate_impressions(log: DataFrame) -> DataFrame:
    """Deduplicate a live log stream by ``impression_id``."""
    return deduplicate_stream(log, ["impression_id"])


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: Folder,
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, checkpointing in ``folder``.

    After a failure the last batch is replayed with the same id, so ``process_batch`` must be
    idempotent. Appends to the tables in ``sources.batches`` meet this requirement.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        # The batch must run to commit its state, even if its output was already written.
        batch_df.persist().count()
        try:
            process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = build_batch_writer(
        stream, materialize_and_process, folder, options
    ).outputMode(output_mode)
    with _QUERY_START_LOCK, _state_settings(stream.sparkSession):
        return writer.start()


def build_batch_writer(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: Folder,
    options: StreamOptions,
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer with the configured trigger. Use ``start`` if stateful."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", (folder / "checkpoint").path)
        .trigger(**trigger)
    )


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store settings while a starting query copies the session config."""
    overrides = {
        name: v
        for name, v in _ROCKSDB_STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    if is_local_mode(spark):
        # Each partition opens its own state stores, and Spark never coalesces stateful partitions.
        cores = spark.sparkContext.defaultParallelism
        overrides[_SHUFFLE_PARTITIONS_SETTING] = str(
            min(cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)))
        )
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
