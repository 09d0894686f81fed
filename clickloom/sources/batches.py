"""Append and upsert tables written in numbered batches. Writes are idempotent per batch ID."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, shiftright, struct
from pyspark.sql.types import StructType

from clickloom.sources.folder import Folder
from clickloom.sources.memory import create_local_df

# Lookup IDs are grouped into roughly _ID_CELLS equal-width buckets, then merged into at most
# _ID_RANGES ranges to scan.
_ID_CELLS = 4096
_ID_RANGES = 32


class AppendTable:
    """An append-only Parquet table, partitioned by ``batch`` and then by ``partition_by``."""

    def __init__(
        self, folder: Folder, schema: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.columns = StructType.fromDDL(schema).names
        self._folder = folder
        self._schema = schema
        self._partition_by = partition_by

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._folder.numbered("batch")

    def next_batch(self) -> int:
        """Return the highest committed batch ID plus one, or 0 if there are no batches."""
        return max(self.batches(), default=-1) + 1

    def properties(self, batch: int) -> dict[str, Any]:
        """Return the properties saved with a batch."""
        return self._batch_folder(batch).properties()

    def append(
        self, df: DataFrame, batch: int, properties: Mapping[str, Any] | None = None
    ) -> None:
        """Append ``df`` as the given batch, skipping the write if that batch already exists."""
        folder = self._batch_folder(batch)
        if not folder.exists():
            folder.write(df.select(self.columns), self._partition_by, properties)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self.read_batches(self.batches()).drop("batch")

    def read_batches(self, batches: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        spark = self._folder.spark
        schema = f"{self._schema}, batch long"
        if not batches:
            return create_local_df(spark, [], schema)
        paths = [self._batch_folder(batch).path for batch in batches]
        df = (
            spark.read.schema(schema)
            .option("basePath", self._folder.path)
            .parquet(*paths)
        )
        return df.select(*self.columns, "batch")

    def _batch_folder(self, batch: int) -> Folder:
        return self._folder / f"batch={batch}"


class UpsertTable:
    """A merge-on-read table with one row per key, where later batches supersede earlier ones.

    Each batch stores only changed rows. Every ``snapshot_every`` batches, a full snapshot is
    written instead, so reads can skip all earlier batches. If ``ranged`` is set, the first key
    must be a non-null ID. Files are sorted by it, and lookups scan only the required ranges.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
        ranged: bool = False,
    ) -> None:
        self._log = AppendTable(folder, schema)
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._ranged = ranged
        self.columns = self._log.columns

    def next_batch(self) -> int:
        """Return the highest committed batch ID plus one, or 0 if there are no batches."""
        return self._log.next_batch()

    def upsert(self, updates_df: DataFrame, batch: int) -> None:
        """Upsert ``updates_df`` as the given batch. Its keys must be unique."""
        active_batches = self._live_batches()
        is_snapshot = len(active_batches) >= self._snapshot_every
        if is_snapshot:
            batch_df = updates_df.select(*self._log.columns, lit(batch).alias("batch"))
            updates_df = self._latest(
                self._log.read_batches(active_batches).unionByName(batch_df)
            )
        if self._ranged:
            updates_df = updates_df.repartitionByRange(
                *self._keys
            ).sortWithinPartitions(self._keys)
        self._log.append(updates_df, batch, {"snapshot": is_snapshot})

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        active_batches = self._live_batches()
        versions_df = self._log.read_batches(active_batches)
        return (
            self._latest(versions_df)
            if len(active_batches) > 1
            else versions_df.drop("batch")
        )

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest stored row for each key in ``keys_df``."""
        versions_df = self.versions_near(keys_df)
        join_conditions = [
            versions_df[key].eqNullSafe(keys_df[key]) for key in self._keys
        ]
        return self._latest(versions_df.join(keys_df, join_conditions, "left_semi"))

    def versions_near(self, keys_df: DataFrame) -> DataFrame:
        """Return candidate row versions from the active batches, with their ``batch`` column.

        The result is a superset of the versions whose first key appears in ``keys_df``.
        """
        active_batches = self._live_batches()
        versions_df = self._log.read_batches(active_batches)
        if self._ranged and active_batches:
            return versions_df.filter(_build_id_range_filter(keys_df, self._keys[0]))
        return versions_df

    def _live_batches(self) -> list[int]:
        batches = self._log.batches()
        for index in reversed(range(len(batches))):
            if self._log.properties(batches[index])["snapshot"]:
                return batches[index:]
        return batches

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self._log.columns), "batch").alias("newest")
        return versions_df.groupBy(self._keys).agg(latest_row).select("newest.*")


def _build_id_range_filter(keys_df: DataFrame, column_name: str) -> Column:
    """Build a Parquet pushdown predicate covering the ID range, excluding its largest gaps."""
    id_col = col(column_name)
    min_id, max_id = keys_df.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return lit(False)
    bucket = shiftright(id_col, ((max_id - min_id) // _ID_CELLS).bit_length())
    bucket_ranges = sorted(
        keys_df.groupBy(bucket).agg(F.min(id_col), F.max(id_col)).collect()
    )
    gaps = [
        (low - high, high, low) for (_, _, high), (_, low, _) in pairwise(bucket_ranges)
    ]
    largest_gaps = sorted(gaps)[1 - _ID_RANGES :]
    bounds = sorted(
        [min_id, max_id, *(edge for _, *edges in largest_gaps for edge in edges)]
    )
    return reduce(
        or_, (id_col.between(low, high) for low, high in zip(bounds[::2], bounds[1::2]))
    )
