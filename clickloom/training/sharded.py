"""Training passes for models of any size, with coefficients sharded across the executors.

Blocks are partitioned across tasks once, and each coefficient is owned by one of the tasks that use
it (its ``home``). A pass shuffles weights to the other tasks that need them, and gradients back, as
whole arrays without indices. The driver collects only sums, the intercepts and a few hot weights.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode_outer,
    first,
    floor,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from clickloom.operators.lookup import fits_broadcast, hot_key_condition
from clickloom.operators.ordering import running_totals
from clickloom.sources.workspace import checkpoint
from clickloom.tasks import shards
from clickloom.tasks.blocks import INTERCEPT_INDEX, Block, ScoreTotals
from clickloom.tasks.descent import Descent
from clickloom.tasks.shards import Packed, Route, Shard, pack_sorted
from clickloom.training.broadcast import COEFFICIENT_BYTES
from clickloom.training.passes import (
    COEFFICIENT_SCHEMA,
    PassReport,
    Update,
    FitAssignment,
)

# Size limit for the hot coefficients, which go through the driver on every pass.
_HOT_BYTES = 256 << 10

# Maximum number of passes to recompute when an executor is lost.
_PASSES_PER_CHECKPOINT = 8


class ShardedCoefficients:
    """The coefficients of all fits, cached alongside the blocks and checkpointed periodically."""

    def __init__(
        self,
        blocks: DataFrame,
        n_tasks: int,
        start: DataFrame,
        settings: Sequence[Descent],
    ) -> None:
        self._spark = blocks.sparkSession
        self._settings = settings
        # An extra task with no blocks owns the hot coefficients.
        self._hot_home = n_tasks
        blocks = _assign_tasks(blocks, n_tasks)
        self._needs = _needs(blocks)
        sharded_df = _assign_shards(start, self._needs, self._hot_home)
        self._shards = self._placed(
            _pack_groups(sharded_df, "home", "fit"),
            lambda row: Shard(
                row.fit, np.frombuffer(row.idx, np.int64), np.frombuffer(row.weight)
            ),
        )
        self._blocks = self._placed(
            blocks.select("task", "part", *Block._fields),
            lambda row: Packed(row.part, row[2:]),
            "part",
        )
        self._hot: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self._report(self._shards, (), ())
        hot_indices = np.unique(
            np.concatenate([indices for indices, _ in self._hot.values()])
        )
        self._common = Route(self._hot_home, "", self._hot_home, hot_indices)
        self._routing: list[RDD] = []
        self._routed: set[str] = set()
        self._since_checkpoint: list[Broadcast] = []

    def run_pass(
        self, assignments: Sequence[FitAssignment], n_rows: dict[int, int], t: int
    ) -> PassReport:
        fits_by_part = defaultdict(list)
        for assignment in assignments:
            fits_by_part[assignment.part].append((assignment.fit, assignment.learns))
        routes, vocabularies = self._routing_for(
            {(assignment.fit, assignment.part) for assignment in assignments}
        )
        hot = self._spark.sparkContext.broadcast(self._hot)
        self._since_checkpoint.append(hot)
        training_fits = {fit: (self._settings[fit], n) for fit, n in n_rows.items()}
        send = partial(shards.send_weights, fits_by_part)
        assignment = partial(shards.visit_blocks, self._common, hot, fits_by_part)
        update = partial(shards.update_shards, self._common, training_fits, t)

        weights = self._delivered(_zip_partitions(send, routes, self._shards))
        sums = _persist(
            _zip_partitions(
                assignment, weights, routes, vocabularies, self._shards, self._blocks
            )
        )
        gradients = self._delivered(_zip_partitions(shards.for_others, sums))
        updated_shards = _persist(_zip_partitions(update, routes, sums, gradients))
        if len(self._since_checkpoint) >= _PASSES_PER_CHECKPOINT:
            updated_shards.checkpoint()
        previous_shards, self._shards = self._shards, updated_shards
        try:
            report = self._report(updated_shards, assignments, n_rows)
            # Shuffle cleanup follows the lineage to the nearest cached RDD, so unpersist afterwards.
            weights.cleanShuffleDependencies()
            gradients.cleanShuffleDependencies()
        finally:
            previous_shards.unpersist()
            sums.unpersist()
        if updated_shards.isCheckpointed():
            self._destroy_broadcasts()
        return report

    def table(self) -> DataFrame:
        rows = self._shards.mapPartitions(shards.shard_bytes)
        packed_df = self._spark.createDataFrame(
            rows, "fit int, idx binary, weight binary"
        )
        return packed_df.mapInArrow(shards.unpack_shards, COEFFICIENT_SCHEMA)

    def snapshot(self) -> DataFrame:
        return checkpoint(self.table())

    def release(self) -> None:
        for cached in (self._shards, self._blocks, *self._routing):
            cached.unpersist()
        self._destroy_broadcasts()

    def routes(self, pairs: set[tuple[int, str]]) -> DataFrame:
        """Return the non-hot ``(home, task, part, idx)`` routing rows for ``(fit, part)`` pairs."""
        hot_indices = self._spark.createDataFrame(
            pa.table({"idx": self._common.indices})
        )
        index_usage = self._needs.filter(
            col("part").isin(sorted({part for _, part in pairs}))
        )
        routes = index_usage.join(broadcast(hot_indices), "idx", "left_anti")
        return routes.select("home", "task", "part", "idx")

    def _routing_for(self, pairs: set[tuple[int, str]]) -> list[RDD]:
        """Return cached routes, partitioned by home, and vocabularies, co-located with blocks."""
        parts = {part for _, part in pairs}
        if not self._routing or not parts <= self._routed:
            for cached in self._routing:
                cached.unpersist()
            routes = self._placed(
                _pack_groups(self.routes(pairs), "home", "task", "part"),
                lambda row: Route(
                    row.task, row.part, row.home, np.frombuffer(row.idx, np.int64)
                ),
            )
            routes_by_task = self._delivered(
                routes.values().keyBy(lambda route: route.task)
            )
            vocabularies = _zip_partitions(
                partial(shards.join_routes, self._common), routes_by_task
            )
            self._routing, self._routed = [routes, _persist(vocabularies)], parts
        return self._routing

    def _placed(
        self, df: DataFrame, to_record: Callable, sort_field: str | None = None
    ) -> RDD:
        """Convert rows to records, partition by the task ID in the first column, and cache."""
        keyed = df.rdd.map(lambda row: (row[0], to_record(row)))

        def sort_partition(_: int, pairs: Iterable[tuple]) -> Iterable[tuple]:
            return (
                sorted(pairs, key=lambda pair: getattr(pair[1], sort_field))
                if sort_field
                else pairs
            )

        return _persist(_zip_partitions(sort_partition, self._delivered(keyed)))

    def _delivered(self, records: RDD) -> RDD:
        """Shuffle each record to the partition given by its key."""
        # Mapping drops the upstream partitioner; otherwise Spark would skip the shuffle.
        return records.mapPartitions(iter).partitionBy(self._hot_home + 1, int)

    def _report(
        self,
        records: RDD,
        assignments: Sequence[FitAssignment],
        training_fits: Iterable[int],
    ) -> PassReport:
        """Collect per-partition sums into a report, and keep the hot shards for the next pass."""
        score_totals = {
            (a.fit, a.part): np.zeros(len(ScoreTotals._fields)) for a in assignments
        }
        squared_norms = np.zeros((len(self._settings), 2))
        summaries = _zip_partitions(partial(shards.summarise, self._hot_home), records)
        for scores, shard_stats, hot_shards in summaries.collect():
            for fit, part, totals in scores:
                score_totals[fit, part] += totals
            for fit, *shard_squared_norms in shard_stats:
                squared_norms[fit] += shard_squared_norms
            self._hot.update(
                {shard.fit: (shard.indices, shard.weights) for shard in hot_shards}
            )
        intercepts = {fit: float(weights[0]) for fit, (_, weights) in self._hot.items()}
        updates = {
            fit: Update(intercepts[fit], *map(math.sqrt, squared_norms[fit]))
            for fit in training_fits
        }
        return PassReport(
            {pair: ScoreTotals(*sums.tolist()) for pair, sums in score_totals.items()},
            updates,
        )

    def _destroy_broadcasts(self) -> None:
        while self._since_checkpoint:
            self._since_checkpoint.pop().destroy()


def _zip_partitions(function: Callable, rdd: RDD, *others: RDD) -> RDD:
    """Apply a function to each partition's index and its records from all RDDs, in argument order.

    The RDDs share a partitioner, so their union combines matching partitions without a shuffle.
    """
    for other in others:
        rdd = rdd.union(other)
    return rdd.mapPartitionsWithIndex(function, preservesPartitioning=True)


def _persist(records: RDD) -> RDD:
    return records.persist(StorageLevel.MEMORY_AND_DISK)


def _pack_groups(df: DataFrame, *keys: str) -> DataFrame:
    schema = ", ".join(
        f"{name} {dtype if name in keys else 'binary'}" for name, dtype in df.dtypes
    )

    def pack(group: pa.Table) -> pa.Table:
        return pack_sorted(keys, group)

    return df.groupBy(*keys).applyInArrow(pack, schema)


def _assign_tasks(blocks: DataFrame, n_tasks: int) -> DataFrame:
    """Assign each block a ``task``, balancing entry counts and keeping each part contiguous."""
    sizes = checkpoint(blocks.select("part", "block", "n_entries"))
    total_entries = sizes.agg(F.sum("n_entries")).first()[0] or 1
    midpoint = col("end") - col("n_entries") / 2
    tasks = running_totals(sizes, ["part", "block"], {"end": "n_entries"}).select(
        "block", floor(midpoint / total_entries * n_tasks).cast("int").alias("task")
    )
    return blocks.join(broadcast(tasks) if fits_broadcast(tasks) else tasks, "block")


def _needs(blocks: DataFrame) -> DataFrame:
    """Return distinct ``(task, part, idx)`` rows with each index's ``home`` and block count."""
    indices = blocks.select("task", "part", explode_outer("vocabulary").alias("idx"))
    index_window = Window.partitionBy("idx").orderBy(
        xxhash64("idx", "task"), "task", "part"
    )
    unbounded_window = index_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "home": first("task").over(unbounded_window),
        "n_blocks": F.sum("count").over(unbounded_window),
        "is_first": row_number().over(index_window) == 1,
    }
    counts = indices.repartition("idx").groupBy("task", "part", "idx").count()
    return checkpoint(counts.withColumns(window_columns).drop("count"))


def _assign_shards(
    coefficients: DataFrame, index_usage: DataFrame, hot_home: int
) -> DataFrame:
    """Return ``(home, fit, idx, weight)`` rows. Indices that no block uses are hash-partitioned."""
    indices = index_usage.filter("is_first").select("idx", "home", "n_blocks")
    joined_df = checkpoint(coefficients.join(indices.hint("merge"), "idx", "left"))
    is_hot = hot_key_condition(
        joined_df.dropna(), col("n_blocks"), lit(COEFFICIENT_BYTES), _HOT_BYTES
    )
    home = when(is_hot | (col("idx") == INTERCEPT_INDEX), hot_home).otherwise(
        coalesce("home", pmod(F.hash("idx"), lit(hot_home)))
    )
    return joined_df.select(home.alias("home"), "fit", "idx", "weight")
