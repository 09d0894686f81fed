"""Per-partition functions for a training pass with sharded coefficients.

Each task holds some example blocks and owns some coefficients; ``home`` is the ID of the owning
task. The functions take a task ID and ``(task, record)`` pairs, and key their output by
destination task.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from clickloom.tasks.blocks import (
    INTERCEPT_INDEX,
    ScoreTotals,
    deserialize_block,
    lookup_weights,
)
from clickloom.tasks.descent import Descent

Records = Iterable[tuple[int, tuple]]

# Maps each part to the ``(fit, learns)`` pairs assigned to it.
FitsByPart = Mapping[str, list[tuple[int, bool]]]


class Shard(NamedTuple):
    """The coefficients of a fit that one task owns, sorted by index."""

    fit: int
    indices: np.ndarray
    weights: np.ndarray
    squared_change: float = 0.0


class Route(NamedTuple):
    """The sorted indices that the blocks of a ``(task, part)`` need from one home task."""

    task: int
    part: str
    home: int
    indices: np.ndarray


class Vocabulary(NamedTuple):
    """The indices of all routes to a ``(task, part)``, and their positions by home task."""

    part: str
    indices: np.ndarray
    places: dict[int, np.ndarray]


class Parcel(NamedTuple):
    """A message with a fit's weights or gradient for a route. Both ends know the indices."""

    task: int
    part: str
    home: int
    fit: int
    amounts: np.ndarray


class Score(NamedTuple):
    """One task's partial score totals for a ``(fit, part)``."""

    fit: int
    part: str
    tally: np.ndarray


class Packed(NamedTuple):
    """A block with its arrays serialized to bytes."""

    part: str
    cells: tuple


def pack_sorted(keys: Sequence[str], group: pa.Table) -> pa.Table:
    """Pack a group into one row: its ``keys``, and the other columns as bytes in ``idx`` order."""
    values = group.drop_columns(keys).sort_by("idx")
    arrays = {name: [values[name].to_numpy().tobytes()] for name in values.column_names}
    return pa.table({key: group[key][:1] for key in keys} | arrays)


def unpack_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize shards into ``(fit, idx, weight)`` rows."""
    for batch in batches:
        for fit, indices, weights in zip(*batch.columns):
            idx = np.frombuffer(indices.as_buffer(), np.int64)
            weight = np.frombuffer(weights.as_buffer())
            yield pa.record_batch(
                {"fit": pa.repeat(fit, len(idx)), "idx": idx, "weight": weight}
            )


def join_routes(common: Route, task: int, routes: Records) -> Records:
    """Build a vocabulary for each part that has routes, always including the ``common`` route."""
    routes_by_part = defaultdict(lambda: [common])
    for _, route in routes:
        routes_by_part[route.part].append(route)
    return (
        (task, _build_vocabulary(part, part_routes))
        for part, part_routes in routes_by_part.items()
    )


def send_weights(visitors: FitsByPart, home: int, records: Records) -> Records:
    """Emit the weights that other tasks need from this task's shards, per route and fit."""
    by_type, _ = _split_header_records(records)
    routes = (route for route in by_type["Route"] if route.task != home)
    return (
        (message.task, message)
        for message in _route_weights(routes, by_type["Shard"], visitors)
    )


def visit_blocks(
    common: Route, hot: Broadcast, visitors: FitsByPart, task: int, records: Records
) -> Records:
    """Emit gradients keyed by home task, and scores and unchanged shards keyed by this task.

    ``hot`` holds each fit's indices and weights for the ``common`` route. Blocks come last in
    ``records``, grouped by part, so only one block is in memory at a time.
    """
    by_type, blocks = _split_header_records(records)
    local_routes = (route for route in by_type["Route"] if route.task == task)
    messages = defaultdict(list)
    for message in chain(
        by_type["Parcel"], _route_weights(local_routes, by_type["Shard"], visitors)
    ):
        messages[message.part, message.fit].append(message)
    vocabularies = {vocabulary.part: vocabulary for vocabulary in by_type["Vocabulary"]}
    for part, part_blocks in groupby(blocks, lambda block: block.part):
        if part not in visitors:
            continue
        _, indices, positions_by_home = vocabularies.get(part) or _build_vocabulary(
            part, [common]
        )
        weights = {fit: np.zeros(len(indices)) for fit, _ in visitors[part]}
        for fit, fit_weights in weights.items():
            _, fit_weights[positions_by_home[common.home]] = lookup_weights(
                common.indices, *hot.value[fit]
            )
            for message in messages[part, fit]:
                fit_weights[positions_by_home[message.home]] = message.amounts
        score_totals, gradients = _compute_totals_and_gradients(
            part_blocks, indices, weights, visitors[part]
        )
        yield from (
            (task, Score(fit, part, totals)) for fit, totals in score_totals.items()
        )
        for fit, gradient in gradients.items():
            for home, positions in positions_by_home.items():
                yield home, Parcel(task, part, home, fit, gradient[positions])
    yield from ((task, shard) for shard in by_type["Shard"])


def for_others(task: int, records: Records) -> Records:
    """Return the records that must be shuffled to other tasks."""
    return (pair for pair in records if pair[0] != task)


def update_shards(
    common: Route,
    learners: Mapping[int, tuple[Descent, int]],
    t: int,
    home: int,
    records: Records,
) -> Records:
    """Apply iteration ``t`` to this task's shards and pass its scores through.

    ``learners`` maps each fit being trained to its ``(settings, n_rows)``.
    """
    by_type, _ = _split_header_records(pair for pair in records if pair[0] == home)
    routes = {(r.task, r.part): r for r in by_type["Route"]}
    messages = defaultdict(list)
    for message in by_type["Parcel"]:
        messages[message.fit].append(message)
    for fit, indices, weights, _ in by_type["Shard"]:
        new_weights = weights
        if fit in learners:
            (descent, n_rows), gradient = learners[fit], np.zeros(len(indices))
            for message in sorted(
                messages[fit], key=lambda message: (message.task, message.part)
            ):
                route = (
                    common
                    if home == common.home
                    else routes[message.task, message.part]
                )
                # The common route may hold indices that this fit lacks. Their gradient is 0.
                np.add.at(
                    gradient,
                    np.searchsorted(indices[:-1], route.indices),
                    message.amounts,
                )
            new_weights = descent.updated(
                weights, gradient / max(n_rows, 1), t, indices[0] == INTERCEPT_INDEX
            )
        yield home, Shard(
            fit, indices, new_weights, np.square(new_weights - weights).sum()
        )
    yield from ((home, score) for score in by_type["Score"])


def summarise(
    hot_home: int, home: int, records: Records
) -> Iterator[tuple[list, list, list]]:
    """Yield a task's scores, each shard's squared weight and update norms, and any hot shards."""
    by_type, _ = _split_header_records(records)
    squared_norms = [
        (fit, np.square(weights[indices != INTERCEPT_INDEX]).sum(), squared_change)
        for fit, indices, weights, squared_change in by_type["Shard"]
    ]
    yield by_type["Score"], squared_norms, by_type["Shard"] if home == hot_home else []


def shard_bytes(records: Records) -> Iterator[tuple[int, bytes, bytes]]:
    """Serialize shards into the rows that ``unpack_shards`` expects."""
    by_type, _ = _split_header_records(records)
    return ((s.fit, s.indices.tobytes(), s.weights.tobytes()) for s in by_type["Shard"])


def _split_header_records(records: Records) -> tuple[dict[str, list], Iterable[Packed]]:
    """Return the records before the first block, by type name, and a lazy iterable of blocks."""
    by_type = defaultdict(list)
    remaining = (record for _, record in records)
    for record in remaining:
        if type(record).__name__ == "Packed":
            return by_type, chain([record], remaining)
        by_type[type(record).__name__].append(record)
    return by_type, ()


def _build_vocabulary(part: str, routes: Sequence[Route]) -> Vocabulary:
    indices = np.sort(np.concatenate([route.indices for route in routes]))
    positions_by_home = {
        r.home: np.searchsorted(indices, r.indices).astype(np.int32) for r in routes
    }
    return Vocabulary(part, indices, positions_by_home)


def _route_weights(
    routes: Iterable[Route], shards: Iterable[Shard], visitors: FitsByPart
) -> Iterator[Parcel]:
    by_fit = {shard.fit: shard for shard in shards}
    for route in routes:
        for fit, _ in visitors.get(route.part, ()):
            if fit in by_fit:
                _, weights = lookup_weights(
                    route.indices, by_fit[fit].indices, by_fit[fit].weights
                )
                yield Parcel(route.task, route.part, route.home, fit, weights)


def _compute_totals_and_gradients(
    blocks: Iterable[Packed],
    indices: np.ndarray,
    weights: Mapping[int, np.ndarray],
    visitors: Sequence[tuple[int, bool]],
) -> tuple[dict[int, np.ndarray], dict[int, np.ndarray]]:
    """Compute score totals for all assigned fits, and gradients at ``indices`` for training fits."""
    score_totals = {fit: np.zeros(len(ScoreTotals._fields)) for fit, _ in visitors}
    gradients = {fit: np.zeros(len(indices)) for fit, learns in visitors if learns}
    for packed_block in blocks:
        block = deserialize_block(packed_block.cells)
        positions = np.searchsorted(indices, block.indices)
        for fit, learns in visitors:
            margins = block.margins(weights[fit][positions])
            score_totals[fit] += block.tally(margins)
            if learns:
                gradients[fit][positions] += block.gradient(margins)
    return score_totals, gradients
