"""Per-partition aggregation of gradients and score totals for a training pass."""

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from clickloom.tasks.blocks import ScoreTotals, unpack_block, lookup_weights

Batches = Iterable[pa.RecordBatch]

SCORE_TOTALS_SIZE = len(ScoreTotals._fields)

# A sparse vector of sums, serialized as one row of positions and values.
VECTOR_SCHEMA = "places binary, amounts binary"

# One row per sum. Gradient rows have a null ``part``. Score total rows have a ``part``, and their
# ``idx`` is the position of a ``ScoreTotals`` field.
ROWS_SCHEMA = "fit int, part string, idx long, amount double"


class FitLayout(NamedTuple):
    """A fit's slice of the coefficient and gradient vectors, and the offset of its score totals."""

    span: slice
    learns: bool
    tally_place: int


def sum_into_vector(
    indices: Broadcast,
    weights: Broadcast,
    visitors: Mapping[str, list[FitLayout]],
    size: int,
    blocks: Batches,
) -> Iterator[pa.RecordBatch]:
    """Sum the assigned fits' gradients and score totals over all blocks into one sparse vector."""
    sums = np.zeros(size)
    for batch in blocks:
        for row, part in enumerate(batch["part"].to_pylist()):
            if part not in visitors:
                continue
            block = unpack_block(batch, row)
            for span, learns, totals_offset in visitors[part]:
                positions, block_weights = lookup_weights(
                    block.indices, indices.value[span], weights.value[span]
                )
                margins = block.margins(block_weights)
                sums[totals_offset : totals_offset + SCORE_TOTALS_SIZE] += block.tally(
                    margins
                )
                if learns:
                    sums[span][positions] += block.gradient(margins)
    yield _to_sparse_batch(sums)


def merge_vectors(size: int, vectors: Batches) -> Iterator[pa.RecordBatch]:
    """Sum the sparse vectors from several tasks into one."""
    yield _to_sparse_batch(sum_sparse_vectors(size, vectors))


def sum_sparse_vectors(size: int, vectors: Batches) -> np.ndarray:
    """Sum sparse vectors into a dense array."""
    total = np.zeros(size)
    for batch in vectors:
        for positions, values in zip(batch["places"], batch["amounts"]):
            total[np.frombuffer(positions.as_buffer(), np.int32)] += np.frombuffer(
                values.as_buffer()
            )
    return total


def _to_sparse_batch(sums: np.ndarray) -> pa.RecordBatch:
    positions = np.flatnonzero(sums).astype(np.int32)
    return pa.record_batch(
        {"places": [positions.tobytes()], "amounts": [sums[positions].tobytes()]}
    )


def compute_block_sums(
    hot: Broadcast,
    visitors: Mapping[str, list[tuple[int, bool]]],
    packed_block: pa.Table,
    fetched_weights: pa.Table,
) -> pa.Table:
    """Compute a block's score totals and gradients for each ``(fit, learns)`` assigned to its part.

    ``hot`` holds sorted arrays of fits, indices and weights. The ``(fit, idx, weight)`` rows in
    ``fetched_weights`` cover the rest of the block's vocabulary.
    """
    block = unpack_block(packed_block.to_batches()[0], 0)
    part = packed_block["part"][0].as_py()
    (fits, indices, weights), sums = hot.value, []
    for fit, learns in visitors.get(part, ()):
        span = slice(*np.searchsorted(fits, np.array([fit, fit + 1], fits.dtype)))
        _, block_weights = lookup_weights(block.indices, indices[span], weights[span])
        fit_weights = fetched_weights.filter(pc.equal(fetched_weights["fit"], fit))
        block_weights[np.searchsorted(block.indices, fit_weights["idx"].to_numpy())] = (
            fit_weights["weight"].to_numpy()
        )
        margins = block.margins(block_weights)
        sums.append(
            _build_sum_rows(
                fit, part, np.arange(SCORE_TOTALS_SIZE), np.array(block.tally(margins))
            )
        )
        if learns:
            sums.append(
                _build_sum_rows(fit, None, block.indices, block.gradient(margins))
            )
    return pa.concat_tables(sums) if sums else pa.table({})


def _build_sum_rows(
    fit: int, part: str | None, idx: np.ndarray, amount: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "fit": pa.repeat(pa.scalar(fit, pa.int32()), len(idx)),
            "part": pa.repeat(pa.scalar(part, pa.string()), len(idx)),
            "idx": idx,
            "amount": amount,
        }
    )
