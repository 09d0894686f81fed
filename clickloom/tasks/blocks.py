"""Size-limited blocks of labelled sparse rows, and their margins, gradients and losses."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.functions.logistic import MARGIN_LIMIT

# The intercept is the weight of a constant feature whose index sorts before all others.
INTERCEPT_INDEX = -(2**63)

# Block arrays are serialized as binary, which the JVM copies in bulk. ``vocabulary`` repeats the
# indices as an array that Spark can explode.
BLOCK_SCHEMA = (
    "part string, n_rows long, n_entries long, vocabulary array<long>, labels binary,"
    " lengths binary, columns binary, amounts binary, indices binary"
)
_BLOCK_BYTES = 16 << 20


class ScoreTotals(NamedTuple):
    """Metrics summed over scored rows."""

    n_rows: float = 0.0
    n_clicks: float = 0.0
    expected_clicks: float = 0.0
    total_loss: float = 0.0

    @property
    def log_loss(self) -> float | None:
        return self.total_loss / self.n_rows if self.n_rows else None


class Block(NamedTuple):
    """Labelled sparse rows. ``columns`` point into ``indices``, the block's sorted vocabulary."""

    labels: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    amounts: np.ndarray | None
    indices: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute each row's margin from weights aligned with ``indices``."""
        terms = weights[self.columns]
        if self.amounts is not None:
            terms *= self.amounts
        return np.add.reduceat(terms, np.cumsum(self.lengths) - self.lengths)

    def gradient(self, margins: np.ndarray) -> np.ndarray:
        """Compute the gradient of the summed, unclamped loss, aligned with ``indices``."""
        errors = np.repeat(_sigmoid(margins, 700.0) - self.labels, self.lengths)
        if self.amounts is not None:
            errors *= self.amounts
        return np.bincount(self.columns, errors, len(self.indices))

    def tally(self, margins: np.ndarray) -> ScoreTotals:
        """Compute the block's score totals, clamping margins as in scoring."""
        probabilities = _sigmoid(margins, MARGIN_LIMIT)
        losses = -np.log(np.where(self.labels == 1, probabilities, 1 - probabilities))
        return ScoreTotals(
            len(losses), self.labels.sum(), probabilities.sum(), losses.sum()
        )


def _sigmoid(margins: np.ndarray, limit: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.minimum(np.maximum(margins, -limit), limit)))


def make_block(
    labels: np.ndarray,
    lengths: np.ndarray,
    indices: np.ndarray,
    values: np.ndarray | None = None,
) -> Block:
    """Build a block from flattened sparse rows, adding an intercept entry to each row."""
    if not ((labels == 0) | (labels == 1)).all():
        raise ValueError("training needs labels of 0 or 1")
    row_offsets = np.cumsum(lengths) - lengths
    indices_with_intercept = np.insert(
        indices.astype(np.int64), row_offsets, INTERCEPT_INDEX
    )
    vocabulary, columns = np.unique(indices_with_intercept, return_inverse=True)
    return Block(
        labels,
        lengths + 1,
        columns,
        (
            None
            if values is None
            else np.insert(values.astype(np.float64), row_offsets, 1.0)
        ),
        vocabulary,
    )


def lookup_weights(
    query_indices: np.ndarray, indices: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions of ``query_indices`` in sorted ``indices`` and weights (0 if missing)."""
    positions = np.minimum(np.searchsorted(indices, query_indices), len(indices) - 1)
    return positions, np.where(
        indices[positions] == query_indices, weights[positions], 0.0
    )


def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack ``(part, label, indices[, amounts])`` rows into blocks by ``part``, one row each."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BLOCK_BYTES:
            yield from _pack_parts(pa.Table.from_batches(buffered))
            buffered, buffered_bytes = [], 0
    if buffered:
        yield from _pack_parts(pa.Table.from_batches(buffered))


def _pack_parts(examples: pa.Table) -> Iterator[pa.RecordBatch]:
    examples, offset = examples.sort_by("part"), 0
    for group in pc.value_counts(examples["part"]).to_pylist():
        rows = examples.slice(offset, group["counts"])
        offset += group["counts"]
        block = make_block(
            rows["label"].to_numpy(),
            pc.list_value_length(rows["indices"]).to_numpy(),
            pc.list_flatten(rows["indices"]).to_numpy(),
            (
                pc.list_flatten(rows["amounts"]).to_numpy()
                if "amounts" in rows.schema.names
                else None
            ),
        )
        arrays = {
            name: pa.array(
                [None if array is None else array.astype(dtype).tobytes()], pa.binary()
            )
            for name, array, dtype in zip(
                Block._fields, block, _packed_dtypes(len(block.indices))
            )
        }
        yield pa.record_batch(
            {
                "part": [group["values"]],
                "n_rows": [len(block.labels)],
                "n_entries": [len(block.columns)],
                "vocabulary": pa.ListArray.from_arrays(
                    [0, len(block.indices)], block.indices
                ),
                **arrays,
            }
        )


def _packed_dtypes(n_indices: int) -> list[np.dtype]:
    """Return a block's serialized dtypes. With up to 65,536 indices, an entry fits in two bytes."""
    return [np.uint8, np.int32, np.min_scalar_type(n_indices - 1), np.float64, np.int64]


def unpack_block(batch: pa.RecordBatch, row_index: int) -> Block:
    """Deserialize the block in one row of ``pack_blocks`` output."""
    scalars = (batch[name][row_index] for name in Block._fields)
    return deserialize_block(
        [scalar.as_buffer() if scalar.is_valid else None for scalar in scalars]
    )


def deserialize_block(buffers: Sequence[bytes | pa.Buffer | None]) -> Block:
    """Rebuild a block from the array buffers written by ``pack_blocks``."""
    n_indices = len(buffers[-1]) // np.dtype(np.int64).itemsize
    block = Block._make(
        None if buffer is None else np.frombuffer(buffer, dtype)
        for buffer, dtype in zip(buffers, _packed_dtypes(n_indices))
    )
    # Cast once here, or NumPy would upcast the column indices on every use.
    return block._replace(columns=block.columns.astype(np.intp))
