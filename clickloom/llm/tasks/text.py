"""Vectorized helpers for chunking, tokenizing and encoding batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]
TextBatchFunction = Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]]

# Intermediate arrays are about 30 times the size of the text, so batches are processed in chunks.
CHUNK_BYTES = 1 << 20


def chunk_spans(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into spans whose total size, excluding the first item, is under ``most``."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most)) + 1
    return pairwise([0, *boundaries.tolist(), len(sizes)] if len(sizes) else [])


def chunk_batches(
    batches: Batches, column: str, most: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``most`` bytes in ``column``. Rows are never split."""
    for batch in batches:
        for start, stop in chunk_spans(
            pc.binary_length(batch[column]).to_numpy(), most
        ):
            yield batch.slice(start, stop - start)


def measure_texts(
    measure: TextBatchFunction, most: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column with the columns that ``measure`` computes from it."""
    for chunk in chunk_batches(batches, "text", most):
        passthrough_columns = {
            name: chunk[name] for name in chunk.schema.names if name != "text"
        }
        yield pa.record_batch({**passthrough_columns, **measure(chunk["text"])})


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the non-empty words, in order, with their text indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_nonempty),
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
    )


def encode(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode strings, returning the distinct values and each string's index into them."""
    encoded = strings.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def lookup_indices(strings: pa.Array, vocab: pa.Array) -> np.ndarray:
    """Return each string's index in ``vocab``, or -1 if it is missing."""
    return pc.index_in(strings, vocab.cast(strings.type)).fill_null(-1).to_numpy()


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets."""
    if len(strings) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_space_prefixed_buffer(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``to_byte_buffer``, but prefix every word with a space."""
    data, offsets = to_byte_buffer(words)
    return np.insert(data, offsets[:-1], ord(" ")), offsets + np.arange(len(offsets))


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )
