"""SimHash fingerprints (Charikar, 2002) of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clickloom.llm.tasks.text import (
    expand_ranges,
    to_space_prefixed_buffer,
    split_words,
)

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1

# Shingles are processed in batches to bound the number of live Python objects for very long texts.
_VOTE_BATCH_SIZE = 1 << 18


def fingerprint_texts(shingle_words: int, texts: pa.Array) -> dict[str, np.ndarray]:
    """Return each text's signed 64-bit SimHash: the bits set in over half of its shingle hashes."""
    words, text_ids = split_words(pc.ascii_lower(texts))
    data, offsets = to_space_prefixed_buffer(words)
    n_words = np.bincount(text_ids, minlength=len(texts))
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    shingle_starts = expand_ranges(np.cumsum(n_words) - n_words, n_shingles)
    widths = np.minimum(n_words, shingle_words)

    content = data.tobytes()
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_offset in range(0, len(shingle_starts), _VOTE_BATCH_SIZE):
        starts = shingle_starts[batch_offset : batch_offset + _VOTE_BATCH_SIZE]
        batch_text_ids = text_ids[starts]
        hashes = _hash_spans(
            content, offsets[starts] + 1, offsets[starts + widths[batch_text_ids]]
        )
        bit_counts += _count_set_bits(hashes, batch_text_ids, len(texts))
    majority_bits = np.packbits(
        2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
    )
    return {"fingerprint": majority_bits.view("<i8").ravel()}


def _hash_spans(content: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    spans = zip(starts.tolist(), stops.tolist())
    return np.array(
        [digest(content[start:stop], _SEED) for start, stop in spans], "<u8"
    )


def _count_set_bits(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count how many of each text's hashes have each bit set, using per-byte histograms."""
    bin_offsets = text_ids * 256
    byte_lanes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(bin_offsets + lane, minlength=n_texts * 256) for lane in byte_lanes
    )
    return np.hstack([counts.reshape(-1, 256) @ _BITS_OF_BYTE for counts in histograms])
