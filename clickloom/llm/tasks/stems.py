"""Build sparse text vectors from words and word prefixes, which approximate stems."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.llm.tasks.text import (
    Batches,
    encode,
    chunk_batches,
    lookup_indices,
    split_words,
)

# Each vector starts with a bias term of 1 and the log text length, followed by the stem features.
N_FIXED_FEATURES = 2
_TYPICAL_WORDS = 200

_STEM_LENGTHS = range(4, 9)
# Longer words are truncated to bound the model size.
_MAX_WORD_LENGTH = 64


def _extract_stems(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the stems, stem IDs per distinct word (or -1), and each token's word ID and text index.

    Whole words get a trailing space to distinguish them from identical prefixes.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " "
    )
    words, text_idx = split_words(normalized)
    vocab, word_ids = encode(words.cast(pa.string()))
    terminated_words = pc.binary_join_element_wise(vocab, "", " ")
    whole_words = pc.utf8_slice_codeunits(terminated_words, 0, _MAX_WORD_LENGTH)
    lengths = pc.utf8_length(vocab).to_numpy()
    has_stem = lengths >= np.array([0, *_STEM_LENGTHS])[:, None]
    prefixes = (
        pc.utf8_slice_codeunits(vocab.filter(lengths >= n), 0, n) for n in _STEM_LENGTHS
    )
    stem_ids_by_word = np.full(has_stem.shape, -1)
    stems, stem_ids_by_word[has_stem] = encode(
        pa.concat_arrays([whole_words, *prefixes])
    )
    return stems, stem_ids_by_word.T, word_ids, text_idx


def count_stems(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield partial stem counts, overall and for toxic texts, from ``text`` and ``label``.

    Within a text, a stem is counted once per distinct word that has it. Repeating a word adds
    nothing, while different inflections count as separate evidence.
    """
    for chunk in chunk_batches(batches, "text"):
        stems, stem_ids_by_word, word_ids, token_text_idx = _extract_stems(
            chunk["text"]
        )
        word_ids, text_idx = np.divmod(
            pd.unique(word_ids.astype(np.int64) * len(chunk) + token_text_idx),
            len(chunk),
        )
        stem_ids = stem_ids_by_word[word_ids]
        toxic_stem_ids = stem_ids[chunk["label"].to_numpy()[text_idx] == 1]
        yield pa.record_batch(
            {
                "stem": stems.cast(chunk["text"].type),
                "n_uses": np.bincount(stem_ids[stem_ids >= 0], minlength=len(stems)),
                "n_toxic": np.bincount(
                    toxic_stem_ids[toxic_stem_ids >= 0], minlength=len(stems)
                ),
            }
        )


def _compute_sparse_entries(
    known: pa.Array, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return COO arrays (text index, feature index, value). A stem seen n times gets log2(1 + n)."""
    stems, stem_ids_by_word, word_ids, token_text_idx = _extract_stems(texts)
    known_ids_by_word = np.append(lookup_indices(stems, known), -1)[stem_ids_by_word]
    has_known_stem = (known_ids_by_word >= 0).any(axis=1)[word_ids]
    keys = (
        known_ids_by_word[word_ids[has_known_stem]] * len(texts)
        + token_text_idx[has_known_stem, None]
    )
    keys, counts = np.unique(keys[keys >= 0], return_counts=True)
    stem_ids, text_idx = np.divmod(keys, len(texts))

    all_text_idx = np.arange(len(texts))
    log_length = np.log10(
        (np.bincount(token_text_idx, minlength=len(texts)) + 1) / _TYPICAL_WORDS
    )
    return (
        np.r_[all_text_idx, all_text_idx, text_idx],
        np.r_[
            np.repeat(np.arange(N_FIXED_FEATURES), len(texts)),
            stem_ids + N_FIXED_FEATURES,
        ],
        np.r_[np.ones(len(texts)), np.maximum(log_length, 0), np.log2(1 + counts)],
    )


def _to_sparse_vectors(
    text_idx: np.ndarray, feature_idx: np.ndarray, values: np.ndarray, n_texts: int
) -> dict[str, pa.Array]:
    """Build one sparse vector per text, summing duplicate entries and dropping zeros."""
    n_features = feature_idx.max() + 1
    keys, inverse = np.unique(text_idx * n_features + feature_idx, return_inverse=True)
    sums = np.bincount(inverse, values)
    text_idx, feature_idx = np.divmod(keys[sums != 0], n_features)
    offsets = np.searchsorted(text_idx, np.arange(n_texts + 1))
    return {
        "indices": pa.ListArray.from_arrays(offsets, feature_idx),
        "amounts": pa.ListArray.from_arrays(offsets, sums[sums != 0]),
    }


def vectorize(known: pa.Array, texts: pa.Array) -> dict[str, pa.Array]:
    """Return each text's sparse vector as ``indices`` and ``amounts`` columns."""
    return _to_sparse_vectors(*_compute_sparse_entries(known, texts), len(texts))


def vector_differences(known: pa.Array, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each row's ``text`` vector minus its ``twin`` vector."""
    for chunk in chunk_batches(batches, "text"):
        text_idx, feature_idx, values = _compute_sparse_entries(known, chunk["twin"])
        paired_entries = zip(
            _compute_sparse_entries(known, chunk["text"]),
            (text_idx, feature_idx, -values),
        )
        yield pa.record_batch(
            _to_sparse_vectors(*map(np.concatenate, paired_entries), len(chunk))
        )


def margins(
    known: pa.Array, weights: np.ndarray, texts: pa.Array
) -> dict[str, np.ndarray]:
    """Return the dot product of each text's vector with ``weights``."""
    text_idx, feature_idx, values = _compute_sparse_entries(known, texts)
    return {"margin": np.bincount(text_idx, values * weights[feature_idx], len(texts))}
