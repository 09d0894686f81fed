"""Exact counts of characters, words, lines and repetitions in each text."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.llm.tasks.text import to_byte_buffer, encode, split_words

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_plain_words",
    "n_distinct_words",
    "n_top_word",
)

_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 3

# Every non-ASCII character counts as a letter, identified by its UTF-8 leading byte.
_OTHER, _SYMBOL, _DIGIT, _CAPITAL, _LETTER = _KINDS = range(5)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(_SYMBOLS.encode())] = _SYMBOL
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = _CAPITAL
_BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(0xC0, 0x100)]] = _LETTER


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS`` statistics for each text."""
    counts = _character_counts(texts) | _line_counts(texts) | _word_counts(texts)
    return {name: counts[name].astype(np.int64) for name in COUNTS}


def _character_counts(strings: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_byte_buffer(strings)
    bins = np.repeat(np.arange(len(strings)) * len(_KINDS), np.diff(offsets))
    bins += _BYTE_CLASSES.take(data)
    counts = (
        np.bincount(bins, minlength=len(strings) * len(_KINDS))
        .reshape(-1, len(_KINDS))
        .T
    )
    return {
        "n_symbols": counts[_SYMBOL],
        "n_digits": counts[_DIGIT],
        "n_capitals": counts[_CAPITAL],
        "n_letters": counts[_CAPITAL] + counts[_LETTER],
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.greater(
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())), 0
    )
    text_ids = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    distinct_lines, line_ids = encode(lines.flatten().filter(has_word))
    is_duplicate = pd.Index(text_ids * len(distinct_lines) + line_ids).duplicated()
    return {
        "n_lines": np.bincount(text_ids, minlength=len(texts)),
        "n_dup_lines": np.bincount(text_ids[is_duplicate], minlength=len(texts)),
    }


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, text_ids = split_words(texts)
    vocab, word_ids = encode(words)
    lengths = pc.utf8_length(vocab).to_numpy()
    n_letters = _character_counts(vocab)["n_letters"]
    is_plain = (n_letters > 0) & (lengths - n_letters <= 1)

    pair_ids, unique_pairs = pd.factorize(text_ids * len(vocab) + word_ids)
    pair_text_ids = unique_pairs // max(len(vocab), 1)
    max_word_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(
        max_word_freq, pair_text_ids, np.bincount(pair_ids, minlength=len(unique_pairs))
    )
    return {
        "n_words": np.bincount(text_ids, minlength=len(texts)),
        "word_chars": np.bincount(text_ids, lengths[word_ids], len(texts)),
        "n_plain_words": np.bincount(text_ids, is_plain[word_ids], len(texts)),
        "n_repeat_words": np.bincount(
            text_ids[_in_repeated_window(pair_ids, text_ids)], minlength=len(texts)
        ),
        "n_distinct_words": np.bincount(pair_text_ids, minlength=len(texts)),
        "n_top_word": max_word_freq,
    }


def _in_repeated_window(pair_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words in repeated n-grams. ``pair_ids`` encodes (text, word) pairs.

    N-grams are extended one word at a time, pruning those that no longer repeat.
    """
    last_offset = _REPEAT_WINDOW - 1
    starts = np.flatnonzero(text_ids[last_offset:] == text_ids[:-last_offset])
    starts = starts[np.bincount(pair_ids)[pair_ids[starts]] > 1]
    ngram_ids = pair_ids[starts]
    for offset in range(1, _REPEAT_WINDOW):
        ngram_ids = pd.factorize(ngram_ids * len(pair_ids) + pair_ids[starts + offset])[
            0
        ]
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(pair_ids), bool)
    mask[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return mask
