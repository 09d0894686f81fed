"""Subword lattices that sum over all segmentations of words into vocabulary pieces, in log space.

Each word is prefixed with a space. No piece has an internal space, so pieces never cross word
boundaries and a text's lattice is the concatenation of its word lattices. Likewise, a word is split
into independent spans wherever no piece covers two adjacent bytes, which keeps unspaced text cheap.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from clickloom.llm.tasks.text import (
    Batches,
    encode,
    chunk_batches,
    lookup_indices,
    to_space_prefixed_buffer,
    chunk_spans,
    split_words,
)

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

# Per-token columns that are summed for each text.
TOKEN_VALUES = ("n_known", "base_score", "score")

# A lattice needs on the order of 100 bytes per input byte. Counting and lookups need far less.
_LATTICE_BYTES = 1 << 18
TOKEN_BYTES = 1 << 22


@dataclass(frozen=True)
class PieceTrie:
    """A byte trie rooted at 0. Transition ``k``, keyed ``256 * node + byte``, leads to ``k + 1``.

    ``joins[a, b]`` is true if byte ``b`` directly follows byte ``a`` in any piece.
    """

    steps: pd.Index
    piece_at: np.ndarray
    joins: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> PieceTrie:
        transitions: dict[int, int] = {}
        terminal_nodes = []
        joins = np.zeros((256, 256), bool)
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            terminal_nodes.append(node)
            for pair in pairwise(piece):
                joins[pair] = True
        piece_at = np.full(len(transitions) + 1, -1)
        piece_at[terminal_nodes] = np.arange(len(pieces))
        return cls(pd.Index(list(transitions)), piece_at, joins)

    def matches(self, data: np.ndarray) -> np.ndarray:
        """Return the start, length and piece ID of every match in ``data``, as three rows."""
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        padded = np.append(data, ord(" "))
        matches_by_length = []
        while len(start):
            node = (
                self.steps.get_indexer(
                    256 * node + padded[start + len(matches_by_length)]
                )
                + 1
            )
            start, node = start[node > 0], node[node > 0]
            piece_ids = self.piece_at[node]
            length = np.full(len(start), len(matches_by_length) + 1)
            matches_by_length.append(
                np.array([start, length, piece_ids])[:, piece_ids >= 0]
            )
        return np.hstack(matches_by_length)


class Lattice:
    """A segmentation graph with a node per byte boundary of each span and an edge per piece match."""

    def __init__(
        self,
        trie: PieceTrie,
        log_weights: np.ndarray,
        data: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        start, self._length, self._piece = trie.matches(data)
        span_idx = np.arange(len(offsets) - 1)
        self._stretch = np.repeat(span_idx, np.diff(offsets))[start]
        self._place = start - offsets[self._stretch]
        self._source = start + self._stretch
        self._target = self._source + self._length
        self._first = offsets[:-1] + span_idx
        self._last = offsets[1:] + span_idx
        self._n_pieces, self._weight = len(log_weights), log_weights[self._piece]
        self._forward = self._sweep(
            self._first, self._source, self._target, self._place
        )

    def log_marginals(self) -> np.ndarray:
        """Return the log of the total weight of all segmentations of each span."""
        return self._forward[self._last]

    def expected_uses(self, span_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count, using the forward-backward algorithm."""
        end_pos = self._place + self._length
        backward = self._sweep(
            self._last, self._target, self._source, end_pos.max() - end_pos
        )
        edge_scores = (
            self._forward[self._source] + self._weight + backward[self._target]
        )
        edge_counts = span_counts[self._stretch] * np.exp(
            edge_scores - self.log_marginals()[self._stretch]
        )
        return np.bincount(self._piece, edge_counts, self._n_pieces)

    def _sweep(
        self,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: np.ndarray,
    ) -> np.ndarray:
        """Return the log total weight of paths to each node, vectorizing each step across spans."""
        order = np.argsort(steps.astype(np.min_scalar_type(steps.max())), kind="stable")
        sources = sources[order]
        targets = targets[order]
        weights = self._weight[order]
        log_totals = np.full(self._last[-1] + 1, -np.inf)
        log_totals[start_nodes] = 0.0
        for start, stop in pairwise([0, *np.bincount(steps).cumsum().tolist()]):
            target = targets[start:stop]
            incoming = log_totals[sources[start:stop]] + weights[start:stop]
            log_totals[target] = np.logaddexp(log_totals[target], incoming)
        return log_totals


def _iter_lattices(
    trie: PieceTrie, log_weights: np.ndarray, words: pa.Array
) -> Iterator[tuple[Lattice, np.ndarray]]:
    """Yield a lattice for each size-bounded chunk of spans, with the word index of each span."""
    data, word_offsets = to_space_prefixed_buffer(words)
    offsets = np.flatnonzero(np.r_[True, ~trie.joins[data[:-1], data[1:]], True])
    for start, stop in chunk_spans(np.diff(offsets), _LATTICE_BYTES):
        bounds = offsets[start : stop + 1]
        lattice = Lattice(
            trie, log_weights, data[bounds[0] : bounds[-1]], bounds - bounds[0]
        )
        yield lattice, np.searchsorted(word_offsets, bounds[1:]) - 1


def word_marginals(trie: PieceTrie, log_weights: np.ndarray, words: pa.Array) -> dict:
    """Return the log of the total weight of all segmentations of each word."""
    totals = np.zeros(len(words))
    for lattice, word_idx in _iter_lattices(trie, log_weights, words):
        np.add.at(totals, word_idx, lattice.log_marginals())
    return {"log_marginal": totals}


def piece_uses(
    trie: PieceTrie, log_weights: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's expected count (``uses``) per ``piece`` from ``token`` and ``n_train``."""
    expected_counts = np.zeros(len(log_weights))
    for chunk in chunk_batches(batches, "token"):
        for lattice, word_idx in _iter_lattices(trie, log_weights, chunk["token"]):
            expected_counts += lattice.expected_uses(
                chunk["n_train"].to_numpy()[word_idx]
            )
    yield pa.record_batch(
        {
            "piece": np.flatnonzero(expected_counts),
            "uses": expected_counts[expected_counts != 0],
        }
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens and each token's ID and text index, including end tokens."""
    words, text_idx = split_words(pc.ascii_lower(texts))
    end_tokens = pa.repeat(pa.scalar(END_TOKEN, words.type), len(texts))
    return (
        *encode(pa.concat_arrays([words, end_tokens])),
        np.r_[text_idx, np.arange(len(texts))],
    )


def count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield partial token counts, overall and for training texts, from ``text`` and ``held_out``."""
    for chunk in chunk_batches(batches, "text", TOKEN_BYTES):
        vocab, token_ids, text_idx = _tokenize(chunk["text"])
        is_train = ~chunk["held_out"].to_numpy(zero_copy_only=False)[text_idx]
        n_train = np.bincount(token_ids[is_train], minlength=len(vocab))
        yield pa.record_batch(
            {"token": vocab, "n_all": np.bincount(token_ids), "n_train": n_train}
        )


def sum_common_tokens(common: Broadcast[pa.RecordBatch], texts: pa.Array) -> dict:
    """Return each text's ``n_tokens``, sums over ``common`` tokens, and remaining ``rare`` tokens."""
    vocab, token_ids, text_idx = _tokenize(texts)
    lookup_idx = lookup_indices(vocab, common.value["token"])[token_ids]
    common_text_idx = text_idx[lookup_idx >= 0]
    common_idx = lookup_idx[lookup_idx >= 0]
    sums = {
        name: np.bincount(
            common_text_idx, common.value[name].to_numpy()[common_idx], len(texts)
        )
        + 0.0
        for name in TOKEN_VALUES
    }
    rare_idx = np.flatnonzero(lookup_idx < 0)
    rare_idx = rare_idx[np.argsort(text_idx[rare_idx], kind="stable")]
    offsets = np.searchsorted(text_idx[rare_idx], np.arange(len(texts) + 1))
    return {
        "n_tokens": np.bincount(text_idx),
        **sums,
        "rare": pa.ListArray.from_arrays(offsets, vocab.take(token_ids[rare_idx])),
    }
