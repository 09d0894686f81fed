"""Find near-duplicate fingerprints within each bucket using a pivot distance table.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a
lower bound on their Hamming distance. A candidate pair is pruned as soon as one such bound exceeds
the maximum distance, and the exact distance is computed only for the remaining pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from clickloom.llm.tasks.text import Batches, expand_ranges, chunk_spans

# Buckets averaging more candidate pairs per member than this are split before they are searched.
_PARTNERS = 48
_PAIR_BATCH_SIZE = 1 << 17


def choose_pivots(n_pivots: int) -> np.ndarray:
    """Return rows of the 64-bit Hadamard matrix. Any two differ in 32 bits, so none is redundant."""
    bits = np.bitwise_count(np.arange(n_pivots)[:, None] & np.arange(64)) & 1
    return np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()


def link_buckets(
    pivots: np.ndarray, max_distance: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting the near duplicates in each bucket. Rows must be sorted by ``bucket``.

    Each fingerprint gets at most one parent edge per bucket, however many near duplicates it has.
    """
    for buckets, fingerprints in _iter_complete_buckets(batches):
        nodes, member_ids = np.unique(fingerprints, return_inverse=True)
        search = PivotSearch(nodes.view(np.uint64), pivots, max_distance)
        search.connect(member_ids, buckets)
        parents = nodes[search.roots(np.arange(len(nodes)))]
        has_parent = parents != nodes
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": parents[has_parent]}
        )


def _iter_complete_buckets(batches: Batches) -> Iterator[np.ndarray]:
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        last_bucket_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_bucket_start]
        buffer = buffer[:, last_bucket_start:]
    yield buffer


def _find_key_runs(*sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run in which all keys are constant."""
    key_changed = np.any([key[1:] != key[:-1] for key in sorted_keys], axis=0)
    starts = np.flatnonzero(np.r_[True, key_changed])
    return starts, np.diff(starts, append=len(sorted_keys[0]))


def _split_bitmasks(masks: np.ndarray, n_bands: int) -> list[np.ndarray]:
    """Distribute the set bits of each mask round-robin across ``n_bands`` disjoint masks."""
    band_masks = [np.zeros_like(masks) for _ in range(n_bands)]
    remaining = masks.copy()
    for i in range(np.bitwise_count(masks).max()):
        lowest_bit = remaining & -remaining
        band_masks[i % n_bands] |= lowest_bit
        remaining ^= lowest_bit
    return band_masks


class PivotSearch:
    """Cluster distinct fingerprints using a pivot distance table and union-find."""

    def __init__(
        self, fingerprints: np.ndarray, pivots: np.ndarray, max_distance: int
    ) -> None:
        self._fingerprints = fingerprints
        self._max_distance = max_distance
        self._table = [
            np.bitwise_count(fingerprints ^ pivot).view(np.int8) for pivot in pivots
        ]
        self._parent = np.arange(len(fingerprints))

    def survivors(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs whose distances to every pivot differ by at most ``max_distance``."""
        for distances in self._table:
            pair_idx = np.flatnonzero(
                np.abs(distances[left] - distances[right]) <= self._max_distance
            )
            left, right = left[pair_idx], right[pair_idx]
        return left, right

    def connect(self, member_ids: np.ndarray, *bucket_keys: np.ndarray) -> None:
        """Union near-duplicate fingerprints among members that match on all ``bucket_keys``.

        Only cross-cluster pairs are generated, so near duplicates are not compared once merged.
        """
        if len(member_ids) < 2:
            return
        cluster_ids = self.roots(member_ids)
        order = np.lexsort((cluster_ids, *bucket_keys))
        member_ids, cluster_ids, bucket_keys = (
            member_ids[order],
            cluster_ids[order],
            [key[order] for key in bucket_keys],
        )
        starts, sizes = _find_key_runs(*bucket_keys)
        cluster_starts, cluster_sizes = _find_key_runs(cluster_ids, *bucket_keys)
        first_candidate = np.repeat(cluster_starts + cluster_sizes, cluster_sizes)
        n_candidates = np.repeat(starts + sizes, sizes) - first_candidate

        is_oversized = np.add.reduceat(n_candidates, starts) > _PARTNERS * sizes
        in_oversized_bucket = np.repeat(is_oversized, sizes)
        n_candidates[in_oversized_bucket] = 0
        for start, stop in chunk_spans(n_candidates, _PAIR_BATCH_SIZE):
            counts = n_candidates[start:stop]
            candidates = member_ids[expand_ranges(first_candidate[start:stop], counts)]
            self._unite_close(np.repeat(member_ids[start:stop], counts), candidates)
        if is_oversized.any():
            self._divide(member_ids[in_oversized_bucket], sizes[is_oversized])

    def roots(self, member_ids: np.ndarray) -> np.ndarray:
        """Return each member's root, the lowest fingerprint index in its cluster."""
        root = self._parent[member_ids]
        while not np.array_equal(root, parent := self._parent[root]):
            root = self._parent[member_ids] = parent
        return root

    def _divide(self, member_ids: np.ndarray, sizes: np.ndarray) -> None:
        """Split oversized buckets on ``max_distance + 1`` bands of their varying bits and recurse.

        Near duplicates always match exactly on at least one band.
        """
        starts = np.cumsum(sizes) - sizes
        bits = self._fingerprints[member_ids]
        bucket_start = np.repeat(starts, sizes)
        # Comparing with the first member resolves buckets with too few varying bits to split.
        self._unite_close(member_ids, member_ids[bucket_start])
        varying_bits = np.bitwise_or.reduceat(bits ^ bits[bucket_start], starts)
        for band_mask in _split_bitmasks(varying_bits, self._max_distance + 1):
            self.connect(member_ids, bucket_start, bits & np.repeat(band_mask, sizes))

    def _unite_close(self, left: np.ndarray, right: np.ndarray) -> None:
        left, right = self.survivors(left, right)
        distance = np.bitwise_count(
            self._fingerprints[left] ^ self._fingerprints[right]
        )
        edges = np.array([left, right])[:, distance <= self._max_distance]
        while edges.size:
            edges = self.roots(edges)
            edges = edges[:, edges[0] != edges[1]]
            np.minimum.at(self._parent, edges.max(axis=0), edges.min(axis=0))
