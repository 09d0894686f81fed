"""Isolation forests (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def expected_path_length(n_rows: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``n_rows`` rows."""
    return 2 * sum(1 / size for size in range(2, n_rows + 1))


@dataclass(frozen=True)
class IsolationTree:
    """A perfect binary tree in 1-indexed heap order. Rows reaching an early leaf keep going left."""

    feature: np.ndarray
    cut: np.ndarray
    leaf_path: np.ndarray

    @classmethod
    def grow(cls, rows: np.ndarray, rng: np.random.Generator) -> IsolationTree:
        max_depth = math.ceil(math.log2(len(rows)))
        n_leaves = 1 << max_depth
        tree = cls(
            np.zeros(n_leaves, np.int64), np.full(n_leaves, np.inf), np.zeros(n_leaves)
        )
        stack = [(1, 0, rows)]
        while stack:
            node, depth, node_rows = stack.pop()
            low = node_rows.min(axis=0)
            high = node_rows.max(axis=0)
            varying_features = np.flatnonzero(low < high)
            if depth == max_depth or len(varying_features) == 0:
                leaf = (node << (max_depth - depth)) - n_leaves
                tree.leaf_path[leaf] = depth + expected_path_length(len(node_rows))
                continue
            feature = tree.feature[node] = varying_features[
                rng.integers(len(varying_features))
            ]
            max_threshold = np.nextafter(high[feature], -np.inf)
            tree.cut[node] = min(
                rng.uniform(low[feature], high[feature]), max_threshold
            )
            right_mask = node_rows[:, feature] > tree.cut[node]
            stack.append((2 * node, depth + 1, node_rows[~right_mask]))
            stack.append((2 * node + 1, depth + 1, node_rows[right_mask]))
        return tree

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        n_leaves = len(self.leaf_path)
        node = np.ones(len(rows), np.int64)
        row_idx = np.arange(len(rows))
        for _ in range(n_leaves.bit_length() - 1):
            node = 2 * node + (rows[row_idx, self.feature[node]] > self.cut[node])
        return self.leaf_path[node - n_leaves]


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of isolation trees, each fitted on a sample of ``tree_rows`` rows."""

    trees: tuple[IsolationTree, ...]
    tree_rows: int

    @classmethod
    def grow(
        cls, rows: np.ndarray, n_trees: int, max_samples: int, seed: int
    ) -> IsolationForest:
        """Fit a forest on random subsamples. With fewer than two rows, the forest is empty."""
        rng = np.random.default_rng(seed)
        sample_size = min(max_samples, len(rows))
        samples = (
            rng.choice(len(rows), sample_size, replace=False)
            for _ in range(n_trees)
            if sample_size > 1
        )
        return cls(
            tuple(IsolationTree.grow(rows[row_idx], rng) for row_idx in samples),
            sample_size,
        )

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1]. An average path length or an empty forest gives 0.5."""
        if not self.trees:
            return np.full(len(rows), 0.5)
        mean_path_length = sum(tree.path_lengths(rows) for tree in self.trees) / len(
            self.trees
        )
        return 2.0 ** (-mean_path_length / expected_path_length(self.tree_rows))

    def anomaly_of_columns(self, *features: pa.Array) -> pa.Array:
        return pa.array(self.anomaly(np.column_stack(features)))
