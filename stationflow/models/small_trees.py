"""Bagged regression trees in NumPy, used by :mod:`per_station` to fit one model per station.

MLlib fits one model per job, which does not scale to thousands of small models. Each tree is a
complete binary tree stored in level order: node ``n`` has children ``2n + 1`` and ``2n + 2``.
"""

from typing import NamedTuple

import numpy as np

_BINS = 32


class Tree(NamedTuple):
    """A regression tree with a feature and threshold per internal node and a value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return a prediction for each row of ``x``."""
        row_indices = np.arange(len(x))
        node = np.zeros(len(x), dtype=int)
        for _ in range(len(self.features).bit_length()):
            node = (
                2 * node
                + 1
                + (x[row_indices, self.features[node]] > self.thresholds[node])
            )
        return self.values[node - len(self.features)]


def grow_trees(
    x: np.ndarray, y: np.ndarray, count: int, depth: int, seed: int
) -> list[Tree]:
    """Fit ``count`` trees on bootstrap samples, sampling a third of the features at each level."""
    rng = np.random.default_rng(seed)
    bin_edges = np.quantile(x, np.arange(1, _BINS + 1) / _BINS, axis=0).T
    bin_edges[:, -1] = np.inf
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, x.T, strict=True)]
    )
    samples = (rng.integers(len(y), size=len(y)) for _ in range(count))
    return [
        _grow_tree(bins[sample], y[sample], bin_edges, depth, rng) for sample in samples
    ]


def _grow_tree(
    bins: np.ndarray,
    y: np.ndarray,
    bin_edges: np.ndarray,
    depth: int,
    rng: np.random.Generator,
) -> Tree:
    row_indices = np.arange(len(y))
    node = np.zeros(len(y), dtype=int)
    features, thresholds = [], []
    for level in range(depth):
        candidates = rng.permutation(bins.shape[1])[::3]
        best_column, last_left_bin = _find_best_splits(
            bins[:, candidates], y, node, 2**level
        )
        features.append(candidates[best_column])
        thresholds.append(bin_edges[candidates[best_column], last_left_bin])
        node = 2 * node + (
            bins[row_indices, candidates[best_column][node]] > last_left_bin[node]
        )
    leaf_sizes = np.bincount(node, minlength=2**depth)
    leaf_values = np.bincount(node, y, 2**depth) / np.maximum(leaf_sizes, 1)
    return Tree(np.concatenate(features), np.concatenate(thresholds), leaf_values)


def _find_best_splits(
    bins: np.ndarray, y: np.ndarray, node: np.ndarray, nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best column and last left bin. With no valid split, all bins go left."""
    n_cols = bins.shape[1]
    flat_bins = ((node[:, None] * n_cols + np.arange(n_cols)) * _BINS + bins).ravel()
    left_n, left_sum = (
        np.bincount(flat_bins, weights, nodes * n_cols * _BINS)
        .reshape(nodes, n_cols, _BINS)
        .cumsum(2)
        for weights in (None, np.repeat(y, n_cols))
    )
    right_n = left_n[..., -1:] - left_n
    right_sum = left_sum[..., -1:] - left_sum
    scores = left_sum**2 / np.maximum(left_n, 1) + right_sum**2 / np.maximum(right_n, 1)
    scores = np.where((left_n > 0) & (right_n > 0), scores, -1.0).reshape(nodes, -1)
    best_column, last_left_bin = np.divmod(scores.argmax(1), _BINS)
    return best_column, np.where(scores.max(1) < 0, _BINS - 1, last_left_bin)
