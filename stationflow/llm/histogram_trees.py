"""Histogram-based gradient-boosted trees for binary classification (Ke et al. 2017).

Every tree is complete and stored in level order, so node ``n`` has children ``2n + 1`` and
``2n + 2``. The ensemble fits in three arrays, and prediction is vectorized over rows and trees.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class TreeSettings:
    """Training hyperparameters. ``l2`` regularization shrinks the values of low-count leaves."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    l2: float = 1.0
    feature_share: float = 0.5
    seed: int = 42


class FlatTrees(NamedTuple):
    """A fitted ensemble: prior log odds and per-tree split features, thresholds and leaf values."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of ``x``."""
        n_trees, n_internal = self.features.shape
        rows = np.arange(len(x))[:, None]
        trees = np.arange(n_trees)
        node = np.zeros((len(x), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            goes_right = (
                x[rows, self.features[trees, node]] > self.thresholds[trees, node]
            )
            node = 2 * node + 1 + goes_right
        return _sigmoid(self.prior + self.values[trees, node - n_internal].sum(axis=1))


def fit_trees(x: np.ndarray, y: np.ndarray, settings: TreeSettings) -> FlatTrees:
    """Fit the ensemble, minimising log loss with one Newton step per tree.

    Unless both classes are present, the model has no trees and predicts the smoothed positive rate.
    """
    prior = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    if y.all() or not y.any():
        return FlatTrees(
            prior, np.zeros((0, 0), np.intp), np.zeros((0, 0)), np.zeros((0, 1))
        )

    edges = np.array([_compute_bin_edges(column, settings.bins) for column in x.T])
    binned = np.array([np.searchsorted(*pair) for pair in zip(edges, x.T, strict=True)])
    rng = np.random.default_rng(settings.seed)
    n_sampled = settings.feature_share * len(edges)
    log_odds, trees = np.full(len(y), prior), []
    for _ in range(settings.trees):
        probs = _sigmoid(log_odds)
        sampled = rng.permutation(len(edges))[: max(round(n_sampled), 1)]
        split_features, split_bins, values, leaf = _grow_tree(
            binned[sampled], y - probs, probs * (1 - probs), settings
        )
        trees.append(
            (
                sampled[split_features],
                edges[sampled[split_features], split_bins],
                values,
            )
        )
        log_odds += values[leaf]
    return FlatTrees(prior, *map(np.array, zip(*trees, strict=True)))


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper edges midway from each quantile to the next value. The last bin is unbounded."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2


def _grow_tree(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    settings: TreeSettings,
) -> tuple[np.ndarray, ...]:
    """Grow one tree and return its split features, split bins, leaf values and each row's leaf."""
    rows, node = np.arange(len(residuals)), np.zeros(len(residuals), np.intp)
    features, split_bins = [], []
    for level in range(settings.depth):
        bin_ids, shape = binned + node * settings.bins, (2**level, settings.bins)
        left_sum, left_hess = (
            _cumulative_histograms(bin_ids, v, shape) for v in (residuals, hessians)
        )
        right_sum = left_sum[..., -1:] - left_sum
        right_hess = left_hess[..., -1:] - left_hess
        # The last bin sends all rows left, so a node stays unsplit if no split improves its score.
        score = left_sum**2 / (left_hess + settings.l2)
        score += right_sum**2 / (right_hess + settings.l2)
        feature, split_bin = np.divmod(
            score.reshape(2**level, -1).argmax(axis=1), settings.bins
        )
        features.append(feature)
        split_bins.append(split_bin)
        node = 2 * node + (binned[feature[node], rows] > split_bin[node])
    leaf_sum, leaf_hess = (
        np.bincount(node, v, 2**settings.depth) for v in (residuals, hessians)
    )
    values = settings.learning_rate * leaf_sum / (leaf_hess + settings.l2)
    return np.concatenate(features), np.concatenate(split_bins), values, node


def _cumulative_histograms(
    bin_ids: np.ndarray, values: np.ndarray, shape: tuple
) -> np.ndarray:
    """Return cumulative sums of ``values`` over bins, indexed by node, feature and bin."""
    histograms = [
        np.bincount(ids, values, np.prod(shape)).reshape(shape) for ids in bin_ids
    ]
    return np.stack(histograms, axis=1).cumsum(axis=2)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
