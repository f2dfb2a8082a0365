"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class BoostingConfig(NamedTuple):
    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 2.0
    min_gain: float = 1.0


class Forest(NamedTuple):
    """Complete binary trees, one per array row, where node `i` has children `2i+1` and `2i+2`.

    A sample goes right if its feature exceeds the threshold, which is infinite for unsplit nodes.
    """

    examples: int
    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, vectorized over samples and trees at each level."""
        trees = np.arange(len(self.leaves))
        n_internal = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.bias + self.leaves[trees, nodes - n_internal].sum(axis=1))


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit trees by Newton boosting on the logistic loss. With no samples, all predictions are 0.5."""
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    n_internal = (1 << config.depth) - 1
    features = np.zeros((config.trees, n_internal), np.int64)
    thresholds = np.full((config.trees, n_internal), np.inf)
    leaves = np.zeros((config.trees, n_internal + 1))
    if not len(samples):
        return Forest(len(samples), bias, features, thresholds, leaves)

    edges = np.stack([_bin_edges(column, config.bins) for column in samples.T])
    binned = np.stack([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    margins = np.full(len(samples), bias)
    sample_indices = np.arange(len(samples))
    for tree in range(config.trees):
        predicted = _sigmoid(margins)
        derivatives = predicted - labels, predicted * (1 - predicted)
        nodes = np.zeros(len(samples), np.int64)
        for level in range(config.depth):
            feature, split_bin = _best_splits(
                binned, nodes, 1 << level, derivatives, config
            )
            level_slice = slice((1 << level) - 1, (2 << level) - 1)
            features[tree, level_slice] = feature
            thresholds[tree, level_slice] = edges[feature, split_bin]
            nodes = 2 * nodes + (
                binned[feature[nodes], sample_indices] > split_bin[nodes]
            )
        gradient, hessian = (
            np.bincount(nodes, deriv, n_internal + 1) for deriv in derivatives
        )
        leaves[tree] = -config.learning_rate * gradient / (hessian + config.l2)
        margins += leaves[tree, nodes]
    return Forest(len(samples), bias, features, thresholds, leaves)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper edges of quantile bins, midway between distinct values. The last is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2


def _best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    derivatives: tuple[np.ndarray, np.ndarray],
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and last left-child bin for each of a level's `width` nodes."""
    n_bins = config.bins
    histograms = np.empty((2, width, len(binned), n_bins))
    for feature, column in enumerate(binned):
        cells = nodes * n_bins + column
        for histogram, deriv in zip(histograms, derivatives):
            histogram[:, feature] = np.bincount(cells, deriv, width * n_bins).reshape(
                width, n_bins
            )

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + config.l2)

    left = histograms.cumsum(axis=3)
    total = left[..., -1:]
    gains = (leaf_score(left) + leaf_score(total - left) - leaf_score(total)).reshape(
        width, -1
    )
    best = np.where(
        gains.max(axis=1) > config.min_gain, gains.argmax(axis=1), n_bins - 1
    )
    return np.divmod(best, n_bins)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
