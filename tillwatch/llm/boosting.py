"""Histogram gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass
from math import ceil

import numpy as np

# With fewer features than this, a tree would rarely sample interacting features together.
MIN_SAMPLED_FEATURES = 8


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters: tree count, depth, bins per feature, learning rate and regularisation.

    Each tree samples a random ``feature_share`` of the features, so that no feature dominates.
    """

    trees: int = 120
    depth: int = 5
    bins: int = 64
    feature_share: float = 0.3
    learning_rate: float = 0.1
    l2: float = 0.3
    min_leaf_hessian: float = 0.01


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row, in heap order: ``i`` has children ``2i + 1, 2i + 2``.

    A sample goes to the right child when its feature value exceeds the threshold. A node that does
    not split has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Each level is vectorised over samples and trees."""
        n_trees, n_splits = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(self.prior + self.leaves[tree, node - n_splits].sum(axis=1))


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    grad_hess: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and last left bin (the final bin if no gain is positive)."""
    n_bins = config.bins
    flat_indices = (node * n_bins + column for column in binned)
    histograms = np.array(
        [
            [np.bincount(idx, weights, n_nodes * n_bins) for weights in grad_hess]
            for idx in flat_indices
        ]
    )
    left = (
        histograms.reshape(len(binned), 2, n_nodes, n_bins)
        .transpose(1, 2, 0, 3)
        .cumsum(axis=-1)
    )
    total = left[..., -1:]
    right = total - left

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + config.l2)

    is_valid = np.minimum(left[1], right[1]) >= config.min_leaf_hessian
    gains = np.where(
        is_valid, leaf_score(left) + leaf_score(right) - leaf_score(total), 0
    ).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), n_bins)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, n_bins - 1)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)
    return midpoints[
        np.searchsorted(
            counts.cumsum(), np.arange(1, n_bins + 1) * len(values) // n_bins
        )
    ]


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit a forest to the logistic loss with Newton steps. With no samples, it predicts 0.5."""
    edges = np.array([_compute_bin_edges(column, config.bins) for column in samples.T])
    binned = np.array(list(map(np.searchsorted, edges, samples.T)), np.uint16)
    n_leaves = 2**config.depth
    forest = Forest(
        np.zeros((config.trees, n_leaves - 1), np.intp),
        np.zeros((config.trees, n_leaves - 1)),
        np.zeros((config.trees, n_leaves)),
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    margin = np.full(len(samples), forest.prior)
    sample_indices = np.arange(len(samples))
    rng = np.random.default_rng(0)
    features_per_tree = max(
        ceil(config.feature_share * len(binned)), MIN_SAMPLED_FEATURES
    )
    for tree in range(config.trees):
        sampled_features = rng.permutation(len(binned))[:features_per_tree]
        predicted = _sigmoid(margin)
        grad_hess = np.array([predicted - labels, predicted * (1 - predicted)])
        node = np.zeros(len(samples), np.intp)
        for n_nodes in 2 ** np.arange(config.depth):
            best_idx, split_bin = _find_best_splits(
                binned[sampled_features], node, n_nodes, grad_hess, config
            )
            feature = sampled_features[best_idx]
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            forest.features[tree, level] = feature
            forest.thresholds[tree, level] = edges[feature, split_bin]
            node = 2 * node + (binned[feature[node], sample_indices] > split_bin[node])
        gradient, hessian = (
            np.bincount(node, weights, n_leaves) for weights in grad_hess
        )
        forest.leaves[tree] = -config.learning_rate * gradient / (hessian + config.l2)
        margin += forest.leaves[tree, node]
    return forest
