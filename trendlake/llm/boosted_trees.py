"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class BoostingSettings:
    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2_penalty: float = 1.0
    min_leaf_rows: int = 3
    # Fraction of features sampled per tree, so that predictions do not depend on a single feature.
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row. Node i has children 2i + 1 and 2i + 2 (value above the threshold)."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorized over samples and trees, one level at a time."""
        trees = np.arange(len(self.leaves))
        n_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(
            self.bias + self.leaves[trees, nodes - n_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> Forest:
    """Fit boosted trees with logistic loss and quantile binning. With no samples, the model always predicts 0.5."""
    n_internal_nodes = 2**settings.depth - 1
    forest = Forest(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((settings.trees, n_internal_nodes), np.intp),
        thresholds=np.full((settings.trees, n_internal_nodes), np.inf),
        leaves=np.zeros((settings.trees, n_internal_nodes + 1)),
    )
    if not len(samples):
        return forest

    # The last bin edge is infinite. Nodes with no positive-gain split use it to send all samples left.
    edges = np.quantile(
        samples,
        np.arange(1, settings.bins + 1) / settings.bins,
        axis=0,
        method="midpoint",
    ).T
    edges[:, -1] = np.inf
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    rng = np.random.default_rng(settings.seed)
    logits = np.full(len(samples), forest.bias)
    for tree in range(settings.trees):
        probabilities = sigmoid(logits)
        grad_stats = np.stack(
            [
                probabilities - labels,
                probabilities * (1 - probabilities),
                np.ones(len(samples)),
            ]
        )
        sampled_features = rng.permutation(len(binned))[
            : max(1, round(settings.feature_share * len(binned)))
        ]
        nodes = np.zeros(len(samples), np.intp)
        for n_nodes in 2 ** np.arange(settings.depth):
            best_indices, split_bins = _find_best_splits(
                binned[sampled_features], nodes, n_nodes, grad_stats, settings
            )
            features = sampled_features[best_indices]
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            forest.features[tree, level], forest.thresholds[tree, level] = (
                features,
                edges[features, split_bins],
            )
            nodes = 2 * nodes + (
                binned[features[nodes], np.arange(len(samples))] > split_bins[nodes]
            )
        gradient, hessian, _ = (
            np.bincount(nodes, stat, n_internal_nodes + 1) for stat in grad_stats
        )
        forest.leaves[tree] = (
            -settings.learning_rate * gradient / (hessian + settings.l2_penalty)
        )
        logits += forest.leaves[tree, nodes]
    return forest


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    grad_stats: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as the feature index and the left child's last bin."""
    n_bins = settings.bins
    flat_bins = nodes * n_bins + binned
    histograms = np.array(
        [
            [np.bincount(bins, stat, n_nodes * n_bins) for bins in flat_bins]
            for stat in grad_stats
        ]
    )
    left = (
        histograms.reshape(len(grad_stats), len(binned), n_nodes, n_bins)
        .swapaxes(1, 2)
        .cumsum(axis=3)
    )
    parent = left[..., -1:]
    right = parent - left

    def score_node(node_stats: np.ndarray) -> np.ndarray:
        return node_stats[0] ** 2 / (node_stats[1] + settings.l2_penalty)

    is_valid_split = np.minimum(left[2], right[2]) >= settings.min_leaf_rows
    gains = np.where(
        is_valid_split, score_node(left) + score_node(right) - score_node(parent), 0
    ).reshape(n_nodes, -1)
    best_splits = np.where(gains.max(axis=1) > 0, gains.argmax(axis=1), n_bins - 1)
    return best_splits // n_bins, best_splits % n_bins
