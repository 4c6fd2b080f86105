"""Gradient-boosted trees for the logistic loss, grown level by level on histograms.

See Friedman, "Greedy Function Approximation: A Gradient Boosting Machine", 2001. Matrices have one
row per feature and one column per example.
"""

from dataclasses import dataclass

import numpy as np

from plotveil.llm.ordinal import sigmoid

_N_BINS = 32
_L2_REGULARIZATION = 1.0
_MIN_GAIN = 1e-3
_EXAMPLE_BATCH_SIZE = 1 << 12
_EXAMPLES_PER_SPLIT = 40_000


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. The root is 1; node `i` has children `2i`, `2i + 1`."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each example by summing its leaf values over all trees."""
        n_leaves = self.leaves.shape[1]
        scores = np.zeros(matrix.shape[1])
        for start in range(0, len(scores), _EXAMPLE_BATCH_SIZE):
            batch = matrix[:, start : start + _EXAMPLE_BATCH_SIZE]
            values = batch.ravel()
            example_ids = np.arange(batch.shape[1])
            for offsets, thresholds, leaves in zip(
                self.features * len(example_ids),
                self.thresholds,
                self.leaves,
                strict=True,
            ):
                nodes = np.ones(len(example_ids), int)
                for _ in range(n_leaves.bit_length() - 1):
                    nodes += nodes + (
                        values[offsets[nodes] + example_ids] > thresholds[nodes]
                    )
                scores[start : start + len(example_ids)] += leaves[nodes - n_leaves]
        return scores


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the midpoints between distinct values, reduced to quantiles if there are too many."""
    distinct, counts = np.unique(values, return_counts=True)
    edges = (distinct[:-1] + distinct[1:]) / 2
    if len(edges) >= _N_BINS:
        ranks = np.searchsorted(
            np.cumsum(counts), np.arange(1, _N_BINS) * len(values) / _N_BINS
        )
        edges = np.unique(edges.take(ranks, mode="clip"))
    return np.pad(edges, (0, _N_BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last left-hand bin for each node of a tree level.

    If no split exceeds the minimum gain, all of the node's examples go to the left child.
    """
    histograms = np.zeros((2, n_nodes, len(bins), _N_BINS))
    node_offsets = nodes * _N_BINS
    for feature, feature_bins in enumerate(bins):
        indices = node_offsets + feature_bins
        for histogram, values in zip(histograms, (gradients, hessians), strict=True):
            histogram[:, feature] = np.bincount(
                indices, values, n_nodes * _N_BINS
            ).reshape(-1, _N_BINS)
    left = histograms.cumsum(axis=3)
    total = left[..., -1:]
    left, right, total = (
        g**2 / (h + _L2_REGULARIZATION) for g, h in (left, total - left, total)
    )
    # Round to float32 so that ties between equally good features resolve to the first one.
    gains = (left + right - total).reshape(n_nodes, -1).astype(np.float32)
    features, split_bins = np.divmod(gains.argmax(axis=1), _N_BINS)
    return features, np.where(gains.max(axis=1) > _MIN_GAIN, split_bins, _N_BINS - 1)


def fit_trees(
    matrix: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit boosted trees to boolean targets, taking one Newton step on the residuals per tree.

    On large inputs, each tree chooses its splits from a subsample, selected round-robin. Leaf
    values are always fitted on all examples.
    """
    edges = np.array([_bin_edges(values) for values in matrix])
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, matrix, strict=True)], np.uint8
    )
    shape = (n_trees, 1 << depth)
    example_ids = np.arange(len(targets))
    model = BoostedTrees(
        np.zeros(shape, int), np.zeros(shape, matrix.dtype), np.zeros(shape)
    )
    log_odds = np.zeros(len(targets))
    n_subsamples = -(-len(targets) // _EXAMPLES_PER_SPLIT)
    for tree in range(n_trees):
        subsample = slice(tree % n_subsamples, None, n_subsamples)
        probs = sigmoid(log_odds)
        gradients, hessians = weights * (probs - targets), weights * probs * (1 - probs)
        nodes = np.zeros(len(targets), int)
        for width in (1 << level for level in range(depth)):
            features, split_bins = _find_best_splits(
                bins[:, subsample],
                nodes[subsample],
                width,
                gradients[subsample],
                hessians[subsample],
            )
            model.features[tree, width : 2 * width] = features
            model.thresholds[tree, width : 2 * width] = edges[features, split_bins]
            nodes = 2 * nodes + (bins[features[nodes], example_ids] > split_bins[nodes])
        grad_sums, hess_sums = (
            np.bincount(nodes, values, shape[1]) for values in (gradients, hessians)
        )
        model.leaves[tree] = (
            -learning_rate * grad_sums / (hess_sums + _L2_REGULARIZATION)
        )
        log_odds += model.leaves[tree, nodes]
    return model
