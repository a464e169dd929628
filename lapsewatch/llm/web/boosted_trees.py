"""Gradient-boosted trees for binary classification, with logistic loss, Newton leaf values and histogram splits."""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node i routes values above its threshold to node 2i + 2, others to 2i + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the log odds of each sample in `inputs`, which has shape (features, samples)."""
        num_samples = inputs.shape[1]
        num_internal_nodes = self.features.shape[1]
        flat_inputs = inputs.ravel()
        scores = np.zeros(num_samples)
        sample_indices = np.arange(num_samples)
        for offsets, thresholds, leaves in zip(
            self.features * num_samples, self.thresholds, self.leaves
        ):
            node = np.zeros(num_samples, np.intp)
            for _ in range(num_internal_nodes.bit_length()):
                node = (
                    2 * node
                    + 1
                    + (
                        flat_inputs.take(offsets.take(node) + sample_indices)
                        > thresholds.take(node)
                    )
                )
            scores += leaves.take(node - num_internal_nodes)
        return scores


def fit_boosted_trees(
    inputs: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray | float = 1.0,
    trees: int = 100,
    depth: int = 6,
    learning_rate: float = 0.3,
    l2: float = 1.0,
    feature_share: float = 0.5,
    seed: int = 0,
) -> BoostedTrees:
    """Fit the ensemble, growing each tree level-wise on a random `feature_share` of the features (rows of `inputs`)."""
    bin_edges = np.quantile(
        inputs, np.arange(NUM_BINS) / (NUM_BINS - 1), axis=1, method="lower"
    ).T
    binned = np.array(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, inputs)],
        np.uint8,
    )
    features = np.zeros((trees, 2**depth - 1), np.intp)
    thresholds = np.zeros((trees, 2**depth - 1), inputs.dtype)
    leaves = np.zeros((trees, 2**depth))
    logits = np.zeros(len(labels))
    sample_indices = np.arange(len(labels))
    rng = np.random.default_rng(seed)
    for tree in range(trees):
        probabilities = 0.5 + 0.5 * np.tanh(logits / 2)
        residuals, hessians = weights * (
            labels - probabilities
        ), weights * probabilities * (1 - probabilities)
        feature_subset = rng.permutation(len(inputs))[
            : max(1, round(feature_share * len(inputs)))
        ]
        node = np.zeros(len(labels), np.intp)
        for width in 2 ** np.arange(depth):
            gains = np.stack(
                [
                    _split_gains(
                        node * NUM_BINS + binned[i], width, residuals, hessians, l2
                    )
                    for i in feature_subset
                ],
                1,
            )
            best_indices, split_bins = np.divmod(
                gains.reshape(width, -1).argmax(axis=1), NUM_BINS
            )
            split_features = feature_subset[best_indices]
            level = slice(width - 1, 2 * width - 1)
            features[tree, level], thresholds[tree, level] = (
                split_features,
                bin_edges[split_features, split_bins],
            )
            node = 2 * node + (
                binned[split_features[node], sample_indices] > split_bins[node]
            )
        newton_steps = np.bincount(node, residuals, 2**depth) / (
            np.bincount(node, hessians, 2**depth) + l2
        )
        leaves[tree] = learning_rate * newton_steps
        logits += leaves[tree, node]
    return BoostedTrees(features, thresholds, leaves)


def _split_gains(
    bin_indices: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    l2: float,
) -> np.ndarray:
    """Return the loss reduction from splitting each node after each bin, up to a per-node constant."""
    histograms = (
        np.bincount(bin_indices, values, num_nodes * NUM_BINS).reshape(
            num_nodes, NUM_BINS
        )
        for values in (residuals, hessians)
    )
    g, h = (histogram.cumsum(axis=1) for histogram in histograms)
    return g**2 / (h + l2) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + l2)
