"""Histogram gradient-boosted trees for binary classification, stored in flat arrays (Ke et al., 2017)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

TREES = 60
DEPTH = 4
BINS = 64
LEARNING_RATE = 0.2
L2_PENALTY = 1.0
# Minimum sum of Hessians required in each child of a split.
MIN_CHILD_WEIGHT = 1.0


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


class GradientBoostedTrees(NamedTuple):
    """Complete binary trees, one per array row. Node n branches to 2n + 1, or to 2n + 2 above its threshold.

    A node that does not split has an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each feature row, vectorized over all rows and trees."""
        n_trees, n_internal_nodes = self.features.shape
        tree_idx = np.arange(n_trees)
        row_idx = np.arange(len(values))[:, None]
        node_idx = np.zeros((len(values), n_trees), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            node_idx = (
                2 * node_idx
                + 1
                + (
                    values[row_idx, self.features[tree_idx, node_idx]]
                    > self.thresholds[tree_idx, node_idx]
                )
            )
        return _sigmoid(
            self.prior + self.leaves[tree_idx, node_idx - n_internal_nodes].sum(axis=1)
        )


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper edges of quantile bins, placed midway between distinct values. Unused edges are infinite."""
    sorted_values = np.sort(values)
    distinct_values = np.unique(values)
    quantiles = (
        np.unique(sorted_values[np.arange(1, n_bins) * len(values) // n_bins])
        if len(values)
        else distinct_values
    )
    next_values = np.append(distinct_values, np.inf)[
        np.searchsorted(distinct_values, quantiles, side="right")
    ]
    return np.pad(
        (quantiles + next_values) / 2,
        (0, n_bins - len(quantiles)),
        constant_values=np.inf,
    )


def _best_splits(
    binned: np.ndarray,
    node_idx: np.ndarray,
    n_nodes: int,
    n_bins: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left bin for each node in a level. With no positive gain, all bins go left."""

    def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(node_idx * n_bins + column, weights, n_nodes * n_bins)
            for column in binned
        ]
        return np.stack(
            [histogram.reshape(n_nodes, n_bins) for histogram in histograms], axis=1
        ).cumsum(axis=2)

    left_residuals = build_cumulative_histograms(residuals)
    left_hessians = build_cumulative_histograms(hessians)
    right_residuals = left_residuals[..., -1:] - left_residuals
    right_hessians = left_hessians[..., -1:] - left_hessians
    score = left_residuals**2 / (
        left_hessians + L2_PENALTY
    ) + right_residuals**2 / (right_hessians + L2_PENALTY)
    gain = np.where(
        np.minimum(left_hessians, right_hessians) >= MIN_CHILD_WEIGHT,
        score - score[..., -1:],
        0,
    ).reshape(n_nodes, -1)
    split_feature, split_bin = np.divmod(gain.argmax(axis=1), n_bins)
    return split_feature, np.where(gain.max(axis=1) > 0, split_bin, n_bins - 1)


def fit_boosted_trees(
    values: np.ndarray,
    labels: np.ndarray,
    n_trees: int = TREES,
    depth: int = DEPTH,
    n_bins: int = BINS,
) -> GradientBoostedTrees:
    """Fit trees by minimizing logistic loss with Newton steps. With no training rows, every probability is 0.5."""
    edges = np.stack([_bin_edges(column, n_bins) for column in values.T])
    binned = np.stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, values.T)
        ]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    splits_shape = (n_trees, 2**depth - 1)
    model = GradientBoostedTrees(
        prior,
        np.zeros(splits_shape, np.int64),
        np.zeros(splits_shape),
        np.zeros((n_trees, 2**depth)),
    )
    margin = np.full(len(labels), prior)
    row_idx = np.arange(len(labels))
    for tree_idx in range(n_trees):
        probabilities = _sigmoid(margin)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        node_idx = np.zeros(len(labels), np.int64)
        for n_nodes in 2 ** np.arange(depth):
            split_feature, split_bin = _best_splits(
                binned, node_idx, n_nodes, n_bins, residuals, hessians
            )
            model.features[tree_idx, n_nodes - 1 : 2 * n_nodes - 1] = split_feature
            model.thresholds[tree_idx, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                split_feature, split_bin
            ]
            node_idx = 2 * node_idx + (
                binned[split_feature[node_idx], row_idx] > split_bin[node_idx]
            )
        newton_steps = np.bincount(node_idx, residuals, 2**depth) / (
            np.bincount(node_idx, hessians, 2**depth) + L2_PENALTY
        )
        model.leaves[tree_idx] = LEARNING_RATE * newton_steps
        margin += model.leaves[tree_idx, node_idx]
    return model
