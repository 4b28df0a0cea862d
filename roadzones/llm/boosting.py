"""Gradient-boosted trees and isotonic calibration for a bounded sample of dense feature vectors.

The trees minimise logistic loss using Newton steps on feature histograms (Friedman, "Greedy
function approximation: a gradient boosting machine", 2001).
"""

from dataclasses import dataclass

import numpy as np

NUM_TREES = 80
MAX_DEPTH = 3
LEARNING_RATE = 0.2

_NUM_BINS = 64
_L2_PENALTY = 1.0
_MIN_ROWS_PER_LEAF = 3


def _find_best_splits(
    bins: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    grad: np.ndarray,
    hess: np.ndarray,
) -> np.ndarray:
    """Return the split feature and last left-hand bin for each node in a level. The final bin means no split."""
    num_features = bins.shape[1]
    hist_indices = (
        (node_ids[:, None] * num_features + np.arange(num_features)) * _NUM_BINS + bins
    ).ravel()
    cum_count, cum_grad, cum_hess = (
        np.bincount(hist_indices, weights, num_nodes * num_features * _NUM_BINS)
        .reshape(num_nodes, num_features, _NUM_BINS)
        .cumsum(axis=2)
        for weights in (
            None,
            np.repeat(grad, num_features),
            np.repeat(hess, num_features),
        )
    )
    gain = cum_grad**2 / (cum_hess + _L2_PENALTY) + (
        cum_grad[..., -1:] - cum_grad
    ) ** 2 / (cum_hess[..., -1:] - cum_hess + _L2_PENALTY)
    gain[..., :-1][
        np.minimum(cum_count, cum_count[..., -1:] - cum_count)[..., :-1]
        < _MIN_ROWS_PER_LEAF
    ] = -1
    # Break ties by lowest feature index, with a tolerance for floating-point error in the sums.
    is_best = gain >= gain.max(axis=(1, 2), keepdims=True) * (1 - 1e-9)
    return np.array(np.divmod(is_best.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edge of each bin, using quantiles of the midpoints between distinct values."""
    distinct = np.unique(values)
    midpoints = (
        (distinct[1:] + distinct[:-1]) / 2 if len(distinct) > 1 else np.array([np.inf])
    )
    return np.append(
        midpoints[
            np.linspace(0, len(midpoints) - 1, _NUM_BINS - 1).round().astype(int)
        ],
        np.inf,
    )


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees stored in heap order. A row goes right if its feature value exceeds the split threshold."""

    prior: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(cls, samples: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        edges = np.array([_compute_bin_edges(values) for values in samples.T])
        bins = np.column_stack(
            [
                np.searchsorted(thresholds, values)
                for thresholds, values in zip(edges, samples.T)
            ]
        )
        prior = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        features = np.zeros((NUM_TREES, 2**MAX_DEPTH), int)
        thresholds = np.zeros((NUM_TREES, 2**MAX_DEPTH))
        leaf_values = np.zeros((NUM_TREES, 2**MAX_DEPTH))
        margins = np.full(len(labels), prior)
        for tree in range(NUM_TREES):
            probs = 1 / (1 + np.exp(-margins))
            grad, hess, node_ids = (
                labels - probs,
                probs * (1 - probs),
                np.zeros(len(labels), int),
            )
            for num_nodes in 2 ** np.arange(MAX_DEPTH):
                feature, split_bin = _find_best_splits(
                    bins, node_ids, num_nodes, grad, hess
                )
                (
                    features[tree, num_nodes : 2 * num_nodes],
                    thresholds[tree, num_nodes : 2 * num_nodes],
                ) = (feature, edges[feature, split_bin])
                node_ids = 2 * node_ids + (
                    bins[np.arange(len(node_ids)), feature[node_ids]]
                    > split_bin[node_ids]
                )
            grad_sums, hess_sums = (
                np.bincount(node_ids, weights, 2**MAX_DEPTH) for weights in (grad, hess)
            )
            leaf_values[tree] = LEARNING_RATE * grad_sums / (hess_sums + _L2_PENALTY)
            margins += leaf_values[tree, node_ids]
        return cls(prior, features, thresholds, leaf_values)

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class."""
        log_odds = np.full(len(samples), self.prior)
        num_leaves = self.leaves.shape[1]
        for features, thresholds, leaf_values in zip(
            self.features, self.limits, self.leaves
        ):
            node_ids = np.ones(len(samples), int)
            for _ in range(num_leaves.bit_length() - 1):
                node_ids = 2 * node_ids + (
                    samples[np.arange(len(samples)), features[node_ids]]
                    > thresholds[node_ids]
                )
            log_odds += leaf_values[node_ids - num_leaves]
        return log_odds


@dataclass(frozen=True)
class Isotonic:
    """Non-decreasing map from score to positive rate, fitted by pool adjacent violators. Returns 0 if fitted on no rows."""

    scores: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Isotonic":
        unique_scores, inverse, counts = np.unique(
            scores, return_inverse=True, return_counts=True
        )
        pools: list[tuple[float, float, float, float]] = []
        for low, count, positives in zip(
            unique_scores, counts, np.bincount(inverse, labels)
        ):
            high = low
            while pools and pools[-1][3] * count >= positives * pools[-1][2]:
                low, _, prev_count, prev_positives = pools.pop()
                count = count + prev_count
                positives = positives + prev_positives
            pools.append((low, high, count, positives))
        table = np.array(pools or [(0, 0, 1, 0)], float)
        return cls(table[:, :2].ravel(), np.repeat(table[:, 3] / table[:, 2], 2))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.shares)
