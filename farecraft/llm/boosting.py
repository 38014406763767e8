"""Gradient-boosted trees and isotonic calibration, for a bounded sample of dense features."""

from dataclasses import dataclass

import numpy as np

from farecraft.llm.arrays import sigmoid

TREES = 60
DEPTH = 3
LEARNING_RATE = 0.2
BINS = 32
MIN_LEAF_ROWS = 3
_L2_PENALTY = 1.0
_MIN_GAIN = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order, one per array row. Values above a threshold go right."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds of label 1 for each row of a feature matrix."""
        tree_ids = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_ids)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return self.base + self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Sample midpoints evenly across distinct values, so sparse features still get many bins."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= BINS:
        midpoints = midpoints[np.linspace(0, len(midpoints) - 1, BINS - 1).astype(int)]
    return np.pad(midpoints, (0, BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left bin per node in a level; ``BINS - 1`` means no split."""
    hist_indices = nodes * BINS + binned

    def compute_left_sums(weights: np.ndarray | None) -> np.ndarray:
        sums = np.array(
            [
                np.bincount(indices, weights, num_nodes * BINS)
                for indices in hist_indices
            ]
        )
        return sums.reshape(-1, num_nodes, BINS).swapaxes(0, 1).cumsum(axis=2)

    def score_leaf(gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        return gradients**2 / (hessians + _L2_PENALTY)

    g = compute_left_sums(gradient)
    h = compute_left_sums(hessian)
    n = compute_left_sums(None)
    total_g = g[..., -1:]
    total_h = h[..., -1:]
    total_n = n[..., -1:]
    gain = (
        score_leaf(g, h)
        + score_leaf(total_g - g, total_h - h)
        - score_leaf(total_g, total_h)
    )
    gain = np.where(np.minimum(n, total_n - n) >= MIN_LEAF_ROWS, gain, 0).reshape(
        num_nodes, -1
    )
    # Round so that ties go to the earlier feature regardless of floating-point summation error.
    features, bins = np.divmod(gain.round(6).argmax(axis=1), BINS)
    return features, np.where(gain.max(axis=1) >= _MIN_GAIN, bins, BINS - 1)


def fit_trees(samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, using histogram-based splits."""
    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T, strict=True)]
    )
    base = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    margins = np.full(len(labels), base)
    row_indices = np.arange(len(labels))
    features, thresholds, leaves = [], [], []
    for _ in range(TREES):
        probability = sigmoid(margins)
        gradient, hessian = labels - probability, probability * (1 - probability)
        nodes = np.zeros(len(labels), np.int64)
        for level in range(DEPTH):
            feature, split_bin = _find_best_splits(
                binned, nodes, 1 << level, gradient, hessian
            )
            features.extend(feature)
            thresholds.extend(bin_edges[feature, split_bin])
            nodes = 2 * nodes + (binned[feature[nodes], row_indices] > split_bin[nodes])
        g, h = (
            np.bincount(nodes, weights, 1 << DEPTH) for weights in (gradient, hessian)
        )
        leaves.append(LEARNING_RATE * g / (h + _L2_PENALTY))
        margins += leaves[-1][nodes]
    return BoostedTrees(
        base, *(np.reshape(a, (TREES, -1)) for a in (features, thresholds, leaves))
    )


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing piecewise linear map from margins to probabilities, clipped at both ends."""

    margins: np.ndarray
    chances: np.ndarray

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit least-squares isotonic regression (pool adjacent violators). Empty input predicts 0."""
    if not len(labels):
        return Calibration(np.zeros(1), np.zeros(1))
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    positive_counts = np.bincount(inverse, labels)
    counts = np.bincount(inverse)
    pools = []
    for high, positives, count in zip(
        unique_margins, positive_counts, counts, strict=True
    ):
        low = high
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((low, high, positives, count))
    knots = {
        end: positives / count
        for low, high, positives, count in pools
        for end in (low, high)
    }
    return Calibration(np.array(list(knots)), np.array(list(knots.values())))
