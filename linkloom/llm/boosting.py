"""Gradient-boosted trees for binary classification, with monotonic constraints.

Trees are grown by second-order steps on the logistic loss (Chen and Guestrin 2016). A split on a
constrained feature must order its child weights in the required direction. Their midpoint then
bounds every leaf below them, which makes the whole ensemble monotonic in that feature.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

L2_PENALTY = 1.0
MIN_SPLIT_GAIN = 0.5
MIN_LEAF_ROWS = 2


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as flat node arrays. A leaf is its own left and right child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log-odds, traversing level by level, vectorised over rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                feature_values <= self.threshold[nodes],
                self.left[nodes],
                self.right[nodes],
            )
        return self.value[nodes].sum(axis=1)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _sigmoid(self.margins(features))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    n_trees: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit an ensemble with per-feature constraints: 1 non-decreasing, -1 non-increasing, 0 none.

    The first tree is a single leaf with the smoothed prior log-odds, which is 0 for empty input.
    """
    monotone_constraints = np.asarray(monotone_constraints)[:, None]
    prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    nodes = [(0, 0.0, 0, 0, prior)]
    roots = [0]
    margins = np.full(len(labels), prior)

    def grow_subtree(
        sorted_idx: np.ndarray, remaining_depth: int, lower: float, upper: float
    ) -> int:
        """Add a subtree and return its root. ``sorted_idx`` lists its rows sorted by each feature."""
        node, rows = len(nodes), sorted_idx[0]
        weight = np.clip(
            -gradient[rows].sum() / (hessian[rows].sum() + L2_PENALTY), lower, upper
        )
        nodes.append((0, 0.0, node, node, learning_rate * weight))
        values = np.take_along_axis(features.T, sorted_idx, axis=1)
        split = remaining_depth and _find_best_split(
            values,
            gradient[sorted_idx],
            hessian[sorted_idx],
            monotone_constraints,
            lower,
            upper,
        )
        if not split:
            margins[rows] += learning_rate * weight
            return node
        feature, threshold, midpoint = split
        bounds = {
            -1: ((midpoint, upper), (lower, midpoint)),
            0: ((lower, upper), (lower, upper)),
            1: ((lower, midpoint), (midpoint, upper)),
        }[monotone_constraints[feature, 0]]
        left_mask = features[sorted_idx, feature] <= threshold
        left = grow_subtree(
            sorted_idx[left_mask].reshape(len(sorted_idx), -1),
            remaining_depth - 1,
            *bounds[0]
        )
        right = grow_subtree(
            sorted_idx[~left_mask].reshape(len(sorted_idx), -1),
            remaining_depth - 1,
            *bounds[1]
        )
        nodes[node] = (feature, threshold, left, right, 0.0)
        return node

    presorted_idx = np.argsort(features.T, axis=1, kind="stable")
    for _ in range(n_trees):
        probabilities = _sigmoid(margins)
        gradient, hessian = probabilities - labels, probabilities * (1 - probabilities)
        roots.append(grow_subtree(presorted_idx, max_depth, -np.inf, np.inf))
    return BoostedTrees(np.array(roots), *map(np.array, zip(*nodes)), max_depth)


def _find_best_split(
    values, gradients, hessians, monotone_constraints, lower: float, upper: float
) -> tuple | None:
    """Return ``(feature, threshold, child weight midpoint)`` or None. Arrays have a row per feature."""
    if values.shape[1] < 2 * MIN_LEAF_ROWS:
        return None

    def compute_weight_and_gain(gradient: np.ndarray, hessian: np.ndarray) -> tuple:
        weight = np.clip(-gradient / (hessian + L2_PENALTY), lower, upper)
        return weight, -weight * (gradient + 0.5 * weight * (hessian + L2_PENALTY))

    cum_grad = gradients.cumsum(axis=1)
    cum_hess = hessians.cumsum(axis=1)
    left_weight, left_gain = compute_weight_and_gain(cum_grad, cum_hess)
    right_weight, right_gain = compute_weight_and_gain(
        cum_grad[:, -1:] - cum_grad, cum_hess[:, -1:] - cum_hess
    )
    is_valid = (values < np.roll(values, -1, axis=1)) & (
        monotone_constraints * (right_weight - left_weight) >= 0
    )
    is_valid[:, : MIN_LEAF_ROWS - 1] = is_valid[:, -MIN_LEAF_ROWS:] = False
    gain = np.where(is_valid, left_gain + right_gain - left_gain[:, -1:], 0)
    feature, split_idx = np.unravel_index(gain.argmax(), gain.shape)
    if gain[feature, split_idx] < MIN_SPLIT_GAIN:
        return None
    midpoint = (left_weight[feature, split_idx] + right_weight[feature, split_idx]) / 2
    return feature, values[feature, split_idx : split_idx + 2].mean(), midpoint


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))
