"""Gradient-boosted decision trees with monotonic constraints, stored as flat node arrays."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from gramsieve.llm.common.linear import prior_log_odds, sigmoid

_BINS = 256


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Each tree samples ``feature_share`` of the features, so redundant ones all get used."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    penalty: float = 1.0
    min_leaf_rows: int = 3
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble as flat node arrays. A row goes ``right`` if ``feature`` exceeds ``threshold``, else ``left``.

    Both children of a leaf point to the leaf itself, so ``depth`` vectorized steps reach a leaf for every row and tree.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = np.where(goes_right, self.right[nodes], self.left[nodes])
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    config: BoostingConfig,
) -> Forest:
    """Fit a tree ensemble by Newton boosting on the logistic loss.

    The predicted probability is non-decreasing in features with constraint 1 and non-increasing in those with -1.
    With no training rows, the model always predicts 0.5.
    """
    builder = _TreeBuilder(features, labels, constraints, config)
    rng = np.random.default_rng(config.seed)
    n_sampled = max(1, round(config.feature_share * len(constraints)))
    roots = [
        builder.add_tree(rng.permutation(len(constraints))[:n_sampled])
        for _ in range(config.n_trees)
    ]
    return Forest(
        *map(np.array, zip(*builder.nodes)),
        np.array(roots),
        config.depth,
        prior_log_odds(labels)
    )


class _Node(NamedTuple):
    feature: int
    threshold: float
    left: int
    right: int
    value: float


class _Split(NamedTuple):
    feature: int
    last_left_bin: int
    middle_value: float


class _TreeBuilder:
    """Appends trees to ``nodes``, fitting each one to the residuals of the previous trees."""

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        constraints: np.ndarray,
        config: BoostingConfig,
    ):
        self.nodes: list[_Node] = []
        self._features = features
        self._labels = labels
        self._directions = constraints
        self._settings = config
        self._bins = np.array([_compute_bin_edges(column) for column in features.T])
        self._log_odds = np.full(len(labels), prior_log_odds(labels))

    def add_tree(self, feature_indices: np.ndarray) -> int:
        return self._grow(
            np.arange(len(self._labels)),
            feature_indices,
            self._settings.depth,
            (-np.inf, np.inf),
        )

    def _grow(
        self,
        rows: np.ndarray,
        feature_indices: np.ndarray,
        depth: int,
        bounds: tuple[float, float],
    ) -> int:
        """Add a subtree and return its root index. Leaf values are clipped to ``bounds`` to enforce monotonicity."""
        probs = sigmoid(self._log_odds[rows])
        residuals = self._labels[rows] - probs
        hessians = probs * (1 - probs)
        value, gain = self._leaf(residuals.sum(), hessians.sum(), bounds)
        node = len(self.nodes)
        self.nodes.append(
            _Node(0, 0.0, node, node, self._settings.learning_rate * value)
        )
        split = (
            self._best_split(rows, feature_indices, residuals, hessians, bounds, gain)
            if depth
            else None
        )
        if split is None:
            self._log_odds[rows] += self.nodes[node].value
            return node

        goes_left = self._bins[split.feature, rows] <= split.last_left_bin
        lower = (bounds[0], split.middle_value)
        upper = (split.middle_value, bounds[1])
        child_bounds = {1: (lower, upper), -1: (upper, lower), 0: (bounds, bounds)}[
            self._directions[split.feature]
        ]
        left = self._grow(rows[goes_left], feature_indices, depth - 1, child_bounds[0])
        right = self._grow(
            rows[~goes_left], feature_indices, depth - 1, child_bounds[1]
        )
        column = self._features[rows, split.feature]
        threshold = (column[goes_left].max() + column[~goes_left].min()) / 2
        self.nodes[node] = _Node(split.feature, threshold, left, right, 0.0)
        return node

    def _best_split(
        self, rows, feature_indices, residuals, hessians, bounds, parent_gain
    ) -> _Split | None:
        bins = self._bins[np.ix_(feature_indices, rows)]
        left = np.cumsum(
            [
                [np.bincount(b, w, _BINS) for b in bins]
                for w in (residuals, hessians, None)
            ],
            axis=2,
        )
        right = left[:, :, -1:] - left
        left_values, left_gains = self._leaf(left[0], left[1], bounds)
        right_values, right_gains = self._leaf(right[0], right[1], bounds)
        is_monotonic = (
            self._directions[feature_indices, None] * (right_values - left_values) >= 0
        )
        has_min_rows = np.minimum(left[2], right[2]) >= max(
            1, self._settings.min_leaf_rows
        )
        gains = np.where(
            is_monotonic & has_min_rows, left_gains + right_gains - parent_gain, 0
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] < 1e-6:
            return None
        return _Split(
            int(feature_indices[best[0]]),
            int(best[1]),
            (left_values[best] + right_values[best]) / 2,
        )

    def _leaf(self, residual_sum, hessian_sum, bounds):
        """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
        regularized_hessian = hessian_sum + self._settings.penalty
        value = np.clip(residual_sum / regularized_hessian, *bounds)
        return value, value * residual_sum - regularized_hessian * value**2 / 2


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return each value's bin index. Quantile edges resolve dense regions; uniform edges, the gaps between clusters."""
    if not len(column):
        return np.zeros(0, np.int64)
    fractions = np.linspace(0, 1, _BINS // 2 - 1)
    edges = np.union1d(
        np.quantile(column, fractions), column.min() + fractions * np.ptp(column)
    )
    return np.searchsorted(edges, column)
