"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. ``ridge`` is the L2 penalty on leaf values; a split's gain must exceed ``min_gain``."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    min_leaf_rows: int = 5
    ridge: float = 1.0
    min_gain: float = 0.5


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with all nodes stored in one set of arrays.

    A row moves to ``left``, or to ``left + 1`` if its ``feature`` exceeds ``threshold``. Leaves have an infinite
    threshold and point to themselves, so every row traverses every tree in ``depth`` branchless steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return self.bias + self.value[nodes].sum(axis=1)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.margins(features))


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints of adjacent values at even quantiles and in the widest gaps, where classes tend to separate."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.zeros(0)
    gap_indices = np.argsort(np.diff(distinct))[-(bins // 4) :]
    quantile_indices = np.searchsorted(
        distinct, np.quantile(values, np.linspace(0, 1, bins - bins // 4 - 1))
    )
    edge_indices = np.union1d(
        gap_indices, np.minimum(quantile_indices, len(distinct) - 2)
    )
    return (distinct[edge_indices] + distinct[edge_indices + 1]) / 2


class _TreeBuilder:
    """Grows trees on binned features using Newton steps and appends their nodes to a shared list."""

    def __init__(
        self, features: np.ndarray, constraints: Sequence[int], config: BoostingConfig
    ) -> None:
        self._settings = config
        self._directions = np.array(constraints)
        self._edges = [_bin_edges(column, config.bins) for column in features.T]
        self._binned = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self._edges, features.T)
            ]
        )
        self.nodes: list[tuple] = []

    def grow(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Add a tree and return its prediction for each row.

        After a split on a constrained feature, both subtrees are bounded by the midpoint of the two child values.
        This keeps the whole tree monotonic regardless of later splits.
        """
        predictions = np.zeros(len(gradient))
        root = len(self.nodes)
        self.nodes.append(())
        stack = [(root, np.arange(len(gradient)), 0, (-np.inf, np.inf))]
        while stack:
            node, rows, depth, bounds = stack.pop()
            split = depth < self._settings.depth and self._best_split(
                rows, gradient[rows], hessian[rows], bounds
            )
            if not split:
                value = (
                    self._settings.learning_rate
                    * self._step(gradient[rows].sum(), hessian[rows].sum(), bounds)[0]
                )
                predictions[rows], self.nodes[node] = value, (0, np.inf, node, value)
                continue
            feature, edge, midpoint = split
            left = len(self.nodes)
            is_left = self._binned[feature, rows] <= edge
            self.nodes[node] = feature, self._edges[feature][edge], left, 0.0
            self.nodes += [(), ()]
            split_bounds = [(bounds[0], midpoint), (midpoint, bounds[1])]
            child_bounds = (
                split_bounds[:: self._directions[feature]]
                if self._directions[feature]
                else [bounds, bounds]
            )
            stack += [
                (left, rows[is_left], depth + 1, child_bounds[0]),
                (left + 1, rows[~is_left], depth + 1, child_bounds[1]),
            ]
        return predictions

    def _step(self, gradient, hessian, bounds: tuple[float, float]) -> tuple:
        """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
        curvature = hessian + self._settings.ridge
        value = np.clip(-gradient / curvature, *bounds)
        return value, -value * (gradient + curvature * value / 2)

    def _best_split(
        self, rows: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, bounds: tuple
    ) -> tuple | None:
        bins = self._settings.bins
        binned = self._binned.take(rows, 1)
        histograms = [
            [np.bincount(column, weights, bins) for column in binned]
            for weights in (gradient, hessian, None)
        ]
        left_sums = np.cumsum(histograms, axis=2)
        right_sums = left_sums[:, :, -1:] - left_sums
        (left_value, left_gain), (right_value, right_gain) = self._step(
            *left_sums[:2], bounds
        ), self._step(*right_sums[:2], bounds)
        is_valid = (
            np.minimum(left_sums[2], right_sums[2]) >= self._settings.min_leaf_rows
        )
        is_valid &= self._directions[:, None] * (right_value - left_value) >= 0
        gain = np.where(is_valid, left_gain + right_gain - left_gain[:, -1:], -np.inf)
        best = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gain[best] > self._settings.min_gain
            else None
        )


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    constraints: Sequence[int],
    config: BoostingConfig,
) -> Forest:
    """Fit a forest by minimising weighted logistic loss. Constraints are 1 (increasing), -1 (decreasing) or 0 (none).

    With no training rows, every predicted probability is 0.5.
    """
    weights = weights * len(weights) / max(weights.sum(), 1e-9)
    bias = float(np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5)))
    builder = _TreeBuilder(features, constraints, config)
    margins = np.full(len(labels), bias)
    roots = []
    for _ in range(config.trees):
        predicted = sigmoid(margins)
        roots.append(len(builder.nodes))
        margins += builder.grow(
            weights * (predicted - labels), weights * predicted * (1 - predicted)
        )
    return Forest(
        *map(np.array, zip(*builder.nodes)), np.array(roots), config.depth, bias
    )
