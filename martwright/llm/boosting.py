"""Gradient-boosted trees trained on a small matrix and evaluated as a single SQL expression."""

from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """An internal tree node. Leaves are represented as floats."""

    feature: int
    at_most: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose log odds for label 1 are `slope * sum(tree outputs) + intercept`."""

    trees: tuple[Split | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self._margins(features) + self.intercept)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Refit the slope and intercept on held-out data using Platt scaling (Platt, 1999)."""
        positives = labels.sum()
        targets = np.where(
            labels, 1 - 1 / (positives + 2), 1 / (len(labels) - positives + 2)
        )
        design = np.stack([self._margins(features), np.ones(len(labels))])
        coefficients = np.zeros(2)
        for _ in range(30):
            probs = _sigmoid(coefficients @ design)
            hessian = design * probs * (1 - probs) @ design.T + 1e-3 * np.eye(2)
            coefficients -= np.linalg.solve(hessian, design @ (probs - targets))
        return BoostedTrees(self.trees, *coefficients.tolist())

    def sql(self, features_col: str) -> str:
        """Return the Spark SQL form of `probabilities` for the integer array `features_col`."""

        def node_to_sql(node: Split | float) -> str:
            if not isinstance(node, Split):
                return f"{node:.17e}"
            condition = f"{features_col}[{node.feature}] <= {node.at_most}"
            return f"if({condition}, {node_to_sql(node.low)}, {node_to_sql(node.high)})"

        margin = " + ".join(map(node_to_sql, self.trees))
        return (
            f"1 / (1 + exp(-({self.slope:.17e} * ({margin}) + {self.intercept:.17e})))"
        )

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)


def fit_trees(
    features: np.ndarray, labels: np.ndarray, count: int, depth: int, rate: float
) -> BoostedTrees:
    """Fit `count` trees with Newton boosting to minimise the logistic loss."""
    margins, trees = np.zeros(len(labels)), []
    for _ in range(count):
        probs = _sigmoid(margins)
        trees.append(
            _grow_tree(features, probs - labels, probs * (1 - probs), depth, rate)
        )
        margins += _predict_tree(trees[-1], features)
    return BoostedTrees(tuple(trees))


def _grow_tree(
    features: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    rate: float,
) -> Split | float:
    grad_sum = gradients.sum()
    hess_sum = hessians.sum()
    best_score = grad_sum**2 / (hess_sum + _L2_PENALTY) + _MIN_GAIN
    best_split = None
    for feature, column in enumerate(features.T if depth else ()):
        values, bins = np.unique(column, return_inverse=True)
        left_grad = np.cumsum(np.bincount(bins, gradients))[:-1]
        left_hess = np.cumsum(np.bincount(bins, hessians))[:-1]
        scores = left_grad**2 / (left_hess + _L2_PENALTY)
        scores += (grad_sum - left_grad) ** 2 / (hess_sum - left_hess + _L2_PENALTY)
        if scores.max(initial=0) > best_score:
            best_score = scores.max()
            best_split = (feature, int(values[scores.argmax()]))
    if best_split is None:
        return float(-rate * grad_sum / (hess_sum + _L2_PENALTY))
    is_left = features[:, best_split[0]] <= best_split[1]
    children = [
        _grow_tree(features[mask], gradients[mask], hessians[mask], depth - 1, rate)
        for mask in (is_left, ~is_left)
    ]
    return Split(*best_split, *children)


def _predict_tree(node: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(node, Split):
        return np.full(len(features), node)
    is_left = features[:, node.feature] <= node.at_most
    return np.where(
        is_left, _predict_tree(node.low, features), _predict_tree(node.high, features)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
