"""Gradient-boosted trees, fitted on counts of feature patterns and evaluated as a Spark expression."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.5


class Split(NamedTuple):
    """A tree node that routes feature values <= ``limit`` to ``low``. Each child is a subtree or a leaf value."""

    feature: int
    limit: int
    low: Split | float
    high: Split | float


Tree = Split | float


class FeaturePatterns(NamedTuple):
    """Distinct feature vectors of small non-negative integers, with their positive and total counts."""

    features: np.ndarray
    positives: np.ndarray
    totals: np.ndarray


def fit_trees(
    patterns: FeaturePatterns,
    num_trees: int = 24,
    max_depth: int = 4,
    learning_rate: float = 0.5,
) -> list[Tree]:
    """Fit trees by Newton boosting with logistic loss. A row's leaf values sum to its log odds."""
    features, positives, totals = patterns
    trees, margins = [], np.zeros(len(totals))
    for _ in range(num_trees):
        probs = _sigmoid(margins)
        residuals = positives - totals * probs
        hessians = totals * probs * (1 - probs)
        trees.append(
            _grow_tree(features, residuals, hessians, max_depth, learning_rate)
        )
        margins += predict_margins(trees[-1:], features)
    return trees


def predict_margins(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    def predict_tree(tree: Tree) -> np.ndarray | float:
        if not isinstance(tree, Split):
            return tree
        return np.where(
            features[:, tree.feature] <= tree.limit,
            predict_tree(tree.low),
            predict_tree(tree.high),
        )

    return sum(map(predict_tree, trees), np.zeros(len(features)))


def margin_column(trees: Sequence[Tree], features: Column) -> Column:
    """Build the Spark equivalent of ``predict_margins`` for an array column of features."""

    def build_tree_expr(tree: Tree) -> Column | float:
        if not isinstance(tree, Split):
            return tree
        return when(
            features[tree.feature] <= tree.limit, build_tree_expr(tree.low)
        ).otherwise(build_tree_expr(tree.high))

    return sum(map(build_tree_expr, trees), lit(0.0))


def fit_platt_scaling(
    margins: np.ndarray, patterns: FeaturePatterns
) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate margins to the log odds observed on held-out ``patterns``."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior_coefs = np.array([1.0, 0.0])
    coefs = prior_coefs
    for _ in range(100):
        probs = _sigmoid(inputs @ coefs)
        neg_gradient = inputs.T @ (
            patterns.positives - patterns.totals * probs
        ) - _L2_PENALTY * (coefs - prior_coefs)
        hessian = inputs.T * (
            patterns.totals * probs * (1 - probs)
        ) @ inputs + _L2_PENALTY * np.eye(2)
        coefs = coefs + np.linalg.solve(hessian, neg_gradient).clip(-0.2, 0.2)
    return float(coefs[0]), float(coefs[1])


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Tree:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = residual_sum**2 / (hessian_sum + _L2_PENALTY) + _MIN_SPLIT_GAIN
    best_split = None
    for feature, values in enumerate(features.T if max_depth else ()):
        unique_values, bin_ids = np.unique(values, return_inverse=True)
        left_residuals, left_hessians = (
            np.bincount(bin_ids, weights).cumsum()[:-1]
            for weights in (residuals, hessians)
        )
        gains = left_residuals**2 / (left_hessians + _L2_PENALTY)
        gains += (residual_sum - left_residuals) ** 2 / (
            hessian_sum - left_hessians + _L2_PENALTY
        )
        if gains.max(initial=0) > best_gain:
            split_bin = gains.argmax()
            best_gain = gains[split_bin]
            best_split = (
                feature,
                int(unique_values[split_bin] + unique_values[split_bin + 1]) // 2,
            )
    if best_split is None:
        return float(learning_rate * residual_sum / (hessian_sum + _L2_PENALTY))
    is_left = features[:, best_split[0]] <= best_split[1]
    subsets = (
        (features[mask], residuals[mask], hessians[mask])
        for mask in (is_left, ~is_left)
    )
    return Split(
        *best_split,
        *(_grow_tree(*subset, max_depth - 1, learning_rate) for subset in subsets),
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
