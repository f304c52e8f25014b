"""Gradient-boosted trees that are fitted on a small sample and then applied as a column expression.

As an expression, the model can score candidates directly in each document's array. A Spark ML model
would require exploding them into rows, then a shuffle to regroup them by document.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.llm.common.spans import nested_literal

_LEARNING_RATE = 0.4
_L2_REGULARIZATION = 1.0
_SPLITS_PER_FEATURE = 16
_CALIBRATION_STEPS = 50


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one array row per tree. The children of node n are 2n + 1 and 2n + 2.

    Attributes:
        features: Index of the split feature at each internal node.
        limits: Split threshold at each internal node. Greater values go to the right child.
        leaves: Contribution of each leaf to the log-odds.
        bias: Base log-odds, before any tree is added.
    """

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    bias: float = 0.0

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 40,
        depth: int = 5,
    ) -> BoostedTrees:
        """Minimize the logistic loss with a Newton step per tree (Friedman, Hastie and Tibshirani, 2000)."""
        quantiles = np.quantile(
            samples, np.linspace(0, 1, _SPLITS_PER_FEATURE), axis=0, method="lower"
        )
        splits = [
            (feature, threshold)
            for feature, thresholds in enumerate(quantiles.T)
            for threshold in np.unique(thresholds)
        ]
        features, thresholds = map(np.array, zip(*splits))
        above_threshold = (samples[:, features] > thresholds).astype(np.float32)

        margins, fitted_trees = np.zeros(len(labels)), []
        for _ in range(num_trees):
            predictions = _sigmoid(margins)
            split_indices, leaves, leaf_indices = _grow_tree(
                above_threshold,
                labels - predictions,
                predictions * (1 - predictions),
                depth,
            )
            margins += leaves[leaf_indices]
            fitted_trees.append(
                (features[split_indices], thresholds[split_indices], leaves)
            )
        return cls(*map(np.array, zip(*fitted_trees)))

    def calibrated(self, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy calibrated on held-out samples using Platt scaling (Platt, 1999)."""
        num_positives = labels.sum()
        num_negatives = len(labels) - labels.sum()
        targets = np.where(
            labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
        )
        design_matrix = np.column_stack([self._margins(samples), np.ones(len(labels))])
        weights = np.zeros(2)
        for _ in range(_CALIBRATION_STEPS):
            predictions = _sigmoid(design_matrix @ weights)
            hessian = design_matrix.T * (
                predictions * (1 - predictions)
            ) @ design_matrix + np.eye(2)
            weights += np.linalg.solve(
                hessian, design_matrix.T @ (targets - predictions)
            )
        scale, shift = weights.tolist()
        return replace(self, leaves=self.leaves * scale, bias=self.bias * scale + shift)

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of features."""
        return _sigmoid(self._margins(samples))

    def probability(self, sample: Column) -> Column:
        """Build an expression that predicts the positive-class probability from a feature array column."""
        fields = {
            "features": self.features,
            "limits": self.limits,
            "leaves": self.leaves,
        }
        trees = nested_literal(
            [
                {name: values[tree_index].tolist() for name, values in fields.items()}
                for tree_index in range(len(self.leaves))
            ],
            "array<struct<features: array<int>, limits: array<double>, leaves: array<double>>>",
        )

        def add_tree(margin: Column, tree: Column) -> Column:
            def select_child(node: Column, _level: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (sample[tree["features"][node]] > tree["limits"][node]).cast(
                        "int"
                    )
                )

            leaf = (
                F.aggregate(
                    F.array_repeat(F.lit(0), self._depth), F.lit(0), select_child
                )
                - self.features.shape[1]
            )
            return margin + tree["leaves"][leaf]

        return 1 / (1 + F.exp(-F.aggregate(trees, F.lit(self.bias), add_tree)))

    @property
    def _depth(self) -> int:
        return self.features.shape[1].bit_length()

    def _margins(self, samples: np.ndarray) -> np.ndarray:
        rows = np.arange(len(samples))
        margins = np.full(len(samples), self.bias)
        for features, thresholds, leaves in zip(
            self.features, self.limits, self.leaves
        ):
            nodes = np.zeros(len(samples), int)
            for _ in range(self._depth):
                nodes = (
                    2 * nodes + 1 + (samples[rows, features[nodes]] > thresholds[nodes])
                )
            margins += leaves[nodes - len(features)]
        return margins


def _grow_tree(
    above_threshold: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow one tree level by level. Return the split indices, the leaf values and each sample's leaf index."""
    rows = np.arange(len(above_threshold))
    nodes = np.zeros(len(above_threshold), int)
    split_indices = []
    derivatives = np.array([residuals, hessians], np.float32)
    for level in range(depth):
        best_splits = []
        for node in range(2**level):
            node_derivatives = derivatives[:, nodes == node]
            right_sums = node_derivatives @ above_threshold[nodes == node]
            left_sums = node_derivatives.sum(axis=1, keepdims=True) - right_sums
            best_splits.append(
                sum(
                    residual**2 / (hessian + _L2_REGULARIZATION)
                    for residual, hessian in (left_sums, right_sums)
                ).argmax()
            )
        nodes = 2 * nodes + above_threshold[rows, np.array(best_splits)[nodes]].astype(
            int
        )
        split_indices += best_splits
    newton_steps = np.bincount(nodes, residuals, 2**depth) / (
        np.bincount(nodes, hessians, 2**depth) + _L2_REGULARIZATION
    )
    return np.array(split_indices), _LEARNING_RATE * newton_steps, nodes


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
