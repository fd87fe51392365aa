"""Gradient-boosted trees over small whole-number features, in a form that tasks can evaluate."""

from dataclasses import dataclass

import numpy as np

from ledgerscope.llm.support.calibration import sigmoid


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node `i` has the children `2i + 1` and `2i + 2`."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        trees: int = 50,
        depth: int = 6,
        rate: float = 0.35,
    ) -> "BoostedTrees":
        """Newton boosting of the logistic loss, growing trees level by level from histograms."""
        inner = 2**depth - 1
        model = cls(
            *np.zeros((2, trees, inner), np.int64), np.zeros((trees, inner + 1))
        )
        levels = int(rows.max(initial=0)) + 1
        margins = np.zeros(len(rows))
        columns = np.ascontiguousarray(rows.T)
        for tree in range(trees):
            fitted = sigmoid(margins)
            pulls, weights = labels - fitted, fitted * (1 - fitted)
            node = np.zeros(len(rows), np.int64)
            for level in range(depth):
                feature, limit = _find_best_splits(
                    columns, node, 2**level, levels, pulls, weights
                )
                here = slice(2**level - 1, 2 ** (level + 1) - 1)
                model.features[tree, here], model.limits[tree, here] = feature, limit
                node = 2 * node + (
                    rows[np.arange(len(rows)), feature[node]] > limit[node]
                )
            pull, weight = (
                np.bincount(node, values, inner + 1) for values in (pulls, weights)
            )
            model.leaves[tree] = rate * pull / (weight + 1)
            margins += model.leaves[tree, node]
        return model

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of each row."""
        margins = np.zeros(len(rows))
        inner = self.features.shape[1]
        each = np.arange(len(rows))
        for features, limits, leaves in zip(
            self.features, self.limits, self.leaves, strict=True
        ):
            node = np.zeros(len(rows), np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (rows[each, features[node]] > limits[node])
            margins += leaves[node - inner]
        return margins


def _find_best_splits(
    columns: np.ndarray,
    node: np.ndarray,
    nodes: int,
    levels: int,
    pulls: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each node, the feature and the limit that lower the loss most."""
    sums = np.empty((2, nodes, len(columns), levels))
    for feature, column in enumerate(columns):
        cell = node * levels + column
        for side, values in enumerate((pulls, weights)):
            sums[side, :, feature] = np.bincount(cell, values, nodes * levels).reshape(
                nodes, levels
            )
    left = sums.cumsum(axis=-1)
    right = left[..., -1:] - left
    gains = left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1)
    return np.divmod(gains.reshape(nodes, -1).argmax(axis=1), levels)
