"""Probability calibration for classifier margins."""

from dataclasses import dataclass

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic mapping from margins to probabilities (Platt, 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit to held-out margins using damped Newton steps. The slope is 0 if a class is missing.

        Targets are smoothed away from 0 and 1 to keep the slope finite on separable data.
        """
        positives = labels.sum()
        negatives = len(labels) - labels.sum()
        weights = np.array([0.0, np.log((positives + 1) / (negatives + 1))])
        if not (positives and negatives):
            return cls(*weights)
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        features = np.column_stack([margins, np.ones(len(margins))])

        def loss(candidate: np.ndarray) -> float:
            logits = features @ candidate
            return (np.logaddexp(0, logits) - targets * logits).sum()

        while True:
            probs = sigmoid(features @ weights)
            hessian = (features.T * (probs * (1 - probs))) @ features + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, features.T @ (targets - probs))
            best_weights = min(
                (weights + step / 4**exponent for exponent in range(8)), key=loss
            )
            if loss(best_weights) > loss(weights) - 1e-6:
                return cls(*weights)
            weights = best_weights

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)
