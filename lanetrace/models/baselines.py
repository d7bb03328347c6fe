"""Pluggable baseline forecasters for model comparison. See ``Candidate`` for the interface."""

from __future__ import annotations

import math

import numpy as np

from lanetrace.models.linear import least_squares


class LastPositionBaseline:
    """Predicts the player's last observed position."""

    def statistics(self, histories: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return np.zeros(1)

    def solve(self, stats: np.ndarray) -> None:
        """Do nothing; this baseline has no parameters to fit."""

    def predict(self, histories: np.ndarray) -> np.ndarray:
        return histories[:, -1]


class ConstantVelocityBaseline:
    """Extrapolates the player's last displacement, scaled by a factor fitted by least squares."""

    repeats = 0.0

    def statistics(self, histories: np.ndarray, labels: np.ndarray) -> np.ndarray:
        velocities = self._last_steps(histories)
        return np.array(
            [np.sum(velocities * (labels - histories[:, -1])), np.sum(velocities**2)]
        )

    def solve(self, stats: np.ndarray) -> None:
        self.repeats = stats[0] / (stats[1] or 1)

    def predict(self, histories: np.ndarray) -> np.ndarray:
        return histories[:, -1] + self.repeats * self._last_steps(histories)

    @staticmethod
    def _last_steps(histories: np.ndarray) -> np.ndarray:
        return histories[:, -1].astype(np.float64) - histories[:, -2:][:, 0]


class LeastSquares:
    """Linear regression on flat feature vectors.

    A nonzero ``penalty`` gives ridge regression, adding ``penalty`` times the sum of squared
    weights to the sum of squared errors. The intercept is not regularised.
    """

    weights = bias = None

    def __init__(self, penalty: float = 0.0):
        self.penalty = penalty

    def statistics(self, inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return ``labels.size`` followed by the flattened Gram matrix of ``[1, inputs, labels]``."""
        augmented = np.column_stack([np.ones(len(inputs)), inputs, labels])
        return np.append(labels.size, augmented.T @ augmented)

    def solve(self, stats: np.ndarray) -> None:
        products = stats[1:].reshape(math.isqrt(len(stats)), -1)
        n_labels = round(stats[0] / products[0, 0])
        gram, cross_products = np.hsplit(products[:-n_labels], [-n_labels])
        penalty_matrix = np.diag([0, *[self.penalty] * (len(gram) - 1)])
        self.weights, self.bias = least_squares(gram + penalty_matrix, cross_products)

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights.T + self.bias
