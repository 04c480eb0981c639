"""Logistic regression on binary features, trained with FTRL-Proximal.

Based on McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013). Each coordinate accumulates its
gradients and squared gradients. The squared gradients set a per-coordinate learning rate. The weight is computed in
closed form from both sums, and is exactly zero while the gradient sum's magnitude does not exceed the L1 penalty.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(n))``, where ``n`` is the sum of squared gradients.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.01
    epochs: int = 8

    def fit(
        self, examples: Sequence[np.ndarray], labels: np.ndarray, n_features: int
    ) -> np.ndarray:
        """Fit and return the weights. Examples are arrays of distinct 0-based feature indices; labels are 0 or 1."""
        grad_sums = np.zeros(n_features)
        sq_grad_sums = np.zeros(n_features)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                features = examples[index]
                grad_sum = grad_sums[features]
                sq_grad_sum = sq_grad_sums[features]
                grad_norm = np.sqrt(sq_grad_sum)
                weights = self._weights(grad_sum, grad_norm)
                error = sigmoid(weights.sum()) - labels[index]
                sq_grad_sum += error * error
                grad_sums[features] = (
                    grad_sum
                    + error
                    - (np.sqrt(sq_grad_sum) - grad_norm) / self.alpha * weights
                )
                sq_grad_sums[features] = sq_grad_sum
        return self._weights(grad_sums, np.sqrt(sq_grad_sums))

    def _weights(self, grad_sum: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = np.maximum(np.abs(grad_sum) - self.l1, 0)
        return np.copysign(soft_thresholded, -grad_sum) / (
            (self.beta + grad_norm) / self.alpha + self.l2
        )
