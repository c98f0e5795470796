"""Logistic regression on sparse binary features using FTRL-Proximal (McMahan et al., 2013)."""

from dataclasses import dataclass

import numpy as np

from rentlens.llm.arrays import Ragged, sigmoid


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser and its hyperparameters.

    The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``, so it
    stays high for rare features. A weight is exactly 0 until the magnitude of its accumulated
    gradient exceeds `l1`.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.01
    epochs: int = 10
    steps_per_epoch: int = 1000

    def fit(self, examples: Ragged, labels: np.ndarray, features: int) -> np.ndarray:
        """Fit and return one weight per feature; each example lists its distinct feature indices.

        Each epoch shuffles the examples and processes them in up to `steps_per_epoch` mini-batches.
        """
        z, grad_sq_sum = np.zeros((2, features))
        rng = np.random.default_rng(0)
        num_batches = max(1, min(len(examples), self.steps_per_epoch))
        for _ in range(self.epochs):
            for rows in np.array_split(rng.permutation(len(examples)), num_batches):
                batch = examples.take(rows)
                active, inverse = np.unique(batch.values, return_inverse=True)
                weights = self._weights(z[active], grad_sq_sum[active])
                row_ids = batch.owners
                errors = (
                    sigmoid(np.bincount(row_ids, weights[inverse], len(rows)))
                    - labels[rows]
                )
                gradient = np.bincount(inverse, errors[row_ids], len(active))
                prev_norm = np.sqrt(grad_sq_sum[active])
                grad_sq_sum[active] += gradient**2
                z[active] += (
                    gradient
                    - (np.sqrt(grad_sq_sum[active]) - prev_norm) / self.alpha * weights
                )
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )
