"""Logistic regression on sparse counts and a few dense columns, for samples that fit in memory."""

from collections import deque
from typing import NamedTuple

import numpy as np


class Features(NamedTuple):
    """Feature matrix of ``width`` sparse columns in COO format ``(rows, columns, values)``, followed by ``dense`` columns."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int
    dense: np.ndarray

    def with_column(self, values: np.ndarray) -> "Features":
        return self._replace(dense=np.column_stack([self.dense, values]))

    def only(self, column_mask: np.ndarray) -> "Features":
        """Drop the sparse columns where ``column_mask`` is false and reindex the rest."""
        entry_mask = column_mask[self.columns]
        new_indices = np.cumsum(column_mask) - 1
        return Features(
            self.rows[entry_mask],
            new_indices[self.columns[entry_mask]],
            self.values[entry_mask],
            int(column_mask.sum()),
            self.dense,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        sparse_product = np.bincount(
            self.rows, self.values * weights[self.columns], len(self.dense)
        )
        return sparse_product + self.dense @ weights[self.width :]

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        sparse_product = np.bincount(
            self.columns, self.values * residuals[self.rows], self.width
        )
        return np.concatenate([sparse_product, residuals @ self.dense])


def predict_probabilities(features: Features, weights: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -features.times(weights)))


def fit_logistic(
    features: Features, labels: np.ndarray, used: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights that minimize L2-regularized log loss on the ``used`` rows, running L-BFGS to convergence."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features.times(weights)
        softplus = np.logaddexp(0, margins)
        loss = used @ (softplus - labels * margins) + penalty / 2 * weights @ weights
        return (
            loss,
            features.transposed_times(used * (np.exp(margins - softplus) - labels))
            + penalty * weights,
        )

    weights = np.zeros(features.width + features.dense.shape[1])
    (loss, gradient), history = objective(weights), deque(maxlen=10)
    while np.abs(gradient).max() >= 1e-3:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(weights + step))[
            0
        ] > loss + 1e-4 * gradient @ step and np.abs(step).max() > 1e-12:
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        improvement, weights, (loss, gradient) = loss - trial[0], weights + step, trial
        if improvement < 1e-5 * loss:
            break
    return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
