"""Logistic regression on a sparse sample that fits in memory."""

from collections import deque
from typing import NamedTuple

import numpy as np


class SparseMatrix(NamedTuple):
    """A sparse matrix in COO format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def in_columns(self, column_mask: np.ndarray) -> "SparseMatrix":
        """Return only the entries in columns where ``column_mask`` is true."""
        indices = np.flatnonzero(column_mask[self.columns])
        return SparseMatrix(*(array[indices] for array in self[:3]), self.height)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    sparse: SparseMatrix,
    dense: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    penalties: np.ndarray,
    max_steps: int = 100,
) -> np.ndarray:
    """Fit the ``train_mask`` rows with L-BFGS and return the weights, sparse columns first.

    ``penalties`` is the L2 regularization strength for each weight.
    """
    n_sparse = len(penalties) - dense.shape[1]

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = sparse.times(weights) + dense @ weights[n_sparse:]
        errors = (sigmoid(logits) - labels) * train_mask
        sparse_grad = np.bincount(
            sparse.columns, sparse.values * errors[sparse.rows], n_sparse
        )
        loss = (
            np.logaddexp(0, logits) - labels * logits
        ) @ train_mask + penalties @ weights**2 / 2
        return loss, np.append(sparse_grad, errors @ dense) + penalties * weights

    weights, history = np.zeros(len(penalties)), deque(maxlen=10)
    loss, gradient = loss_and_gradient(weights)
    for _ in range(max_steps):
        step = -_newton_direction(gradient, history)
        while (trial := loss_and_gradient(weights + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        if loss - trial[0] <= 1e-6 * loss:
            break
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
