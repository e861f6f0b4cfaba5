"""L2-regularized logistic regression with sparse features and soft labels."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_NEWTON_STEPS, _CONJUGATE_STEPS = 10, 12


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    num_features: int,
    penalty: float,
) -> np.ndarray:
    """Fit a model to a sparse COO matrix using truncated Newton. Return the weights with the intercept last."""

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * weights[columns], len(targets)) + weights[-1]

    def mean_gradient(logit_grads: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(columns, values * logit_grads[rows], num_features),
            logit_grads.sum(),
        ) / len(targets)

    weights = np.zeros(num_features + 1)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(compute_logits(weights))
        gradient, curvature = mean_gradient(
            predicted - targets
        ) + penalty * weights, predicted * (1 - predicted)
        weights -= _solve_conjugate_gradient(
            lambda v: mean_gradient(curvature * compute_logits(v)) + penalty * v,
            gradient,
        )
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` using the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_CONJUGATE_STEPS):
        if (residual_norm_sq := residual @ residual) <= 1e-4 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
