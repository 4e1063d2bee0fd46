"""Logistic regression on a sparse sample of bounded size."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

MAX_ITERATIONS = 80
LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-5


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    l2_penalty: float,
    sample_weights: np.ndarray | int = 1,
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept to a sparse matrix in COO `(row, feature, value)` format, with 0/1 labels.

    The L2 penalty shrinks the weights towards their mean rather than zero, so a rarely observed feature behaves
    like the others. An empty pseudo-observation with label 0.5 keeps the intercept finite. Each row's loss is
    weighted by `sample_weights`.
    """

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        feature_weights = params[:-2]
        shared_weight = params[-2]
        intercept = params[-1]
        logits = intercept + np.bincount(
            row_indices,
            values * (feature_weights + shared_scale * shared_weight)[feature_indices],
            len(targets),
        )
        residuals = row_weights * (sigmoid(logits) - targets)
        feature_gradient = np.bincount(
            feature_indices, values * residuals[row_indices], num_features
        )
        loss = (
            np.sum(row_weights * (np.logaddexp(0, logits) - targets * logits))
            + l2_penalty / 2 * params[:-1] @ params[:-1]
        )
        return loss, np.append(
            np.append(feature_gradient, shared_scale * feature_gradient.sum())
            + l2_penalty * params[:-1],
            residuals.sum(),
        )

    targets = np.append(labels, 0.5)
    row_weights = np.append(np.broadcast_to(sample_weights, len(labels)), 1)
    # The shared weight applies to every feature in a row, so scale it to keep its step size comparable to the others.
    shared_scale = np.sqrt(len(targets) / (len(values) + len(targets)))
    solution = _minimize_lbfgs(loss_and_gradient, np.zeros(num_features + 2))
    return solution[:-2] + shared_scale * solution[-2], solution[-1]


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        if -gradient @ step <= TOLERANCE * loss:
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        vector = vector + step * (
            alphas.pop() - grad_diff @ vector / (step @ grad_diff)
        )
    return vector
