"""Small numerical routines for problems whose size doesn't grow with the corpus."""

from __future__ import annotations

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_platt_scaling(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the coefficients and intercept that map ``features`` to the log-odds of ``labels``.

    Targets are smoothed as in Platt (1999), so coefficients stay finite for separable classes.
    """
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([features, np.ones(len(features))])

    def loss(weights: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, design @ weights) - targets * (design @ weights))

    weights = np.append(
        np.zeros(features.shape[1]), np.log((n_positive + 1) / (n_negative + 1))
    )
    for _ in range(100):
        probs = sigmoid(design @ weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + 1e-9 * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design.T @ (probs - targets))
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


def non_negative_least_squares(
    row_indices: np.ndarray,
    values: np.ndarray,
    target: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise ``|A x - target|`` subject to ``x >= 0`` with the Lawson-Hanson active set method.

    ``A`` is wide and sparse: column ``j`` holds ``values[k, j]`` at ``row_indices[k, j]``, with
    duplicate entries summed. At most ``len(target)`` entries of the solution are positive, so
    rounding it adds little error. Iteration stops when no component of the negative gradient
    exceeds ``tolerance``.
    """
    active = np.zeros(0, np.intp)
    weights = np.zeros(0)
    columns = np.zeros((0, len(target)))
    gram = np.zeros((0, 0))
    for _ in range(10 * len(target)):
        neg_gradient = ((target - weights @ columns)[row_indices] * values).sum(axis=0)
        best_index = neg_gradient.argmax()
        if neg_gradient[best_index] <= tolerance:
            break
        column = np.bincount(
            row_indices[:, best_index], values[:, best_index], len(target)
        )
        dot_products = columns @ column
        gram = np.block(
            [[gram, dot_products[:, None]], [dot_products, column @ column]]
        )
        columns = np.vstack([columns, column])
        active = np.append(active, best_index)
        weights = np.append(weights, 0.0)
        while (unconstrained := np.linalg.solve(gram, columns @ target)).min() < 0:
            # Step towards the unconstrained solution until a weight hits zero, and drop its column.
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = weights[infeasible] / (
                weights[infeasible] - unconstrained[infeasible]
            )
            weights += step_sizes.min() * (unconstrained - weights)
            keep_mask = np.arange(len(active)) != infeasible[step_sizes.argmin()]
            active = active[keep_mask]
            weights = weights[keep_mask]
            columns = columns[keep_mask]
            gram = gram[keep_mask][:, keep_mask]
        weights = unconstrained
    solution = np.zeros(row_indices.shape[1])
    solution[active] = weights
    return solution
