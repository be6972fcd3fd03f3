"""Small linear models over sparse binary features, trained on bounded samples."""

from __future__ import annotations

import numpy as np


def fit_hinge(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, cost: np.ndarray, epochs: int = 12) -> np.ndarray:
    """Linear hinge-loss weights by dual coordinate descent.

    ``rows`` holds (feature indices, values); ``labels`` are 1 or -1 and
    ``cost`` is the penalty of each row.  The last weight is the bias.
    """
    weights, duals = np.zeros(size + 1), np.zeros(len(rows))
    norms = np.array([values @ values + 1.0 for _, values in rows])
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            index, values = rows[i]
            slope = labels[i] * (weights[index] @ values + weights[size]) - 1.0
            dual = min(max(duals[i] - slope / norms[i], 0.0), cost[i])
            if dual != duals[i]:
                step = (dual - duals[i]) * labels[i]
                weights[index] += step * values
                weights[size] += step
                duals[i] = dual
    return weights


def decision(rows: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray) -> np.ndarray:
    return np.array([weights[index] @ values + weights[-1] for index, values in rows])


def balanced_cost(labels: np.ndarray, cost: float) -> np.ndarray:
    """Penalties that give both classes the same total."""
    positive = max(int((labels > 0).sum()), 1)
    negative = max(len(labels) - positive, 1)
    return np.where(labels > 0, len(labels) / (2 * positive), len(labels) / (2 * negative)) * cost


def fit_sigmoid(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities of label 1 (Platt scaling)."""
    positive, negative = (labels > 0).sum(), (labels <= 0).sum()
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    spread = scores.std() or 1.0
    x = np.stack([scores / spread, np.ones(len(scores))], 1)
    theta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * theta)
        theta = theta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(theta[0] / spread), float(theta[1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))
