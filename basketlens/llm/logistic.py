"""Small logistic models that are fitted on the driver from a bounded sample."""

from __future__ import annotations

import numpy as np


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_sparse(
    rows: list[list[int]],
    labels: np.ndarray,
    n_features: int,
    ridge: float = 0.1,
    swaps: list[tuple[tuple[int, ...], tuple[int, ...], int]] = (),
    swap_penalty: float = 0.0,
    steps: int = 400,
) -> tuple[np.ndarray, float]:
    """Weights and intercept for rows that list the features they have.

    Minimises the log loss, plus ``ridge / 2`` times the squared weights, plus
    ``swap_penalty / 2`` times ``n * (sum(w[lost]) - sum(w[gained]))^2`` for each
    ``(lost, gained, n)`` in ``swaps``: the squared change of score when ``n`` rows lose
    some features and gain others.
    """
    flat = np.fromiter((i for row in rows for i in row), np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    changed = np.fromiter((i for lost, gained, _ in swaps for i in lost + gained), np.int64)
    sign = np.fromiter((s for lost, gained, _ in swaps for s in (1.0,) * len(lost) + (-1.0,) * len(gained)), float)
    sizes = np.array([len(lost) + len(gained) for lost, gained, _ in swaps], np.int64)
    swap = np.repeat(np.arange(len(swaps)), sizes)
    cost = swap_penalty * np.array([n for _, _, n in swaps], float)
    counts = np.bincount(flat, minlength=n_features).astype(float)
    weights, bias, speed = np.zeros(n_features), 0.0, np.zeros(n_features)
    pull = np.bincount(changed, (cost * sizes)[swap], n_features)
    # Step sizes follow the curvature of each weight; features that occur together share it.
    together = max(1.0, float(np.mean([len(row) for row in rows])) if rows else 1.0)
    scale = 1 / (ridge + pull + counts / 4 * together)
    for _ in range(steps):
        ahead = weights + 0.9 * speed
        error = sigmoid(np.bincount(owner, ahead[flat], len(rows)) + bias) - labels
        slope = np.bincount(flat, error[owner], n_features) + ridge * ahead
        change = cost * np.bincount(swap, sign * ahead[changed], len(swaps))
        slope += np.bincount(changed, sign * change[swap], n_features)
        speed = 0.9 * speed - scale * slope
        weights = weights + speed
        bias -= 4 * error.mean()
    return weights, float(bias)


def fit_line(values: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept that turn one value into the probability of label 1 (Newton steps)."""
    x = np.c_[values, np.ones(len(values))]
    found = np.zeros(2)
    for _ in range(steps):
        p = sigmoid(x @ found)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        found = found + np.linalg.solve(curve, x.T @ (labels - p) - 1e-3 * found)
    return float(found[0]), float(found[1])
