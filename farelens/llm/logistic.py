"""Sparse logistic regression on a bounded training sample, in NumPy on the driver."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Marks:
    """Yes/no features of ``rows`` examples: row and column numbers of those that hold, plus a few
    dense columns of numbers."""

    row: np.ndarray
    column: np.ndarray
    rows: int
    columns: int
    dense: np.ndarray

    def only(self, chosen: np.ndarray) -> Marks:
        """The examples marked in ``chosen``."""
        number, kept = np.cumsum(chosen) - 1, chosen[self.row]
        return Marks(number[self.row[kept]], self.column[kept], int(chosen.sum()), self.columns, self.dense[chosen])

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.rows) + self.dense @ weights[self.columns:]

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(self.column, errors[self.row], self.columns), errors @ self.dense])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(x: Marks, y: np.ndarray, penalty: float, steps: int = 120) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic model whose weights' absolute sum is penalised, so most
    of them are zero. Yes/no features are scaled by their frequency, so rare ones are learned as fast
    as common ones. Without examples of both kinds only the intercept is set."""
    share = np.clip(y.mean() if len(y) else 0, 1e-6, 1 - 1e-6)
    bias, weights = float(np.log(share / (1 - share))), np.zeros(x.columns + x.dense.shape[1])
    if not len(y) or y.min() == y.max():
        return weights, bias
    scale = np.ones(len(weights))
    scale[:x.columns] = np.sqrt(x.rows / np.maximum(np.bincount(x.column, minlength=x.columns), 1))
    probe = np.ones(len(weights))
    for _ in range(12):                                     # largest curvature, by power iteration
        probe = scale * x.back(x.scores(scale * probe))
        largest = np.linalg.norm(probe)
        probe /= max(largest, 1e-12)
    rate = 1 / (0.25 * largest / x.rows * 1.1 + 0.3)
    ahead, ahead_bias, momentum = weights, bias, 1.0
    for _ in range(steps):
        errors = sigmoid(x.scores(scale * ahead) + ahead_bias) - y
        moved = ahead - rate * scale * x.back(errors) / x.rows
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        new_bias = ahead_bias - rate * errors.mean()
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        push = (momentum - 1) / following
        ahead, ahead_bias = new + push * (new - weights), new_bias + push * (new_bias - bias)
        weights, bias, momentum = new, new_bias, following
    return scale * weights, float(bias)
