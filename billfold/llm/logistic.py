"""Logistic regression on a few features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

STEPS = 50
RIDGE = 1e-3


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Bias and weights by Newton's method, with a small ridge so that separable classes converge."""
    x = np.column_stack([np.ones(len(features)), features])
    y = labels.astype(float)
    share = (y.sum() + 0.5) / (len(y) + 1)
    weights = np.zeros(x.shape[1])
    weights[0] = np.log(share / (1 - share))
    if len(np.unique(y)) < 2:
        return weights
    for _ in range(STEPS):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) / len(y) + RIDGE * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(y) + RIDGE * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))
