"""Logistic regression on a bounded sample."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_CONVERGENCE_TOLERANCE = 1e-6


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit weights and intercept by Newton's method with L2 ``penalty``. Empty input gives zeros."""
    design = np.column_stack([features, np.ones(len(features))])

    def loss(weights: np.ndarray) -> float:
        margins = (2 * labels - 1) * (design @ weights)
        return np.logaddexp(0, -margins).sum() + penalty / 2 * weights @ weights

    weights = np.zeros(design.shape[1])
    while True:
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (probs - labels) + penalty * weights
        hessian = (design.T * (probs * (1 - probs))) @ design + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < _CONVERGENCE_TOLERANCE:
            return weights[:-1], float(weights[-1])
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def logit(probability: Column) -> Column:
    """Convert a probability strictly between 0 and 1 to log-odds."""
    return F.log(probability / (1 - probability))
