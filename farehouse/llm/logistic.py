"""Logistic regression on a small table of weighted samples."""

import numpy as np

_MAX_ITERATIONS = 2000


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


def logit(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to log-odds."""
    return np.log(probabilities) - np.log1p(-probabilities)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit weights to soft ``targets`` with L2 regularisation towards ``prior``.

    With no samples, the weights equal ``prior``. Updates use Böhning's fixed bound on the Hessian,
    so every step decreases the loss.
    """
    hessian_bound = features.T @ (features * counts[:, None]) / 4 + penalty * np.eye(
        len(prior)
    )
    inverse_bound = np.linalg.inv(hessian_bound)
    weights = prior.astype(float)
    for _ in range(_MAX_ITERATIONS):
        residuals = counts * (sigmoid(features @ weights) - targets)
        step = inverse_bound @ (features.T @ residuals + penalty * (weights - prior))
        weights = weights - step
        if np.abs(step).max() < 1e-7:
            break
    return weights
