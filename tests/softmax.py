"""Reference multinomial logistic regression (Newton's method) for validating fitted models.

The coefficient matrix has one row per class: the intercept followed by the weights.
"""

import numpy as np

NUM_CLASSES = 3


def log_probabilities(coefficients: np.ndarray, features: np.ndarray) -> np.ndarray:
    logits = coefficients[:, 0] + features @ coefficients[:, 1:].T
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def log_losses(
    coefficients: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    return -log_probabilities(coefficients, features)[np.arange(len(labels)), labels]


def objective(
    coefficients: np.ndarray, features: np.ndarray, labels: np.ndarray, c: float
):
    return log_losses(coefficients, features, labels).sum() + np.sum(
        coefficients[:, 1:] ** 2
    ) / (2 * c)


def fit_coefficients(features: np.ndarray, labels: np.ndarray, c: float) -> np.ndarray:
    design = np.column_stack([np.ones(len(features)), features])
    coefficients = np.zeros((NUM_CLASSES, design.shape[1]))
    l2_penalty = np.tile(np.arange(design.shape[1]) > 0, NUM_CLASSES) / c
    for _ in range(50):
        probs = np.exp(log_probabilities(coefficients, features))
        residuals = probs - np.eye(NUM_CLASSES)[labels]
        gradient = (residuals.T @ design).ravel() + l2_penalty * coefficients.ravel()
        if np.abs(gradient).max() < 1e-6:
            return coefficients
        hessian_blocks = [
            [
                design.T * probs[:, j] * ((j == k) - probs[:, k]) @ design
                for k in range(NUM_CLASSES)
            ]
            for j in range(NUM_CLASSES)
        ]
        step = np.linalg.lstsq(
            np.block(hessian_blocks) + np.diag(l2_penalty), gradient, rcond=1e-12
        )[0]
        coefficients -= step.reshape(coefficients.shape)
    raise AssertionError("Newton's method did not converge")
