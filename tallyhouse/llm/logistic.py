"""Logistic regression on a few features, for training data that Spark has already reduced to a bounded size."""

import numpy as np

NEWTON_STEPS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    pos_counts: np.ndarray,
    neg_counts: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Return the weights that minimise L2-regularised log loss, given positive and negative counts per row.

    The first feature must be the constant 1. Its weight, the intercept, is only weakly regularised.
    """
    penalties = np.append(1e-3 * l2_penalty, np.full(features.shape[1] - 1, l2_penalty))

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            pos_counts @ np.logaddexp(0, -logits)
            + neg_counts @ np.logaddexp(0, logits)
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = (
            features.T @ ((pos_counts + neg_counts) * probs - pos_counts)
            + penalties * weights
        )
        hessian = (
            features.T * ((pos_counts + neg_counts) * probs * (1 - probs))
        ) @ features + np.diag(penalties)
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights
