"""Logistic regression and score calibration on a bounded number of rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wickgrid.errors import NotConvergedError

_MAX_STEPS = 200
_CALIBRATION_RIDGE = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


@dataclass(frozen=True)
class QuadraticPenalty:
    """The quadratic loss ``w @ curvature @ w / 2 - pull @ w``, which can approximate the loss of rows not in memory."""

    curvature: np.ndarray
    pull: np.ndarray

    @staticmethod
    def ridge(n_features: int, strength: float) -> QuadraticPenalty:
        """Create an L2 penalty that shrinks all weights toward zero."""
        return QuadraticPenalty(strength * np.eye(n_features), np.zeros(n_features))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    penalty: QuadraticPenalty,
    initial_weights: np.ndarray | None = None,
) -> np.ndarray:
    """Return the weights that minimize log loss plus the penalty, using Newton's method with step halving."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.logaddexp(0, logits).sum() - targets @ logits
        return log_loss + weights @ (penalty.curvature @ weights / 2 - penalty.pull)

    weights = (
        np.zeros(features.shape[1]) if initial_weights is None else initial_weights
    )
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ weights)
        gradient = (
            features.T @ (probs - targets) + penalty.curvature @ weights - penalty.pull
        )
        scaled_features = features * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            scaled_features.T @ scaled_features + penalty.curvature, gradient
        )
        if gradient @ step < 1e-6:
            return weights
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    raise NotConvergedError(f"the logistic fit still moved after {_MAX_STEPS} steps")


def fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling to map held-out scores to log odds. Return one slope per score column, then the intercept.

    The targets are smoothed, so the fit stays finite when the classes are perfectly separable or one is missing.
    """
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    features = np.column_stack([scores, np.ones(len(labels))])
    return fit_logistic(
        features, targets, QuadraticPenalty.ridge(features.shape[1], _CALIBRATION_RIDGE)
    )
