"""Logistic regression on a bounded sample, for small classifiers and for calibrating scores."""

from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class LogisticModel:
    """Binary classifier whose log odds are a linear function of the features."""

    weights: np.ndarray
    bias: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row of features."""
        return features @ self.weights + self.bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        return sigmoid(self.logits(features))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    weights: np.ndarray | None = None,
    prior: LogisticModel | None = None,
) -> LogisticModel:
    """Fit by Newton's method with an L2 penalty toward ``prior`` (default zero). With no examples, return the prior."""
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.ones(len(labels)) if weights is None else weights
    prior_coef = (
        np.zeros(design.shape[1])
        if prior is None
        else np.append(prior.weights, prior.bias)
    )

    def loss(beta: np.ndarray) -> float:
        logits = design @ beta
        return weights @ (
            np.logaddexp(0, logits) - labels * logits
        ) + penalty / 2 * np.sum((beta - prior_coef) ** 2)

    coef = prior_coef
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(design @ coef)
        current_loss = loss(coef)
        gradient = design.T @ (weights * (predicted - labels)) + penalty * (
            coef - prior_coef
        )
        scaled = design * np.sqrt(weights * predicted * (1 - predicted))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + penalty * np.eye(len(coef)), gradient
        )
        if gradient @ step < 1e-4:
            break
        while loss(coef - step) > current_loss:
            step /= 2
        coef = coef - step
    return LogisticModel(coef[:-1], float(coef[-1]))
