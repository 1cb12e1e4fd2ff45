"""The logistic function and its inverse, for models fitted in NumPy."""

import numpy as np


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def logit(probability: np.ndarray | float) -> np.ndarray:
    """Convert probabilities to log odds."""
    return np.log(probability) - np.log1p(-probability)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with add-one smoothing to keep them finite. Empty input returns 0."""
    return float(logit((labels.sum() + 1) / (len(labels) + 2)))
