"""Ridge logistic regression on in-memory rows plus sufficient statistics for any number of additional rows.

The last element of ``weights`` is the intercept. *Sufficient statistics* are stored as a matrix A with a vector b
appended as the last row, and represent the quadratic loss w'Aw / 2 - b'w. They are additive across sets of rows.
"""

import numpy as np

_CONVERGENCE_TOLERANCE = 1e-6
_ROWS_PER_BATCH = 2048
# Just enough regularization to keep the intercept finite when there are fewer than two classes.
_INTERCEPT_RIDGE = 0.01


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def log_odds(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the log-odds of label 1 for each row of ``features``."""
    return np.einsum("ij,j->i", features, weights[:-1]) + weights[-1]


def log_loss(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """Return the negative log-likelihood of ``labels``."""
    return np.logaddexp(0, (1 - 2 * labels) * log_odds(features, weights)).sum()


def compute_sufficient_stats(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute sufficient statistics for the Jaakkola-Jordan upper bound on the loss of these rows.

    The bound is tight at ``weights``, so lowering it also lowers the loss and fitting to it cannot overshoot.
    """
    margins = np.maximum(np.abs(log_odds(features, weights)), _CONVERGENCE_TOLERANCE)
    return _compute_moments(
        features, np.tanh(margins / 2) / (2 * margins), labels - 0.5
    )


def build_prior_stats(weights: np.ndarray, strength: float) -> np.ndarray:
    """Build sufficient statistics for a Gaussian prior centred on ``weights``."""
    return strength * np.vstack([np.eye(len(weights)), weights])


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    ridge: float,
    stats: np.ndarray | None = None,
) -> np.ndarray:
    """Fit weights to the rows and ``stats`` jointly using Newton's method. Return zeros if given neither."""
    weights = np.zeros(features.shape[1] + 1)
    curvature, linear_term = np.diag(
        [ridge] * features.shape[1] + [_INTERCEPT_RIDGE]
    ), np.zeros_like(weights)
    if stats is not None:
        curvature, linear_term = curvature + stats[:-1], stats[-1]

    def objective(candidate: np.ndarray) -> float:
        return (
            log_loss(features, labels, candidate)
            + candidate @ curvature @ candidate / 2
            - linear_term @ candidate
        )

    improvement, loss = np.inf, objective(weights)
    while improvement > _CONVERGENCE_TOLERANCE:
        predicted = sigmoid(log_odds(features, weights))
        moments = _compute_moments(
            features, predicted * (1 - predicted), predicted - labels
        )
        step = np.linalg.solve(
            moments[:-1] + curvature, moments[-1] + curvature @ weights - linear_term
        )
        while (
            improvement := loss - objective(weights - step)
        ) < -_CONVERGENCE_TOLERANCE:
            step /= 2
        weights, loss = weights - step, loss - improvement
    return weights


def _compute_moments(
    features: np.ndarray, outer_weights: np.ndarray, sum_weights: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of xx' stacked above the weighted sum of x, where x is a row with a 1 appended."""
    moments = np.zeros((features.shape[1] + 2, features.shape[1] + 1))
    for start in range(0, len(features), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        rows = np.column_stack([features[batch], np.ones_like(sum_weights[batch])])
        scaled = rows * np.sqrt(outer_weights[batch])[:, None]
        moments += np.vstack([scaled.T @ scaled, sum_weights[batch] @ rows])
    return moments
