"""Weak supervision models fitted to vote pattern counts, without ground-truth labels."""

import numpy as np

# Prior on labeler accuracy, as pseudo-counts: 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20

# Labelers are assumed to beat chance. The lower bound rules out the label-flipped solution.
_ACCURACY_RANGE = (0.55, 0.99)

_EM_STEPS = 200
_NEWTON_STEPS = 30
_RIDGE_PENALTY = 0.01


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each vote pattern's probability of being positive.

    ``votes`` has a row per pattern and a column per labeler: 1 positive, -1 negative, 0 abstain.
    Uses expectation-maximisation on the Dawid and Skene (1979) model with one accuracy per
    labeler. The class prior is fixed at 0.5, so an example with no votes stays undecided.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_EM_STEPS):
        posteriors = _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
        n_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        n_votes = counts @ (votes != 0)
        accuracies = np.clip(
            (n_correct + _PRIOR_RIGHT) / (n_votes + _PRIOR_VOTES), *_ACCURACY_RANGE
        )
    return accuracies, posteriors


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression to soft ``targets`` by Newton's method; return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (predicted - targets)) + _RIDGE_PENALTY * weights
        )
        hessian = features.T * (counts * predicted * (1 - predicted)) @ features
        weights -= np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
    return weights
