"""Cumulative-link (proportional odds) regression on a bounded, sparse design matrix.

`P(grade <= k) = sigmoid(thresholds[k] - weights . x)`: all thresholds share one weight vector.
See McCullagh, "Regression Models for Ordinal Data", 1980.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np

_MAX_STEP = 1.0
_RIDGE = 0.01
_TOLERANCE = 5e-3
_EPSILON = 1e-12
_EXTRAPOLATION_FACTORS = (0, 1, 3, 10, 30)
# (weights, thresholds, scores), where scores are the linear predictions under those weights.
_FitParams = Sequence[np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def grade_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of each grade, with one row per score."""
    return np.diff(sigmoid(thresholds - scores[:, None]), axis=1, prepend=0, append=1)


def _threshold_newton_step(
    cutpoints: np.ndarray,
    k: int,
    scores: np.ndarray,
    grades: np.ndarray,
    importance: np.ndarray,
) -> float:
    """Return the Newton step for the cutpoint below grade `k`, clipped to preserve their order."""
    rows = np.flatnonzero((grades == k - 1) | (grades == k))
    score, grade = scores[rows], grades[rows]
    likelihood = sigmoid(cutpoints[grade + 1] - score) - sigmoid(
        cutpoints[grade] - score
    )
    cdf = sigmoid(cutpoints[k] - score)
    gradient = np.where(grade < k, 1, -1) * cdf * (1 - cdf) / (likelihood + _EPSILON)
    curvature = importance[rows] @ (gradient**2 - gradient * (1 - 2 * cdf))
    step = np.clip(
        importance[rows] @ gradient / max(curvature, _EPSILON), -_MAX_STEP, _MAX_STEP
    )
    return np.clip(
        step,
        (cutpoints[k - 1] - cutpoints[k]) / 2,
        (cutpoints[k + 1] - cutpoints[k]) / 2,
    )


def _loss(
    fit: _FitParams, penalties: np.ndarray, grades: np.ndarray, importance: np.ndarray
) -> float:
    weights, thresholds, scores = fit
    if (np.diff(thresholds) <= 0).any():
        return np.inf
    likelihoods = grade_probabilities(scores, thresholds)[
        np.arange(len(grades)), grades
    ]
    penalty = penalties @ np.abs(weights) + _RIDGE * weights @ weights / 2
    return penalty - importance @ np.log(likelihoods + _EPSILON)


def fit_ordinal(
    features: Sequence[tuple[np.ndarray, np.ndarray]],
    penalties: np.ndarray,
    grades: np.ndarray,
    importance: np.ndarray,
    max_passes: int = 60,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and ordered thresholds by coordinate descent on the penalised likelihood.

    Each feature is a sparse column of (row indices, values), with its L1 penalty in `penalties`.
    `grades` must be consecutive integers from 0, and `importance` holds the sample weights.
    """
    cumulative_probs = (
        np.cumsum(np.bincount(grades, importance))[:-1] / importance.sum()
    )
    cutpoints = np.concatenate(
        ([-np.inf], np.log(cumulative_probs / (1 - cumulative_probs)), [np.inf])
    )
    weights = np.zeros(len(features))
    scores = np.zeros(len(grades))
    loss = partial(_loss, penalties=penalties, grades=grades, importance=importance)
    for pass_index in range(max_passes):
        previous = weights.copy(), cutpoints[1:-1].copy(), scores.copy()
        # Most weights stay zero, so only the active set is updated between full passes.
        is_full_pass = pass_index % 5 == 0
        for j in range(len(features)) if is_full_pass else np.flatnonzero(weights):
            rows, values = features[j]
            upper = sigmoid(cutpoints[grades[rows] + 1] - scores[rows])
            lower = sigmoid(cutpoints[grades[rows]] - scores[rows])
            weighted_values = importance[rows] * values
            gradient = weighted_values @ (1 - upper - lower) + _RIDGE * weights[j]
            curvature = (weighted_values * values) @ (
                upper - upper**2 + lower - lower**2
            ) + _RIDGE
            target = weights[j] - gradient / curvature
            target = np.sign(target) * max(abs(target) - penalties[j] / curvature, 0)
            step = min(max(target - weights[j], -_MAX_STEP), _MAX_STEP)
            weights[j] += step
            scores[rows] += step * values
        for k in range(1, len(cutpoints) - 1):
            cutpoints[k] += _threshold_newton_step(
                cutpoints, k, scores, grades, importance
            )

        # Weights and thresholds must grow together, so extrapolate along this pass's update.
        current = weights, cutpoints[1:-1], scores
        candidates = (
            [new + factor * (new - old) for old, new in zip(previous, current)]
            for factor in _EXTRAPOLATION_FACTORS
        )
        weights, cutpoints[1:-1], scores = min(candidates, key=loss)
        if (
            is_full_pass
            and loss(previous) - loss((weights, cutpoints[1:-1], scores)) < _TOLERANCE
        ):
            break
    return weights, cutpoints[1:-1]
