"""Estimates the discount and strength shared by the context restaurants from their seating.

The likelihood of a seating's table counts factorises over restaurants and dishes. Each shard can
therefore report its partial log-likelihood, or *evidence*, for every prior on a fixed grid.
Evidence arrays are indexed by discount and strength.
"""

import numpy as np

from plotveil.llm.language_model.seating import (
    MAX_TABULATED_CUSTOMERS,
    PitmanYorPrior,
    log_seatings,
)

DISCOUNTS = np.arange(1, 40) / 40
STRENGTHS = 2.0 ** np.arange(-2, 15)
_BISECTION_STEPS = 32
_GAMMA_SHIFT = 4


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute log-gamma by Stirling's series, shifting `x` to keep the error below 1e-8."""
    y = x + _GAMMA_SHIFT
    series = (1 / 12 - (1 / 360 - 1 / (1260 * y**2)) / y**2) / y
    shift_product = np.prod([x + offset for offset in range(_GAMMA_SHIFT)], axis=0)
    return (
        (y - 0.5) * np.log(y)
        - y
        + np.log(2 * np.pi) / 2
        + series
        - np.log(shift_product)
    )


def _sum_log_rising_factorials(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each start s, sum log((s + 1) (s + 2) ... (s + n - 1)) over all lengths n."""
    lengths, counts = np.unique(lengths, return_counts=True)
    terms = _log_gamma(starts[..., None] + lengths) - _log_gamma(starts[..., None] + 1)
    return (terms * counts).sum(axis=-1)


def _approximate_log_seatings(customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Approximate `log_seatings` beyond its lookup table, indexed by discount and dish.

    Evaluates the generating function at its saddle point, where the expected number of other
    customers at the first customer's table and the later tables equals the observed number.
    """
    discount = DISCOUNTS[:, None]
    n_others = customers - 1.0
    n_later = tables - 1.0
    low = -30.0
    high = np.log(n_others / (1 - discount))
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        odds = np.exp(middle)
        growth = np.expm1(discount * np.log1p(odds))
        mean_first = (1 - discount) * odds
        mean_later = discount * odds / growth
        too_many = mean_first + n_later * mean_later > n_others
        low = np.where(too_many, low, middle)
        high = np.where(too_many, middle, high)
    variance = mean_first * (1 + odds) + n_later * mean_later * (
        1 + odds - mean_later * (1 + growth)
    )
    log_peak = (1 - discount) * np.log1p(odds) + n_later * np.log(
        growth / (1 + growth) / discount
    )
    log_normalizer = np.log1p(2 * np.pi * np.maximum(variance, 0)) / 2
    log_permutations = _log_gamma(n_others + 1) - _log_gamma(n_later + 1)
    return log_permutations + log_peak + n_others * np.log1p(1 / odds) - log_normalizer


def restaurant_log_evidence(customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Return the log evidence from restaurant sizes. Each must have at least one customer."""
    discount = DISCOUNTS[:, None]
    log_numerator = (tables - 1).sum() * np.log(discount) + _sum_log_rising_factorials(
        STRENGTHS / discount, tables
    )
    return log_numerator - _sum_log_rising_factorials(STRENGTHS, customers)


def dish_log_evidence(customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Return the log evidence from dishes. It is independent of strength, and 0 for singletons."""
    is_large = customers > MAX_TABULATED_CUSTOMERS
    stride = MAX_TABULATED_CUSTOMERS + 1
    flat_indices, counts = np.unique(
        customers[~is_large] * stride + tables[~is_large], return_counts=True
    )
    log_evidence = np.array(
        [
            (log_seatings(discount).take(flat_indices) * counts).sum()
            for discount in DISCOUNTS
        ]
    )
    log_evidence += _approximate_log_seatings(
        customers[is_large], tables[is_large]
    ).sum(axis=1)
    return np.repeat(log_evidence[:, None], len(STRENGTHS), axis=1)


def select_best_prior(evidence: np.ndarray | list[float]) -> PitmanYorPrior:
    """Return the prior with the highest evidence. Ties go to the lower discount, then strength."""
    row, column = divmod(np.argmax(evidence), len(STRENGTHS))
    return PitmanYorPrior(float(DISCOUNTS[row]), float(STRENGTHS[column]))
