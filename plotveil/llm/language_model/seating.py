"""Blocked Gibbs sampling steps for a hierarchical Chinese restaurant process.

A *dish* is one word in one restaurant. Predictions depend on its seating only through its table
count, so a step resamples all its customers at once and keeps that count. Two kinds of auxiliary
variables make the dishes conditionally independent, so that they can be resampled in parallel:

- A restaurant's *pull* is a Gamma variable that decouples the table counts of its dishes.
- A word's *weight*, once normalized, is a sample of its probability in the parent restaurant
  (Pitman and Yor, "The two-parameter Poisson-Dirichlet distribution", 1997, proposition 21).
"""

import functools
import math
from dataclasses import dataclass

import numpy as np
from numpy.random import Generator

from plotveil.llm.arrays import changes, find_runs

MAX_TABULATED_CUSTOMERS = 256
_BISECTION_STEPS = 48


@dataclass(frozen=True)
class PitmanYorPrior:
    """Pitman-Yor hyperparameters.

    A customer joins a table with probability proportional to its size minus `discount`. A higher
    `strength` (concentration) favours new tables.
    """

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                f"a discount must lie between 0 and 1, a strength above 0: {self}"
            )

    def backoff(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the probability that the next customer opens a table, backing off to the parent."""
        return (self.strength + self.discount * tables) / (self.strength + customers)

    def draw_pull(self, tables: np.ndarray, rng: Generator) -> np.ndarray:
        """Sample each restaurant's auxiliary Gamma variable given its table count."""
        return rng.gamma(self.strength / self.discount + tables)


@functools.cache
def log_seatings(discount: float) -> np.ndarray:
    """Tabulate log generalised Stirling numbers: the weight of seating n customers at t tables."""
    log_stirling = np.full((MAX_TABULATED_CUSTOMERS + 1,) * 2, -np.inf)
    log_stirling[1, 1] = 0
    for n in range(1, MAX_TABULATED_CUSTOMERS):
        join_existing = log_stirling[n, 1 : n + 1] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        log_stirling[n + 1, 1 : n + 2] = np.logaddexp(
            log_stirling[n, : n + 1], np.append(join_existing, -np.inf)
        )
    return log_stirling


def _approximate_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: Generator
) -> np.ndarray:
    """Approximate `sample_table_counts` beyond the lookup table, in constant time per dish.

    The number of tables after the first is drawn from a binomial with matching mean and variance.
    These moments come from a second-order expansion of the Stirling numbers' generating function
    about its saddle point, where the expected number of customers at the first and later tables
    equals the observed number.
    """
    n_others = customers - 1
    low = np.full(len(n_others), -50.0)
    high = np.log(n_others / (1 - discount))
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        odds = np.exp(middle)
        mean_first = (1 - discount) * odds
        mean_later = discount * rates * odds / (1 + odds) ** discount
        too_many = mean_first + mean_later > n_others
        low = np.where(too_many, low, middle)
        high = np.where(too_many, middle, high)
    variance = mean_first * (1 + odds) + mean_later * (1 + mean_first)
    skew = (
        mean_first * (1 + odds) * (1 + 2 * odds + mean_later)
        + mean_later * (1 + mean_first) ** 2
    )
    mean = -rates * np.expm1(-discount * np.log1p(odds))
    mean = np.minimum(
        mean + mean_later * (skew / variance - 1 - mean_first) / (2 * variance),
        n_others,
    )
    trials = np.clip(np.rint(variance * (mean / mean_later) ** 2), np.ceil(mean), 2**53)
    return 1 + np.minimum(
        rng.binomial(trials.astype(np.int64), mean / trials), n_others
    )


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray | float, discount: float, rng: Generator
) -> np.ndarray:
    """Sample a new table count for each dish.

    A dish's rate is its restaurant's auxiliary variable times its word's probability in the parent.
    """
    rates = np.broadcast_to(np.maximum(rates, 1e-100), customers.shape)
    tables = np.ones(len(customers), np.int64)
    is_large = customers > MAX_TABULATED_CUSTOMERS
    if is_large.any():
        tables[is_large] = _approximate_table_counts(
            customers[is_large], rates[is_large], discount, rng
        )

    order = np.flatnonzero((customers > 1) & ~is_large)
    order = order[np.argsort(customers[order], kind="stable")]
    for start, size in zip(*find_runs(changes(customers[order])), strict=True):
        dish_indices = order[start : start + size]
        n = customers[order[start]]
        log_weights = np.outer(np.arange(n), np.log(discount * rates[dish_indices]))
        log_weights += log_seatings(discount)[n, 1 : n + 1, None]
        cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        tables[dish_indices] += (cum_weights < rng.random(size) * cum_weights[-1]).sum(
            axis=0
        )
    return tables


def sample_unseated_weights(
    n: int, rate: float, discount: float, rng: Generator
) -> np.ndarray:
    """Sample the weights that `n` words receive from the parent's unoccupied tables.

    These are exponentially tilted stable variables, drawn by Kanter's formula and rejection
    sampling. Each is a sum of terms small enough to be accepted at least a third of the time.
    """
    n_terms = math.ceil(rate)
    terms = np.empty(n * n_terms)
    pending = np.arange(n * n_terms)
    while len(pending):
        angle = np.pi * (1 - rng.random(len(pending)))
        tail = np.sin((1 - discount) * angle) / rng.exponential(size=len(pending))
        power = (
            np.sin(discount * angle) ** discount
            * tail ** (1 - discount)
            / np.sin(angle)
        )
        terms[pending] = (rate / n_terms * power) ** (1 / discount)
        pending = pending[terms[pending] > rng.exponential(size=len(pending))]
    return terms.reshape(n, n_terms).sum(axis=1)


def resample_parent(
    customers: np.ndarray, rate: float, discount: float, rng: Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample table counts and weights for words in the parent, where all share the same rate."""
    tables = sample_table_counts(customers, rate, discount, rng)
    seated_weights = rng.gamma(customers - discount * tables)
    return tables, seated_weights + sample_unseated_weights(
        len(customers), rate, discount, rng
    )
