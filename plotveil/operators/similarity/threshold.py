"""Size and overlap bounds derived from a Jaccard distance threshold."""

import math
from fractions import Fraction

import numpy as np


class JaccardThreshold:
    """Defines two sets as similar if their Jaccard distance is strictly below `max_distance`.

    Most methods take and return SQL expressions. The bounds use integer arithmetic, because
    floating-point rounding can put a pair that is exactly at the threshold on either side of it.
    """

    def __init__(self, max_distance: float | Fraction):
        similarity = 1 - Fraction(max_distance).limit_denominator(1_000_000)
        if not 0 < similarity < 1:
            raise ValueError(
                f"a distance limit must lie between 0 and 1, not {max_distance}"
            )
        self.max_distance = float(max_distance)
        self._over = similarity.numerator
        self._under = similarity.denominator

    def admits(self, intersection_size: str, union_size: str) -> str:
        """Return a predicate for whether sets with these intersection and union sizes are similar."""
        return (
            f"({intersection_size}) * {self._under}L > ({union_size}) * {self._over}L"
        )

    def are_near(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Evaluate the `admits` predicate on NumPy arrays of 64-bit counts."""
        return intersection_size * self._under > union_size * self._over

    def min_overlap(self, size_a: str, size_b: str) -> str:
        """Return the minimum number of tokens shared by two similar sets of these sizes."""
        return f"(({size_a} + {size_b}) * {self._over}L DIV {self._over + self._under} + 1)"

    def min_partner_size(self, size: str) -> str:
        """Return the minimum size of a similar set, which is also the minimum overlap with one."""
        return f"({size} * {self._over}L DIV {self._under} + 1)"

    def parts_needed(self, size: str) -> str:
        """Return one more than the maximum symmetric difference with a larger similar set."""
        return f"(({size} * {self._under - self._over}L - 1) DIV {self._over} + 1)"

    def size_band(self, size: str) -> str:
        """Bin sizes so that similar sets fall in the same band or in adjacent bands."""
        return f"floor(ln({size}) / {2 * math.log(self._under / self._over)}D)"
