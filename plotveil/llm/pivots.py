"""Exact nearest-neighbour search, pruned using distances to a few fixed pivots (LAESA).

By the triangle inequality, the distance between a point and an entry is at least the difference of
their distances to any pivot. Entries are evaluated in order of that lower bound, until it exceeds
the best distance so far. See Micó, Oncina and Vidal, "A new version of the nearest-neighbour
approximating and eliminating search algorithm", 1994.

Pivot distances are rounded down to integers, which loosens a bound by at most one and keeps it
valid. The search is vectorized with NumPy, so each step processes a whole batch of points.
"""

from typing import NamedTuple

import numpy as np

from plotveil.llm.lloyd import smallest_int_dtype, squared_distances

_POINTS_PER_BATCH = 512
_MAX_ENTRIES_PER_STEP = 16


class NearestResult(NamedTuple):
    """Each point's nearest `entry`, its squared `distance`, and the number of entries evaluated."""

    entry: np.ndarray
    distance: np.ndarray
    n_measured: np.ndarray


def integer_sqrt(squares: np.ndarray) -> np.ndarray:
    """Return floored square roots, exact even for inputs that a double can't represent."""
    roots = np.sqrt(squares).astype(np.int64)
    return roots - (roots * roots > squares)


def choose_pivots(points: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots greedily, maximizing the sum of distances to those already selected."""
    distances = np.sqrt(squared_distances(points, points))
    selected = []
    for _ in range(min(n_pivots, len(points))):
        distance_sums = (distances[selected] if selected else distances).sum(axis=0)
        distance_sums[selected] = -1
        selected.append(distance_sums.argmax())
    return points[selected]


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the floored distance from each point (row) to each pivot (column)."""
    return integer_sqrt(squared_distances(points, pivots))


def _sorted_lower_bounds(
    points_to_pivots: np.ndarray, entries_to_pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's distance lower bounds in ascending order, and their entry indices."""
    max_distance = max(points_to_pivots.max(), entries_to_pivots.max())
    points_to_pivots, entries_to_pivots = (
        np.ascontiguousarray(distances.T, smallest_int_dtype(max_distance))
        for distances in (points_to_pivots, entries_to_pivots)
    )
    max_diffs = np.ones(
        (points_to_pivots.shape[1], entries_to_pivots.shape[1]), points_to_pivots.dtype
    )
    for point_distances, entry_distances in zip(
        points_to_pivots, entries_to_pivots, strict=True
    ):
        np.maximum(
            max_diffs, np.abs(point_distances[:, None] - entry_distances), out=max_diffs
        )
    # Sorting with the entry index packed into the low bits is several times faster than argsort.
    index_bits = (max_diffs.shape[1] - 1).bit_length()
    keys = (max_diffs - 1).astype(
        np.promote_types(smallest_int_dtype(max_distance << index_bits), np.int32)
    ) << index_bits
    keys = np.sort(keys | np.arange(max_diffs.shape[1], dtype=keys.dtype), axis=1)
    return keys >> index_bits, keys & (1 << index_bits) - 1


def _search_with_pruning(
    points: np.ndarray, entries: np.ndarray, bounds: np.ndarray, order: np.ndarray
) -> NearestResult:
    """Evaluate each point's entries in growing batches until the lower bounds rule out the rest."""
    result = NearestResult(*np.zeros((3, len(points)), np.int64))
    result.distance[:] = np.iinfo(np.int64).max
    active, n_evaluated = np.arange(len(points)), 0
    while len(active):
        batch = order[
            active,
            n_evaluated : n_evaluated + min(n_evaluated + 1, _MAX_ENTRIES_PER_STEP),
        ]
        differences = entries.take(batch, axis=0) - points[active, None]
        distances = np.einsum("ijk,ijk->ij", differences, differences)
        distances = np.column_stack((result.distance[active], distances))
        min_distances = distances.min(axis=1)
        candidates = np.column_stack((result.entry[active], batch))
        result.entry[active] = np.where(
            distances == min_distances[:, None], candidates, len(entries)
        ).min(1)
        result.distance[active] = min_distances
        result.n_measured[active] = n_evaluated = n_evaluated + batch.shape[1]
        if n_evaluated == len(entries):
            break
        # An entry whose bound equals the best distance could still win the tie-break.
        active = active[
            bounds[active, n_evaluated].astype(np.int64) ** 2 <= min_distances
        ]
    return result


def find_nearest_entries(
    points: np.ndarray,
    points_to_pivots: np.ndarray,
    entries: np.ndarray,
    pivots: np.ndarray,
) -> NearestResult:
    """Find each point's nearest entry, breaking ties by lowest index.

    `points_to_pivots` holds the points' `pivot_distances`, which can be reused when entries change.
    """
    entries_to_pivots = pivot_distances(entries, pivots)
    max_diff = int(np.abs(points).max() + np.abs(entries).max())
    safe_dtype = smallest_int_dtype(points.shape[1] * max_diff**2)
    points = points.astype(safe_dtype)
    entries = entries.astype(safe_dtype)
    results = []
    for start in range(0, len(points), _POINTS_PER_BATCH):
        batch = slice(start, start + _POINTS_PER_BATCH)
        bounds, order = _sorted_lower_bounds(points_to_pivots[batch], entries_to_pivots)
        results.append(_search_with_pruning(points[batch], entries, bounds, order))
    return NearestResult(*map(np.concatenate, zip(*results, strict=True)))
