"""Tunes the table, rotation and probe counts of a cross-polytope index on ground-truth neighbours.

High-norm vectors yield the largest inner products even at wide angles, so vectors are indexed by
norm range (Yan et al., "Norm-Ranging LSH for Maximum Inner Product Search", 2018). Within a range
the angle dominates. Probes are allocated to the ranges with the most neighbours per unit of cost.
"""

import bisect
from dataclasses import dataclass, replace

import numpy as np

from plotveil.llm.cross_polytope import CrossPolytopeLSH, quantise_norms

MAX_ROTATIONS = 4
TABLE_COUNTS = (2, 4, 8)
_MAX_PROBES = 512
# Approximate costs of shuffling a vector and of probing a bucket, measured in inner products.
_SHUFFLE_COST = 2000
_PROBE_COST = 20
# Candidate thresholds for the cost per neighbour found, in inner products, in steps of 2%.
_COST_THRESHOLDS = 1.02 ** np.arange(-300, 2000)


@dataclass(frozen=True)
class Workload:
    """A search cost model: vectors per norm class, expected query count and rows per cell."""

    class_sizes: dict[int, int]
    n_queries: int
    cell_rows: float

    def range_sizes(self, hashing: CrossPolytopeLSH) -> np.ndarray:
        """Return the number of vectors in each norm range."""
        classes, sizes = np.array(list(self.class_sizes.items()), int).reshape(-1, 2).T
        return np.bincount(hashing.range_of(classes), sizes, len(hashing.probes))

    def n_cells(self, hashing: CrossPolytopeLSH) -> np.ndarray:
        """Return the number of cells that each norm range's buckets are partitioned into."""
        n_rows = hashing.n_tables * self.range_sizes(hashing)
        return np.ceil(n_rows / self.cell_rows).clip(1).astype(np.int64)

    def cost_of_probes(
        self, hashing: CrossPolytopeLSH, n_probes: np.ndarray
    ) -> np.ndarray:
        """Estimate the per-query cost of `n_probes` probes per table, one row per norm range."""
        total_probes = hashing.n_tables * n_probes
        bucket_cost = (
            _PROBE_COST + self.range_sizes(hashing)[:, None] / hashing.n_buckets
        )
        n_shuffled = np.minimum(total_probes, self.n_cells(hashing)[:, None])
        return total_probes * bucket_cost + n_shuffled * _SHUFFLE_COST

    def cost(self, hashing: CrossPolytopeLSH) -> float:
        """Estimate the total cost of a search."""
        n_shuffled = self.range_sizes(hashing) @ np.minimum(
            hashing.n_tables, self.n_cells(hashing)
        )
        query_cost = self.cost_of_probes(
            hashing, np.array(hashing.probes)[:, None]
        ).sum()
        return self.n_queries * query_cost + n_shuffled * _SHUFFLE_COST


def _allocate_probes(
    hashing: CrossPolytopeLSH,
    ranges: np.ndarray,
    probes_needed: np.ndarray,
    recall: float,
    workload: Workload,
) -> CrossPolytopeLSH:
    """Allocate probes per range using the lowest cost-per-neighbour threshold reaching `recall`."""
    probe_counts = np.arange(
        1, probes_needed[probes_needed < np.inf].max() + 1, dtype=int
    )
    needed_by_range = (
        np.sort(probes_needed[ranges == range_index])
        for range_index in range(len(hashing.probes))
    )
    hits = np.array(
        [np.searchsorted(needed, probe_counts, "right") for needed in needed_by_range]
    )
    costs = workload.cost_of_probes(hashing, probe_counts)

    def get_best_indices(threshold: float) -> np.ndarray:
        return (threshold * hits - costs).argmax(axis=1, keepdims=True)

    def count_hits(threshold: float) -> int:
        return np.take_along_axis(hits, get_best_indices(threshold), 1).sum()

    threshold_index = bisect.bisect_left(
        _COST_THRESHOLDS,
        recall * len(probes_needed),
        hi=len(_COST_THRESHOLDS) - 1,
        key=count_hits,
    )
    base_probes, *upper_probes = probe_counts[
        get_best_indices(_COST_THRESHOLDS[threshold_index]).ravel()
    ].tolist()
    return replace(
        hashing,
        n_probes=base_probes,
        longer=tuple(zip(dict(hashing.longer), upper_probes)),
    )


def optimize_hashing(
    queries: np.ndarray,
    query_indices: np.ndarray,
    neighbours: np.ndarray,
    recall: float,
    workload: Workload,
    seed: int,
) -> CrossPolytopeLSH:
    """Return the cheapest LSH configuration that reaches `recall` on the given neighbours.

    `query_indices` maps each neighbour to its query. Each norm class at or above that of the
    lowest-norm neighbour gets its own range, and all lower classes share one.
    """
    classes = quantise_norms(neighbours)
    upper_ranges = tuple(
        (norm_class, 1)
        for norm_class in sorted(workload.class_sizes)[1:]
        if norm_class >= classes.min()
    )
    configs = []
    for n_rotations in range(1, MAX_ROTATIONS + 1):
        hashing = CrossPolytopeLSH(
            queries.shape[1], max(TABLE_COUNTS), n_rotations, 1, seed, upper_ranges
        )
        # With one rotation every bucket may be probed, so some config always reaches the recall.
        probes = hashing.buckets(queries, _MAX_PROBES if configs else hashing.n_buckets)
        neighbour_buckets = hashing.buckets(neighbours, 1)
        collisions = np.array(
            [
                probes[query_index] == buckets
                for query_index, buckets in zip(query_indices, neighbour_buckets)
            ]
        )
        probes_needed = np.where(
            collisions.any(axis=2), collisions.argmax(axis=2) + 1, np.inf
        )
        probes_needed, ranges = np.minimum.accumulate(
            probes_needed, axis=1
        ), hashing.range_of(classes)
        feasible_table_counts = [
            n
            for n in TABLE_COUNTS
            if np.isfinite(probes_needed[:, n - 1]).mean() >= recall
        ]
        if not feasible_table_counts:
            break
        configs += [
            _allocate_probes(
                replace(hashing, n_tables=n),
                ranges,
                probes_needed[:, n - 1],
                recall,
                workload,
            )
            for n in feasible_table_counts
        ]
    return min(configs, key=workload.cost)
