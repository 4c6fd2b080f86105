"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for angular distance.

Each vector is pseudo-randomly rotated by three rounds of sign flips and fast Hadamard transforms,
then hashed to the nearest signed axis. See Andoni et al., "Practical and Optimal LSH for Angular
Distance", 2015.
"""

from dataclasses import dataclass

import numpy as np

_ROUNDS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(d log d) time."""
    size, n = columns.shape
    half = 1
    while half < size:
        pairs = columns.reshape(size // (2 * half), 2, half * n)
        columns = np.stack(
            (pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]), axis=1
        )
        half *= 2
    return columns.reshape(size, n) / np.sqrt(size)


def quantise_norms(vectors: np.ndarray) -> np.ndarray:
    """Return each non-zero vector's norm class: its log norm in base sqrt(2), rounded."""
    max_abs = np.abs(vectors).max(axis=1)
    sum_squares = np.square(vectors / max_abs[:, None]).sum(axis=1)
    return np.rint(2 * np.log2(max_abs) + np.log2(sum_squares)).astype(np.int64)


def _top_buckets(
    buckets: np.ndarray, scores: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `n` buckets of each row and their scores, in descending score order."""
    if n == 1:
        order = scores.argmax(axis=1, keepdims=True)
    else:
        order = np.argsort(-scores, axis=1, kind="stable")[:, :n]
    return np.take_along_axis(buckets, order, 1), np.take_along_axis(scores, order, 1)


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with `n_tables` hash tables, each keyed by the nearest axes of `n_rotations` rotations.

    Vectors are partitioned into norm *ranges*, and a query probes the highest-scoring buckets of
    each table in each range. The lowest range uses `n_probes` probes. `longer` lists the higher
    ranges in ascending order as (first norm class, number of probes) pairs.
    """

    dimensions: int
    n_tables: int = 8
    n_rotations: int = 1
    n_probes: int = 8
    seed: int = 0
    longer: tuple[tuple[int, int], ...] = ()

    @property
    def probes(self) -> list[int]:
        """The number of probes per table for each norm range."""
        return [self.n_probes, *(n for _, n in self.longer)]

    def range_of(self, norm_classes: np.ndarray) -> np.ndarray:
        """Return the norm range index of each norm class."""
        return np.searchsorted(
            [min_class for min_class, _ in self.longer], norm_classes, "right"
        )

    @property
    def width(self) -> int:
        """The number of dimensions, rounded up to a power of two."""
        return 1 << max(self.dimensions - 1, 0).bit_length()

    @property
    def n_buckets(self) -> int:
        """The number of buckets per table."""
        return (2 * self.width) ** self.n_rotations

    def _closeness(
        self, unit_vectors: np.ndarray, table: int, rotation: int
    ) -> np.ndarray:
        """Rotate each column vector and return a row of its inner products with the signed axes."""
        rng = np.random.default_rng([self.seed, table, rotation])
        for signs in rng.choice([-1.0, 1.0], (_ROUNDS, self.width, 1)):
            unit_vectors = hadamard_transform(unit_vectors * signs)
        return np.concatenate((unit_vectors, -unit_vectors)).T

    def buckets(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """Return the top `n` buckets per table for each non-zero vector, its hash bucket first.

        The result has shape (n_vectors, n_tables, n). Bucket ids are unique across tables.
        """
        unit_vectors = np.zeros((self.width, len(vectors)))
        unit_vectors[: vectors.shape[1]] = vectors.T / np.abs(vectors).max(axis=1)
        unit_vectors /= np.linalg.norm(unit_vectors, axis=0)
        all_axes = np.arange(2 * self.width)[None]
        table_buckets = []
        for table in range(self.n_tables):
            buckets, scores = np.full((len(vectors), 1), table), np.zeros(
                (len(vectors), 1)
            )
            for rotation in range(self.n_rotations):
                axes, axis_scores = _top_buckets(
                    all_axes, self._closeness(unit_vectors, table, rotation), n
                )
                # Prune pairs outside the top n: the i-th best prefix combined with the j-th best
                # axis ranks no higher than i * j.
                ranks = (
                    np.arange(1, candidates.shape[1] + 1)
                    for candidates in (buckets, axes)
                )
                i, j = np.nonzero(np.outer(*ranks) <= n)
                buckets, scores = _top_buckets(
                    buckets[:, i] * 2 * self.width + axes[:, j],
                    scores[:, i] + axis_scores[:, j],
                    n,
                )
            table_buckets.append(buckets)
        return np.stack(table_buckets, axis=1)

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's index *slot* in each table: `bucket * n_ranges + range_index`."""
        ranges = self.range_of(quantise_norms(vectors))
        return self.buckets(vectors, 1)[:, :, 0] * len(self.probes) + ranges[:, None]

    def probed(self, queries: np.ndarray) -> np.ndarray:
        """Return all slots to probe for each query."""
        base_slots = self.buckets(queries, max(self.probes)) * len(self.probes)
        slots = [
            base_slots[:, :, :n] + range_index
            for range_index, n in enumerate(self.probes)
        ]
        return np.concatenate(slots, axis=2).reshape(len(queries), -1)
