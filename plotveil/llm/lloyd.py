"""Helpers shared by the two k-means operators: integer quantization and exact centroid updates.

All arithmetic uses integers, so results don't depend on partitioning or on the order in which rows
are summed.
"""

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotveil.llm.arrays import to_dense_matrix

SUM_FIELDS = "cell long, total long, n long"


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN component."""
    # arrays_overlap returns null if the array contains a null and nothing matches.
    non_finite = F.array(*(F.lit(value) for value in (math.nan, math.inf, -math.inf)))
    return F.arrays_overlap(vector.cast("array<double>"), non_finite).eqNullSafe(False)


def to_integer_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int, scale: int
) -> np.ndarray:
    """Quantize each component to `floor(scale * x)`, padding short vectors with zeros.

    Raises ValueError if a component is so large that a squared distance could overflow 64 bits.
    """
    scaled = np.floor(to_dense_matrix(vectors, dimensions) * scale)
    limit = math.isqrt((2**61 - 1) // max(dimensions, 1))
    if np.abs(scaled).max(initial=0) > limit:
        raise ValueError(
            f"at scale {scale}, components must lie within {limit / scale:.4g} of 0"
        )
    return scaled.astype(np.int64)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return exact squared distances, with a row per point and a column per centroid."""
    point_sq_norms, centre_sq_norms = (
        np.einsum("ij,ij->i", matrix, matrix) for matrix in (points, centres)
    )
    return point_sq_norms[:, None] + centre_sq_norms - 2 * (points @ centres.T)


def smallest_int_dtype(max_magnitude: int) -> np.dtype:
    """Return the smallest, and so fastest, signed integer dtype that holds `max_magnitude`."""
    return np.min_scalar_type(-int(max_magnitude) - 1)


def digest(components: np.ndarray) -> str:
    """Return the SHA-256 hex digest of the components as comma-separated decimal integers."""
    return hashlib.sha256(
        ",".join(map(str, components.ravel().tolist())).encode()
    ).hexdigest()


class ClusterSums:
    """Accumulates one task's count and componentwise sum of the points in each cluster."""

    def __init__(self, centres: np.ndarray):
        self._totals = np.zeros_like(centres).reshape(-1, centres.shape[-1])
        self._counts = np.zeros(len(self._totals), np.int64)

    def add(self, cluster_ids: np.ndarray, points: np.ndarray) -> None:
        """Add each point to the sum and count of its assigned cluster."""
        dimensions = self._totals.shape[1]
        flat_indices = cluster_ids[:, None] * dimensions + np.arange(dimensions)
        np.add.at(self._totals.ravel(), flat_indices.ravel(), points.ravel())
        self._counts += np.bincount(cluster_ids, minlength=len(self._counts))

    def batch(self) -> pa.RecordBatch:
        """Return one `SUM_FIELDS` row per component of each non-empty cluster."""
        counts = self._counts.repeat(self._totals.shape[1])
        flat_indices = np.flatnonzero(counts)
        totals = self._totals.ravel()[flat_indices]
        return pa.record_batch(
            {"cell": flat_indices, "total": totals, "n": counts[flat_indices]}
        )


def update_centroids(centres: np.ndarray, partial_sums: DataFrame) -> np.ndarray:
    """Return each cluster's mean, rounded down. Empty clusters keep their centroid.

    `partial_sums` holds `ClusterSums` batches. One row per component is collected to the driver.
    """
    means = (
        partial_sums.groupBy("cell")
        .agg(
            F.sum(F.col("total").cast("decimal(38, 0)")).alias("total"),
            F.sum("n").alias("n"),
        )
        .selectExpr("cell", "(total - pmod(total, n)) DIV n AS mean")
        .toArrow()
    )
    updated_centres = centres.copy()
    updated_centres.flat[means["cell"].to_numpy()] = means["mean"].to_numpy()
    return updated_centres
