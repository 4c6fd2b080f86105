"""Exact k-means on dictionary-encoded vectors.

The dimensions are split into narrow blocks. For integer vectors, a block has far fewer distinct
values than there are rows, so each block is losslessly dictionary-encoded. Each iteration computes
the distance from every distinct subvector to the centroids once. A vector's distances are then the
sums of the partial distances looked up by its codes.

As in a columnar file format, dictionaries are local to a *segment* of bounded size, so they do not
grow with the table and never need to be broadcast or joined. Each iteration scans the materialized
segments and shuffles only per-task partial sums. The vectors are never shuffled, regardless of how
many duplicates there are.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotveil.llm.arrays import changes, build_list_array, rebatch
from plotveil.llm.frames import named, create_local_df
from plotveil.llm.lloyd import (
    SUM_FIELDS,
    ClusterSums,
    digest,
    to_integer_matrix,
    is_finite_vector,
    update_centroids,
    squared_distances,
)
from plotveil.storage import materialize

_SEGMENT_SCHEMA = "ids array<long>, subvectors array<array<int>>, codes binary"
_CODE_DTYPE = np.dtype("<u2")
_CENTROID_BATCH_SIZE = 64


@dataclass(frozen=True)
class EncodingConfig:
    """Settings for quantising and dictionary-encoding vectors.

    Vectors have `dimensions` components, and each component `x` is quantised to `floor(scale * x)`.
    `block_width` and `segment_rows` control the dictionary layout and do not affect the result.
    """

    dimensions: int
    scale: int = 256
    block_width: int = 2
    segment_rows: int = 1 << 15

    def __post_init__(self):
        sizes = self.dimensions, self.scale, self.block_width, self.segment_rows
        if min(sizes) < 1 or self.segment_rows > 256**_CODE_DTYPE.itemsize:
            raise ValueError(
                f"sizes must be positive, and segments fit 16-bit codes: {self}"
            )

    @property
    def blocks(self) -> list[slice]:
        """The slice of dimensions covered by each block. The last block may be narrower."""
        starts = range(0, self.dimensions, self.block_width)
        return [
            slice(start, min(start + self.block_width, self.dimensions))
            for start in starts
        ]


@dataclass(frozen=True)
class Segment:
    """A batch of dictionary-encoded vectors.

    Block `b` of vector `i` is row `codes[b, i]` of `dictionaries[b]`.
    """

    ids: pa.Array
    blocks: list[slice]
    dictionaries: list[np.ndarray]
    codes: np.ndarray

    @classmethod
    def encode(
        cls, ids: pa.Array, vectors: np.ndarray, blocks: list[slice]
    ) -> "Segment":
        """Dictionary-encode the subvectors of each block."""
        dictionaries = []
        codes = np.empty((len(blocks), len(vectors)), _CODE_DTYPE)
        for block, block_codes in zip(blocks, codes, strict=True):
            order = np.lexsort(vectors[:, block].T)
            sorted_subvectors = vectors[order, block]
            is_new = changes(*sorted_subvectors.T)
            dictionaries.append(sorted_subvectors[is_new])
            block_codes[order] = np.cumsum(is_new) - 1
        return cls(ids, blocks, dictionaries, codes)

    @classmethod
    def read(
        cls, batches: Iterator[pa.RecordBatch], blocks: list[slice]
    ) -> Iterator["Segment"]:
        """Deserialise segments from rows produced by `row`."""
        for row in (row for batch in batches for row in batch.to_struct_array()):
            dictionaries = [
                flat.values.to_numpy()
                .astype(np.int64)
                .reshape(-1, block.stop - block.start)
                for flat, block in zip(row["subvectors"], blocks, strict=True)
            ]
            codes = np.frombuffer(row["codes"].as_buffer(), _CODE_DTYPE).reshape(
                len(blocks), -1
            )
            yield cls(row["ids"].values, blocks, dictionaries, codes)

    def row(self) -> pa.RecordBatch:
        """Serialise the segment as a single-row record batch."""
        flat = [dictionary.ravel().astype(np.int32) for dictionary in self.dictionaries]
        subvectors = build_list_array(
            [len(values) for values in flat], np.concatenate(flat)
        )
        return pa.record_batch(
            {
                "ids": build_list_array([len(self.ids)], self.ids),
                "subvectors": build_list_array([len(flat)], subvectors),
                "codes": [self.codes.tobytes()],
            }
        )

    def vectors(self) -> np.ndarray:
        """Decode the segment back into integer vectors."""
        return np.hstack(
            [entries[codes] for entries, codes in zip(self.dictionaries, self.codes)]
        )

    def _distances(self, centroids: np.ndarray) -> np.ndarray:
        distances = np.zeros((len(self.ids), len(centroids)), np.int64)
        for block, dictionary, codes in zip(self.blocks, self.dictionaries, self.codes):
            distances += squared_distances(dictionary, centroids[:, block]).take(
                codes, axis=0
            )
        return distances

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each vector's nearest centroid and the squared distance to it.

        Ties go to the lowest index.
        """
        clusters = np.zeros(len(self.ids), np.int32)
        min_distances = np.full(len(self.ids), np.iinfo(np.int64).max)
        for start in range(0, len(centroids), _CENTROID_BATCH_SIZE):
            distances = self._distances(centroids[start : start + _CENTROID_BATCH_SIZE])
            improved = np.flatnonzero(distances.min(axis=1) < min_distances)
            clusters[improved] = start + distances.argmin(axis=1)[improved]
            min_distances[improved] = distances[improved, clusters[improved] - start]
        return clusters, min_distances


@dataclass(frozen=True)
class EncodedVectors:
    """The valid input `rows` (`id`, `vector`) and their encoded, materialized `segments`."""

    rows: DataFrame
    segments: DataFrame
    encoding: EncodingConfig

    @classmethod
    def of(
        cls,
        table: DataFrame,
        encoding: EncodingConfig,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> "EncodedVectors":
        """Encode a table once for reuse across k-means iterations.

        Vectors that are null, have the wrong length, or contain a null or non-finite component are
        dropped. Null and duplicate ids are kept, and rows are not deduplicated. Other columns are
        not read.
        """
        vector = named(vector_column)
        valid_df = table.filter(
            (F.size(vector) == encoding.dimensions) & is_finite_vector(vector)
        )
        valid_df = valid_df.select(
            named(id_column).cast("long").alias("id"), vector.alias("vector")
        )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches, encoding.segment_rows):
                vectors = to_integer_matrix(
                    batch["vector"], encoding.dimensions, encoding.scale
                )
                yield Segment.encode(batch["id"], vectors, encoding.blocks).row()

        return cls(
            valid_df,
            materialize(valid_df.mapInArrow(encode, _SEGMENT_SCHEMA)),
            encoding,
        )


def init_centroids(
    vectors: EncodedVectors, n_clusters: int, seed: int = 0
) -> np.ndarray:
    """Select the `n_clusters` vectors with the smallest SHA-256 of `SEED:ID` as initial centroids.

    Returns one row per centroid, in hash order. Null ids sort last, and ties are broken by vector
    in ascending order. A table with fewer vectors yields fewer centroids, or none if it is empty.
    """
    id_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    sample = (
        vectors.rows.orderBy(id_hash.asc_nulls_last(), "vector")
        .limit(n_clusters)
        .toArrow()
    )
    return to_integer_matrix(
        sample["vector"], vectors.encoding.dimensions, vectors.encoding.scale
    )


def _run_kmeans_iteration(vectors: EncodedVectors, centroids: np.ndarray) -> np.ndarray:
    blocks = vectors.encoding.blocks

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = ClusterSums(centroids)
        for segment in Segment.read(batches, blocks):
            sums.add(segment.nearest(centroids)[0], segment.vectors())
        yield sums.batch()

    return update_centroids(
        centroids, vectors.segments.mapInArrow(sum_partition, SUM_FIELDS)
    )


def refine_centroids(
    vectors: EncodedVectors, centroids: np.ndarray, n_rounds: int
) -> np.ndarray:
    """Run up to `n_rounds` k-means iterations, stopping early on convergence.

    Each centroid is updated to the mean of its assigned vectors, rounded down. Ties go to the
    lowest centroid index. The centroid of an empty cluster is left unchanged.
    """
    for _ in range(n_rounds):
        centroids, previous = _run_kmeans_iteration(vectors, centroids), centroids
        if np.array_equal(centroids, previous):
            break
    return centroids


def assign_clusters(vectors: EncodedVectors, centroids: np.ndarray) -> DataFrame:
    """Materialize each vector's `id`, nearest `cluster` and squared `distance` as a DataFrame."""
    blocks = vectors.encoding.blocks

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in Segment.read(batches, blocks):
            clusters, distances = segment.nearest(centroids)
            yield pa.record_batch(
                {"id": segment.ids, "cluster": clusters, "distance": distances}
            )

    return materialize(
        vectors.segments.mapInArrow(assign, "id long, cluster int, distance long")
    )


def describe_clusters(assignments_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return one row per `cluster` with its `centroid`, centroid digest, size and inertia.

    `cluster_inertia` is the sum of squared distances within the cluster, and `inertia` is the total
    across all clusters.
    """
    totals = (
        assignments_df.groupBy("cluster").agg(F.count("*"), F.sum("distance")).collect()
    )
    stats = {cluster: (n, inertia) for cluster, n, inertia in totals}
    inertia = sum(cluster_inertia for _, cluster_inertia in stats.values())
    return create_local_df(
        assignments_df.sparkSession,
        [
            (
                cluster,
                centroid.tolist(),
                digest(centroid),
                *stats.get(cluster, (0, 0)),
                inertia,
            )
            for cluster, centroid in enumerate(centroids)
        ],
        "cluster int, centroid array<long>, centroid_sha256 string, n_vectors long,"
        " cluster_inertia long, inertia long",
    )
