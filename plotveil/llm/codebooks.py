"""Compresses vectors to a few bytes each: one codebook entry for each of their parts.

This is product quantisation (Jégou, Douze and Schmid, 2011), with codebooks trained by exact
k-means on all vectors. The distances of every part to fixed pivots are computed and stored once,
and `pivots` uses them in every round to order and prune the search for the nearest entry. A round
scans the stored table and shuffles only each task's sums.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotveil.llm.arrays import (
    build_list_array,
    pack_bytes,
    build_struct_array,
    unpack_bytes,
)
from plotveil.llm.frames import named, unnest_row, nest_row
from plotveil.llm.lloyd import (
    SUM_FIELDS,
    ClusterSums,
    to_integer_matrix,
    is_finite_vector,
    update_centroids,
)
from plotveil.llm.pivots import (
    NearestResult,
    choose_pivots,
    find_nearest_entries,
    pivot_distances,
)
from plotveil.storage import materialize

_PIVOT_DISTANCE_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class QuantiserConfig:
    """Each component `x` becomes `floor(scale * x)`, and a vector `n_parts` equal parts.

    A codebook has at most `n_entries`. `n_pivots` affects the speed, and never the result.
    """

    n_parts: int = 4
    n_entries: int = 256
    scale: int = 1024
    n_pivots: int = 16

    def __post_init__(self):
        if (
            min(self.n_parts, self.scale, self.n_pivots) < 1
            or not 0 < self.n_entries <= 256
        ):
            raise ValueError(f"sizes must be positive, and a code fit one byte: {self}")

    def parts(self, vectors: pa.Array | pa.ChunkedArray, part_width: int) -> np.ndarray:
        """The integer parts, by position, vector and component."""
        matrix = to_integer_matrix(vectors, self.n_parts * part_width, self.scale)
        return np.ascontiguousarray(
            matrix.reshape(-1, self.n_parts, part_width).swapaxes(0, 1)
        )


@dataclass(frozen=True)
class _CodebookSearcher:
    """What a task needs to find the nearest entries of stored rows."""

    quantiser: QuantiserConfig
    pivots: np.ndarray
    codebooks: np.ndarray

    def __call__(
        self, vectors: pa.Array, stored: pa.Array
    ) -> Iterator[tuple[np.ndarray, NearestResult]]:
        """For each position in turn, the parts there and their nearest entries."""
        n_parts, n_pivots, part_width = self.pivots.shape
        to_pivots = (
            unpack_bytes(stored)[0]
            .view(_PIVOT_DISTANCE_DTYPE)
            .reshape(-1, n_parts, n_pivots)
        )
        for at, parts in enumerate(self.quantiser.parts(vectors, part_width)):
            own = to_pivots[:, at].astype(np.int64)
            yield parts, find_nearest_entries(
                parts, own, self.codebooks[at], self.pivots[at]
            )


@dataclass(frozen=True)
class PivotedVectors:
    """A stored table with the distances of its parts to the `pivots`, and the `first_codebooks`.

    Both arrays go by position, entry and component.
    """

    rows: DataFrame
    vector: Column
    quantiser: QuantiserConfig
    pivots: np.ndarray
    first_codebooks: np.ndarray

    @classmethod
    def of(
        cls,
        table: DataFrame,
        quantiser: QuantiserConfig = QuantiserConfig(),
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> "PivotedVectors":
        """Start the codebooks with the vectors of the smallest ids, and pick pivots among them.

        Rows whose vector is null or holds a null or non-finite component are dropped. The others
        are padded with zeros to one length that the parts divide. Null ids come last, the vectors
        of one id in ascending order, and a repeated row counts each time. A table with few rows
        gets short codebooks, and an empty one empty codebooks.
        """
        vector = named(vector_column)
        table = table.filter(is_finite_vector(vector))
        longest = table.agg(F.max(F.size(vector))).first()[0]
        part_width = math.ceil((longest or 1) / quantiser.n_parts)
        first = table.orderBy(named(id_column).asc_nulls_last(), vector).limit(
            quantiser.n_entries
        )
        codebooks = quantiser.parts(first.select(vector).toArrow()[0], part_width)
        return cls._stored(table, vector_column, quantiser, codebooks)

    @classmethod
    def under(
        cls,
        table: DataFrame,
        codebooks: np.ndarray,
        quantiser: QuantiserConfig,
        *,
        vector_column: str = "embedding",
    ) -> "PivotedVectors":
        """Start from trained codebooks, to compress other vectors with them or to train them on.

        Rows are dropped as in `of`, and padded to the length that the codebooks stand for. Raises
        ValueError if a vector is longer than that, or if there are vectors but no entries.
        """
        n_parts, n_entries, part_width = codebooks.shape
        if n_parts != quantiser.n_parts:
            raise ValueError(
                f"there are {n_parts} codebooks for {quantiser.n_parts} parts"
            )
        table = table.filter(is_finite_vector(named(vector_column)))
        longest = table.agg(F.max(F.size(named(vector_column)))).first()[0]
        if longest is not None and (longest > n_parts * part_width or not n_entries):
            raise ValueError(
                f"codebooks of {codebooks.shape} can't code {longest} components"
            )
        return cls._stored(table, vector_column, quantiser, codebooks)

    @classmethod
    def _stored(
        cls,
        table: DataFrame,
        vector_column: str,
        quantiser: QuantiserConfig,
        codebooks: np.ndarray,
    ) -> "PivotedVectors":
        vector = named(vector_column)
        part_width = codebooks.shape[2]
        pivots = np.array(
            [choose_pivots(entries, quantiser.n_pivots) for entries in codebooks]
        )

        @F.arrow_udf("binary")
        def to_pivots(vectors: pa.Array) -> pa.Array:
            pairs = zip(quantiser.parts(vectors, part_width), pivots, strict=True)
            matrix = np.hstack([pivot_distances(*pair) for pair in pairs]).astype(
                _PIVOT_DISTANCE_DTYPE
            )
            return _rows_to_binary(matrix)

        rows = materialize(nest_row(table, to_pivots(vector).alias("to_pivots")))
        return cls(
            rows, F.col("row").getField(vector_column), quantiser, pivots, codebooks
        )


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    return pack_bytes(matrix.ravel().view(np.uint8), offsets)


def _run_kmeans_iteration(vectors: PivotedVectors, codebooks: np.ndarray) -> np.ndarray:
    search = _CodebookSearcher(vectors.quantiser, vectors.pivots, codebooks)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = ClusterSums(codebooks)
        for batch in batches:
            for position, (parts, nearest) in enumerate(search(*batch.columns)):
                sums.add(position * codebooks.shape[1] + nearest.entry, parts)
        yield sums.batch()

    rows = vectors.rows.select(vectors.vector.alias("vector"), "to_pivots")
    return update_centroids(codebooks, rows.mapInArrow(add_up, SUM_FIELDS))


def train_codebooks(vectors: PivotedVectors, n_rounds: int) -> np.ndarray:
    """Move each entry `n_rounds` times to the mean of the parts nearest to it, rounded down.

    A part equally near several entries goes to the first. An entry without parts stays.
    """
    codebooks = vectors.first_codebooks
    for _ in range(n_rounds):
        codebooks, before = _run_kmeans_iteration(vectors, codebooks), codebooks
        if np.array_equal(codebooks, before):
            break
    return codebooks


def compress(vectors: PivotedVectors, codebooks: np.ndarray) -> DataFrame:
    """Add each row's `code`, a byte per part, and `error`, its squared distance from that code.

    Columns with these names are replaced, and all others stay.
    """
    search = _CodebookSearcher(vectors.quantiser, vectors.pivots, codebooks)

    @F.arrow_udf("code binary, error long")
    def encode(own: pa.Array, to_pivots: pa.Array) -> pa.Array:
        entries, distances, _ = np.stack(
            [nearest for _, nearest in search(own, to_pivots)], axis=2
        )
        return build_struct_array(
            code=_rows_to_binary(entries.astype(np.uint8)), error=distances.sum(axis=1)
        )

    rows = vectors.rows.withColumn("found", encode(vectors.vector, "to_pivots"))
    return unnest_row(
        rows, {"code": F.col("found.code"), "error": F.col("found.error")}
    )


def decompress(
    code: Column, codebooks: np.ndarray, quantiser: QuantiserConfig = QuantiserConfig()
) -> Column:
    """The vector that a code stands for, each component in the middle of its integer's range."""

    @F.arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        entries = unpack_bytes(codes)[0].reshape(len(codes), -1)
        vectors = (
            codebooks[np.arange(len(codebooks)), entries] + 0.5
        ) / quantiser.scale
        return build_list_array(np.full(len(codes), vectors[0].size), vectors.ravel())

    return F.when(
        code.isNotNull(), decode(F.coalesce(code, F.lit(bytes(len(codebooks)))))
    )
