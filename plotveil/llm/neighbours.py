"""Approximate maximum inner product search using cross-polytope LSH.

The hash tables are implemented as a Spark shuffle. Each norm range has its own buckets, which are
partitioned into *cells* of a few thousand rows. A vector is sent once to each cell that contains
one of its buckets, and a query once to each cell that it probes. The candidates in each bucket are
then ranked by exact inner product. Skewed cells are split into bounded blocks on both sides.
Duplicate vectors keep only the ids that can win a tie, which avoids comparing all their pairs.

Rows are dropped if the id is null, or if the vector is null, zero, or has null or non-finite
components. Duplicate ids keep the greatest vector. Shorter vectors are zero-padded. Other columns
are not read, and empty input produces an empty result.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotveil.llm.arrays import (
    changes,
    to_dense_matrix,
    build_list_array,
    counts_to_parent_indices,
    concat_ranges,
    find_runs,
    build_struct_array,
)
from plotveil.llm.cross_polytope import CrossPolytopeLSH, quantise_norms
from plotveil.llm.frames import (
    named,
    materialize_and_cleanup,
    materialize_with_metrics_and_cleanup,
)
from plotveil.llm.probing import Workload, optimize_hashing
from plotveil.operators.joins import flag_matching, lookup_join
from plotveil.storage import drop_scratch_tables

BLOCK_ROWS = 1 << 14
# Target cell size as a fraction of a block, so that few cells need to be split.
_CELL_FILL_FACTOR = 0.75
_ROWS_PER_BATCH = 1024
_PAIRS_PER_BATCH = 1 << 13
_PRODUCTS_PER_BATCH = 1 << 20
_RESULT_FIELDS = "query_id long, id long, score double"


@dataclass(frozen=True)
class Vectors:
    """A materialized table of valid vectors (`id`, `vector`), with its row count and dimensions."""

    rows: DataFrame
    count: int
    dimensions: int

    @classmethod
    def of(
        cls, df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
    ) -> "Vectors":
        """Drop invalid rows, deduplicate by id and materialize the result."""
        vectors_df = df.select(
            named(id_column).cast("long").alias("id"),
            named(vector_column).alias("vector"),
        )
        is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
        vectors_df = vectors_df.filter(
            F.isnotnull("id") & is_finite & F.exists("vector", lambda x: x != 0)
        )
        vectors_df = vectors_df.groupBy("id").agg(F.max("vector").alias("vector"))
        return cls(
            *materialize_with_metrics_and_cleanup(
                vectors_df, "count(1)", "max(size(vector))"
            )
        )

    @cached_property
    def class_sizes(self) -> dict[int, int]:
        """The vector count per norm class. Doubles allow at most about 4,000 classes."""
        dimensions = self.dimensions

        @F.arrow_udf("long")
        def get_norm_class(vectors: pa.Array) -> pa.Array:
            return pa.array(quantise_norms(to_dense_matrix(vectors, dimensions)))

        return dict(self.rows.groupBy(get_norm_class("vector")).count().collect())


class _Side(NamedTuple):
    """The ids and vectors on one side of a comparison: either queries or candidates."""

    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dimensions: int) -> "_Side":
        return cls(rows["id"].to_numpy(), to_dense_matrix(rows["vector"], dimensions))

    def take(self, indices: np.ndarray | slice) -> "_Side":
        return _Side(self.ids[indices], self.vectors[indices])


def _rerank(queries: _Side, candidates: _Side, k: int) -> tuple[np.ndarray, ...]:
    """Return the `_RESULT_FIELDS` arrays for each query's top `k`, excluding self-matches.

    Matrix multiplication can round equal inner products differently, so it is only a prefilter.
    Final scores are summed in a fixed order, so a pair gets the same score in every task.
    """
    (query_ids, left), (ids, right) = queries, candidates
    approx_scores = left @ right.T
    is_eligible = query_ids[:, None] != ids
    if len(ids) > k + 1:
        error_bound = (
            1e-15 * left.shape[1] * np.abs(left).sum(axis=1) * np.abs(right).max()
        )
        is_eligible &= (
            approx_scores
            >= (np.partition(approx_scores, -k - 1, axis=1)[:, -k - 1] - error_bound)[
                :, None
            ]
        )
    i, j = np.nonzero(is_eligible)
    scores = np.zeros(len(i))
    for start in range(0, len(i), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        scores[batch] = (left[i[batch]] * right[j[batch]]).sum(axis=1)
    return _merge_top_k([(query_ids[i], ids[j], scores)], k)


def _merge_top_k(
    results: list[tuple[np.ndarray, ...]], k: int
) -> tuple[np.ndarray, ...]:
    """Merge `_rerank` results, deduplicating pairs and keeping the top `k` per query."""
    empty = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    query_ids, ids, scores = map(np.concatenate, zip(empty, *results, strict=True))
    order = np.lexsort((ids, -scores, query_ids))
    order = order[changes(query_ids[order], ids[order])]
    order = order[concat_ranges(0, find_runs(changes(query_ids[order]))[1]) < k]
    return query_ids[order], ids[order], scores[order]


def _score_candidates(groups: Iterable[tuple[_Side, _Side]], k: int) -> pa.Table:
    """Return each query's top `k` across all (queries, candidates) groups."""
    results, n_buffered = [], 0
    for queries, candidates in groups:
        batch_size = math.ceil(_PRODUCTS_PER_BATCH / len(candidates.ids))
        for start in range(0, len(queries.ids), batch_size):
            results.append(
                _rerank(queries.take(slice(start, start + batch_size)), candidates, k)
            )
            n_buffered += len(results[-1][0])
        if n_buffered > _PRODUCTS_PER_BATCH:
            results = [_merge_top_k(results, k)]
            n_buffered = 0
    return pa.table(list(_merge_top_k(results, k)), ["query_id", "id", "score"])


def _group_rows_by_slot(rows: pa.Table) -> dict[int, np.ndarray]:
    """Map each slot to the indices of the rows whose `slots` contain it."""
    slot_lists = rows["slots"].combine_chunks()
    slots = slot_lists.flatten().to_numpy()
    row_indices = counts_to_parent_indices(slot_lists.value_lengths().to_numpy())
    order = np.argsort(slots)
    starts, _ = find_runs(changes(slots[order]))
    return dict(
        zip(slots[order[starts]].tolist(), np.split(row_indices[order], starts[1:]))
    )


def _rank_top_k(scores_df: DataFrame, k: int) -> DataFrame:
    """Add `rank` to partial results, keep the top `k` per query and deduplicate pairs."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return scores_df.withColumn("rank", rank).filter(F.col("rank") <= k).distinct()


def _find_exact_neighbours(
    vectors: Vectors, queries: pa.Table, k: int, dimensions: int
) -> DataFrame:
    """Find the exact neighbours of a small set of queries in one brute-force scan."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = _Side.of(queries, dimensions), _Side.of(batch, dimensions)
            yield from _score_candidates([sides], k).to_batches()

    return _rank_top_k(vectors.rows.mapInArrow(score_batches, _RESULT_FIELDS), k)


def fit_hashing(
    vectors: Vectors,
    k: int,
    *,
    recall: float = 0.96,
    n_queries: int | None = None,
    sample_queries: int = 256,
    seed: int = 0,
) -> CrossPolytopeLSH:
    """Choose the cheapest table, rotation and probe counts that reach `recall` on a sample.

    Ground truth for at most `sample_queries` rows is computed by brute force against all rows.
    Large datasets with close neighbours get many small buckets. If neighbours are barely closer
    than other rows, a large fraction of the buckets must be probed. Extra tables are only worth
    their cost when there are many queries; `n_queries` defaults to the number of vectors.
    """
    if vectors.count < 2:
        return CrossPolytopeLSH(vectors.dimensions, seed=seed)
    sample = (
        vectors.rows.orderBy(F.xxhash64("id"), "id").limit(sample_queries).toArrow()
    )
    sample = sample.sort_by("id")
    exact_df = F.broadcast(
        _find_exact_neighbours(vectors, sample, k, vectors.dimensions)
    )
    ground_truth = (
        vectors.rows.join(exact_df, "id").select("query_id", "vector").toArrow()
    )
    query_indices = np.searchsorted(
        sample["id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    queries, neighbours = (
        to_dense_matrix(table["vector"], vectors.dimensions)
        for table in (sample, ground_truth)
    )
    workload = Workload(
        vectors.class_sizes, n_queries or vectors.count, _CELL_FILL_FACTOR * BLOCK_ROWS
    )
    return optimize_hashing(queries, query_indices, neighbours, recall, workload, seed)


def _prune_duplicate_vectors(vectors: Vectors, k: int) -> DataFrame:
    """Keep the `k + 1` smallest ids of each distinct vector.

    Identical vectors always tie, so only their first `k` ids can be returned, plus one more if the
    query is among them. Spark also applies this limit before the shuffle, so a frequent vector does
    not become a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        vectors.rows.withColumn("place", row_number)
        .filter(F.col("place") <= k + 1)
        .drop("place")
    )


def _assign_cells(
    df: DataFrame,
    get_slots: Callable[[np.ndarray], np.ndarray],
    dimensions: int,
    n_cells: np.ndarray,
) -> DataFrame:
    """Add `cells`, listing each row's cells and its `slots` in each, and materialize the result."""

    def assign_batch(vectors: pa.Array) -> pa.Array:
        slots = get_slots(to_dense_matrix(vectors, dimensions))
        buckets, norm_ranges = np.divmod(slots, len(n_cells))
        cells = buckets % n_cells[norm_ranges] * len(n_cells) + norm_ranges
        order = np.argsort(cells, axis=1)
        slots, cells = (
            np.take_along_axis(values, order, 1).ravel() for values in (slots, cells)
        )
        row_indices = np.arange(len(slots)) // order.shape[1]
        starts, sizes = find_runs(changes(row_indices, cells))
        cell_structs = build_struct_array(
            cell=cells[starts], slots=build_list_array(sizes, slots)
        )
        return build_list_array(np.bincount(row_indices[starts]), cell_structs)

    @F.arrow_udf("array<struct<cell: long, slots: array<long>>>")
    def compute_cells(vectors: pa.Array) -> pa.Array:
        offsets = range(0, len(vectors), _ROWS_PER_BATCH)
        return pa.concat_arrays(
            [assign_batch(vectors.slice(offset, _ROWS_PER_BATCH)) for offset in offsets]
        )

    return materialize_and_cleanup(df.withColumn("cells", compute_cells("vector")))


def _blocks(df: DataFrame, n_own_blocks: Column, n_other_blocks: Column) -> DataFrame:
    """Hash a cell's rows into `own` blocks and replicate them for each `other` side block."""
    other_block = F.explode(F.sequence(F.lit(0).cast("long"), n_other_blocks - 1))
    columns = ["id", "vector", "cell", "slots"]
    return df.select(
        *columns, F.pmod(F.xxhash64("id"), n_own_blocks), other_block
    ).toDF(*columns, "own", "other")


def _compare_blocks(
    queries_df: DataFrame, candidates_df: DataFrame, k: int, dimensions: int
) -> DataFrame:
    def score_block_pair(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        queries, candidates = (
            _Side.of(rows, dimensions) for rows in (query_rows, candidate_rows)
        )
        queries_by_slot = _group_rows_by_slot(query_rows)
        candidates_by_slot = _group_rows_by_slot(candidate_rows)
        slots = queries_by_slot.keys() & candidates_by_slot.keys()
        return _score_candidates(
            (
                (
                    queries.take(queries_by_slot[s]),
                    candidates.take(candidates_by_slot[s]),
                )
                for s in slots
            ),
            k,
        )

    block_pairs = queries_df.groupBy("cell", "own", "other").cogroup(
        candidates_df.groupBy("cell", "other", "own")
    )
    return _rank_top_k(block_pairs.applyInArrow(score_block_pair, _RESULT_FIELDS), k)


def find_nearest_neighbours(
    vectors: Vectors,
    queries: Vectors,
    hashing: CrossPolytopeLSH,
    k: int,
    *,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find each query's approximate top `k` vectors by double-precision inner product.

    Returns `query_id`, `rank` (1-based), `id` and `score`. Ties go to the smaller id, and vectors
    with the query's own id are excluded. Tasks compare blocks of about `block_rows` rows. Queries
    whose probes yield fewer than `k` results fall back to brute force, so every list is complete.
    """
    if (
        max(vectors.dimensions, queries.dimensions) > hashing.dimensions
        and vectors.count
    ):
        raise ValueError(f"the hashing was fitted for {hashing.dimensions} dimensions")
    hashing = replace(hashing, dimensions=max(hashing.dimensions, queries.dimensions))

    n_cells = Workload(
        vectors.class_sizes, queries.count, _CELL_FILL_FACTOR * block_rows
    ).n_cells(hashing)
    candidates_df = _prune_duplicate_vectors(vectors, k)
    assigned_dfs = [
        _assign_cells(queries.rows, hashing.probed, hashing.dimensions, n_cells),
        _assign_cells(candidates_df, hashing.homes, hashing.dimensions, n_cells),
    ]
    query_cells, candidate_cells = (
        df.select("id", "vector", F.inline("cells")) for df in assigned_dfs
    )
    n_blocks = F.ceil(F.count("*") / block_rows)
    query_block_counts = query_cells.groupBy("cell").agg(n_blocks.alias("n_asking"))
    block_counts = materialize_and_cleanup(
        query_block_counts.join(
            candidate_cells.groupBy("cell").agg(n_blocks.alias("n_stored")), "cell"
        )
    )
    neighbours_df = _compare_blocks(
        _blocks(
            lookup_join(query_cells, block_counts, "cell"),
            F.col("n_asking"),
            F.col("n_stored"),
        ),
        _blocks(
            lookup_join(candidate_cells, block_counts, "cell"),
            F.col("n_stored"),
            F.col("n_asking"),
        ),
        k,
        hashing.dimensions,
    )
    neighbours_df, n_complete = materialize_with_metrics_and_cleanup(
        neighbours_df, f"count_if(rank = {k})"
    )
    drop_scratch_tables(*assigned_dfs)

    if vectors.count and (n_incomplete := queries.count - n_complete):
        complete_ids = neighbours_df.filter(F.col("rank") == k).select("query_id")
        incomplete_df = queries.rows.join(complete_ids.toDF("id"), "id", "left_anti")
        n_query_blocks, n_candidate_blocks = (
            F.lit(math.ceil(n / block_rows)) for n in (n_incomplete, vectors.count)
        )
        single_cell = {"cell": F.lit(0), "slots": F.lit([0])}
        fallback_df = _compare_blocks(
            _blocks(
                incomplete_df.withColumns(single_cell),
                n_query_blocks,
                n_candidate_blocks,
            ),
            _blocks(
                candidates_df.withColumns(single_cell),
                n_candidate_blocks,
                n_query_blocks,
            ),
            k,
            hashing.dimensions,
        )
        neighbours_df = neighbours_df.join(complete_ids, "query_id").unionByName(
            fallback_df
        )
    return neighbours_df.select("query_id", "rank", "id", "score")


def measure_recall(
    vectors: Vectors,
    queries: Vectors,
    neighbours_df: DataFrame,
    k: int,
    *,
    sample_queries: int = 256,
) -> float:
    """Return recall@k of a `find_nearest_neighbours` result, or 1 if there are no true neighbours.

    Ground truth for at most `sample_queries` queries is computed by brute force. They are sampled
    from the opposite end of the hash order to the queries that `fit_hashing` was tuned on.
    """
    sample = (
        queries.rows.orderBy(F.xxhash64("id").desc(), "id")
        .limit(sample_queries)
        .toArrow()
    )
    if not len(sample):
        return 1.0
    exact_df = _find_exact_neighbours(
        vectors, sample, k, max(vectors.dimensions, queries.dimensions)
    )
    hits_df = flag_matching(
        exact_df, neighbours_df, ["query_id", "id"], "hit", are_distinct=True
    )
    return hits_df.selectExpr("coalesce(avg(int(hit)), 1d)").first()[0]
