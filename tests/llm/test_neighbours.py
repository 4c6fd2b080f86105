"""Tests for cross-polytope LSH and nearest-neighbour recall against brute force."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from plotveil.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from plotveil.llm.frames import create_local_df
from plotveil.llm.neighbours import (
    Vectors,
    fit_hashing,
    measure_recall,
    find_nearest_neighbours,
)
from tests.llm import brute_force
from tests.llm.support import add_conflicting_columns


def create_vectors(spark, rows, where="true"):
    df = create_local_df(spark, rows, "vec_id long, embedding array<double>")
    return Vectors.of(add_conflicting_columns(df, "vector").filter(where))


def collect_neighbour_lists(neighbours_df):
    neighbours = defaultdict(list)
    for row in sorted(neighbours_df.collect()):
        neighbours[row.query_id].append(row.id)
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def inner_product_ratio(lsh, matrix):
    """Return the number of inner products needed to search all rows, as a fraction of brute force."""
    bucket_sizes = Counter(lsh.homes(matrix).ravel().tolist())
    return (
        sum(bucket_sizes[bucket] for bucket in lsh.probed(matrix).ravel().tolist())
        / len(matrix) ** 2
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
        / 4
    )
    assert hadamard_transform(np.eye(16)) == pytest.approx(matrix)


def test_probes_are_prefix_of_full_bucket_ranking():
    vectors = np.random.default_rng(0).normal(size=(50, 7))
    lsh = CrossPolytopeLSH(7, n_tables=3, n_rotations=2)
    all_buckets = lsh.buckets(vectors, lsh.n_buckets)
    assert all(
        sorted(buckets.ravel()) == list(range(3 * 256)) for buckets in all_buckets
    )
    for n in (1, 10):
        assert (lsh.buckets(vectors * 2.0**600, n) == all_buckets[:, :, :n]).all()


@pytest.mark.parametrize("spread, probed_share", [(0.1, 1 / 8), (10, 1 / 2)])
def test_recall_is_high_for_clustered_and_scattered_vectors(
    spark, spread, probed_share
):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(60, 24)).repeat(50, axis=0) + rng.normal(
        0, spread, (3000, 24)
    )
    vectors = dict(enumerate((matrix * rng.uniform(0.8, 1.2, (3000, 1))).tolist()))
    corpus = create_vectors(spark, vectors.items())
    queries = create_vectors(spark, vectors.items(), "vec_id % 9 = 0")
    lsh = fit_hashing(corpus, 10)
    neighbours_df = find_nearest_neighbours(corpus, queries, lsh, 10)
    actual = collect_neighbour_lists(neighbours_df)
    expected = brute_force.nearest(vectors, range(0, 3000, 9), 10)
    assert (
        np.mean([len(set(actual[q]) & set(ids)) / 10 for q, ids in expected.items()])
        >= 0.9
    )
    assert inner_product_ratio(lsh, np.array(list(vectors.values()))) <= probed_share
    for row in neighbours_df.collect():
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.id]), 1e-12
        )


@pytest.mark.parametrize("norm_spread, share", [(0.3, 0.5), (1, 0.15)])
def test_skewed_norms_need_fewer_inner_products_than_brute_force(
    spark, norm_spread, share
):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(5000, 64)) * rng.lognormal(0, norm_spread, (5000, 1))
    vectors = dict(enumerate(matrix.tolist()))
    corpus = create_vectors(spark, vectors.items())
    queries = create_vectors(spark, vectors.items(), "vec_id % 20 = 0")
    lsh = fit_hashing(corpus, 20)
    actual = collect_neighbour_lists(
        find_nearest_neighbours(corpus, queries, lsh, 20, block_rows=2000)
    )
    expected = brute_force.nearest(vectors, range(0, 5000, 20), 20)
    assert (
        np.mean([len(set(actual[q]) & set(ids)) / 20 for q, ids in expected.items()])
        >= 0.9
    )
    assert inner_product_ratio(lsh, matrix) < share


def test_measure_recall_matches_true_recall_for_low_recall_index(spark):
    vectors = dict(enumerate(np.random.default_rng(4).normal(size=(200, 4)).tolist()))
    corpus = create_vectors(spark, vectors.items())
    neighbours_df = find_nearest_neighbours(
        corpus, corpus, CrossPolytopeLSH(4, n_tables=1, n_probes=1), 5
    )
    actual = collect_neighbour_lists(neighbours_df)
    expected = brute_force.nearest(vectors, vectors, 5)
    recall = np.mean(
        [len(set(actual[q]) & set(ids)) / 5 for q, ids in expected.items()]
    )
    assert recall < 0.9 and measure_recall(
        corpus, corpus, neighbours_df, 5
    ) == pytest.approx(recall)
    empty_vectors = create_vectors(spark, [])
    assert measure_recall(corpus, empty_vectors, neighbours_df, 5) == 1
    assert measure_recall(empty_vectors, corpus, neighbours_df, 5) == 1


def test_blocked_search_handles_duplicates_and_breaks_ties_by_id(spark):
    matrix = np.random.default_rng(2).normal(size=(300, 5))
    matrix[::3] = 3 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    corpus = create_vectors(spark, vectors.items())
    exhaustive_lsh = CrossPolytopeLSH(5, n_tables=2, n_probes=16)
    neighbours_df = find_nearest_neighbours(
        corpus, corpus, exhaustive_lsh, 4, block_rows=40
    )
    assert collect_neighbour_lists(neighbours_df) == brute_force.nearest(
        vectors, vectors, 4
    )


def test_blocked_search_handles_near_duplicates(spark):
    matrix = np.random.default_rng(3).normal(size=(300, 5))
    matrix[::3] = 3 + matrix[::3] / 1000
    vectors = dict(enumerate(matrix.tolist()))
    corpus = create_vectors(spark, vectors.items())
    exhaustive_lsh = CrossPolytopeLSH(5, n_tables=2, n_probes=16)
    neighbours_df = find_nearest_neighbours(
        corpus, corpus, exhaustive_lsh, 4, block_rows=40
    )
    assert collect_neighbour_lists(neighbours_df) == brute_force.nearest(
        vectors, vectors, 4
    )


def test_search_handles_many_duplicates_without_pairwise_comparison(spark):
    n = 100_000
    corpus = Vectors.of(
        spark.range(n).selectExpr("id AS vec_id", "array(1d, 2d) AS embedding")
    )
    neighbours_df = find_nearest_neighbours(
        corpus, corpus, CrossPolytopeLSH(2, n_tables=1, n_probes=1), 2
    )
    counts = sorted(neighbours_df.groupBy("rank", "id").count().collect())
    assert counts == [(1, 0, n - 1), (1, 1, 1), (2, 1, n - 2), (2, 2, 2)]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    nan, inf = float("nan"), float("inf")
    invalid_rows = [
        (4, None),
        (5, []),
        (6, [0, 0]),
        (7, [1, None]),
        (8, [nan, 1]),
        (9, [1, -inf]),
    ]
    invalid_rows.append((None, [1, 1]))
    corpus = create_vectors(
        spark,
        [(1, [1, 0]), (1, [1, 0]), (2, [-1]), (3, [0, 1]), (3, [2, 1]), *invalid_rows],
    )
    for lsh in (fit_hashing(corpus, 20), CrossPolytopeLSH(2, n_tables=1, n_probes=1)):
        neighbours_df = find_nearest_neighbours(corpus, corpus, lsh, 20)
        assert collect_neighbour_lists(neighbours_df) == {
            1: [3, 2],
            2: [1, 3],
            3: [1, 2],
        }


@pytest.mark.parametrize(
    "rows, where", [([], "true"), ([(1, [1])], "true"), ([(1, [1])], "false")]
)
def test_result_is_empty_without_candidates_or_queries(spark, rows, where):
    corpus = create_vectors(spark, rows)
    queries = create_vectors(spark, rows, where)
    assert (
        find_nearest_neighbours(corpus, queries, fit_hashing(corpus, 3), 3).count() == 0
    )
