"""Tests for k-means on dictionary-encoded vectors against reference k-means on raw vectors."""

import math
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from plotveil.llm import clustering
from plotveil.llm.clustering import (
    EncodedVectors,
    EncodingConfig,
    Segment,
    assign_clusters,
    describe_clusters,
    refine_centroids,
    init_centroids,
)
from tests.llm import brute_force
from tests.llm.support import create_embeddings_df, add_conflicting_columns
from tests.support.forum import to_sorted_tuples


def fit_and_assign_clusters(df, encoding, n_clusters, n_iterations=3):
    vectors = EncodedVectors.of(df, encoding)
    centroids = refine_centroids(
        vectors, init_centroids(vectors, n_clusters), n_iterations
    )
    return centroids, assign_clusters(vectors, centroids)


@pytest.mark.parametrize("block_width", [1, 2, 3, 9])
def test_segment_serialization_round_trip(block_width):
    vectors = np.random.default_rng(0).choice([-(2**28), -1, 0, 7, 2**28], (500, 7))
    blocks = EncodingConfig(7, block_width=block_width).blocks
    ids = pa.array([None, *range(499)])
    (segment,) = Segment.read([Segment.encode(ids, vectors, blocks).row()], blocks)
    assert segment.ids == ids and (segment.vectors() == vectors).all()
    assert [len(dictionary) for dictionary in segment.dictionaries] == [
        len(np.unique(vectors[:, block], axis=0)) for block in blocks
    ]


def test_computes_distances_once_per_distinct_subvector(monkeypatch):
    vectors = np.random.default_rng(1).integers(0, 3, (2000, 6))
    batch_sizes = []
    original_squared_distances = clustering.squared_distances
    monkeypatch.setattr(
        clustering,
        "squared_distances",
        lambda a, b: batch_sizes.append(len(a)) or original_squared_distances(a, b),
    )
    Segment.encode(pa.array(range(2000)), vectors, EncodingConfig(6).blocks).nearest(
        vectors[:40]
    )
    assert batch_sizes == [9, 9, 9]


@pytest.mark.parametrize(
    "encoding, n_clusters",
    [
        (EncodingConfig(5), 7),
        (EncodingConfig(5, scale=1, block_width=3, segment_rows=16), 70),
    ],
    ids=["fine", "coarse with many ties"],
)
def test_clusters_match_reference_k_means(spark, encoding, n_clusters):
    vectors = np.random.default_rng(2).normal(size=(300, 5))
    vectors[::3] = vectors[0]
    ids = sorted(range(300), key=lambda vec_id: sha256(b"0:%d" % vec_id).hexdigest())
    points = [
        brute_force.quantize_vector(vectors[vec_id], encoding.scale) for vec_id in ids
    ]
    expected_centroids, expected = brute_force.k_means(points, points[:n_clusters], 3)

    df = create_embeddings_df(spark, enumerate(vectors.tolist())).repartition(3)
    centroids, assignments_df = fit_and_assign_clusters(df, encoding, n_clusters)
    assert centroids.tolist() == expected_centroids
    assert to_sorted_tuples(assignments_df) == sorted(
        (vec_id, *assignment) for vec_id, assignment in zip(ids, expected)
    )


def test_handles_invalid_vectors_and_fewer_rows_than_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [0.0, -math.inf],
    ]
    rows = [
        (1, [0.0, 0.0]),
        (1, [0.0, 0.0]),
        (None, [-0.5, 9.0]),
        *enumerate(invalid_vectors, 2),
    ]
    df = add_conflicting_columns(create_embeddings_df(spark, rows), "vector", "cluster")
    centroids, assignments_df = fit_and_assign_clusters(
        df, EncodingConfig(2, scale=1), 40
    )
    assert to_sorted_tuples(assignments_df) == [(None, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert to_sorted_tuples(
        describe_clusters(assignments_df, centroids), "cluster", "centroid", "n_vectors"
    ) == [
        (0, [0, 0], 2),
        (1, [0, 0], 0),
        (2, [-1, 9], 1),
    ]


def test_handles_large_components_exactly_and_rejects_out_of_range(spark):
    large = 2**30 - 1
    df = create_embeddings_df(spark, [(1, [large, -large]), (2, [-large, large - 1])])
    centroids, assignments_df = fit_and_assign_clusters(
        df, EncodingConfig(2, scale=1), 1
    )
    assert centroids.tolist() == [[0, -1]]
    assert to_sorted_tuples(assignments_df, "distance") == [
        (large**2 + (large - 1) ** 2,),
        (2 * large**2,),
    ]
    with pytest.raises(PythonException, match="components must lie within"):
        EncodedVectors.of(df, EncodingConfig(2, scale=2))


def test_empty_input_produces_no_clusters(spark):
    centroids, assignments_df = fit_and_assign_clusters(
        create_embeddings_df(spark, []), EncodingConfig(4), 3
    )
    assert centroids.shape == (0, 4)
    assert (
        assignments_df.isEmpty()
        and describe_clusters(assignments_df, centroids).isEmpty()
    )
