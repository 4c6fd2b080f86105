"""Tests for pivot-based search and codebook training against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from plotveil.llm.codebooks import (
    PivotedVectors,
    QuantiserConfig,
    compress,
    decompress,
    train_codebooks,
)
from plotveil.llm.pivots import (
    choose_pivots,
    find_nearest_entries,
    pivot_distances,
    integer_sqrt,
)
from tests.llm import brute_force
from tests.llm.support import (
    create_embeddings_df,
    conflicting_columns_preserved,
    get_physical_plan,
    add_conflicting_columns,
)
from tests.support.forum import to_sorted_tuples


def search(points, entries, pivots):
    return find_nearest_entries(
        points, pivot_distances(points, pivots), entries, pivots
    )


def test_integer_sqrt_rounds_down_exactly():
    values = [
        n * n + delta for n in (1, 2**26 + 1, 3_000_000_019) for delta in (-1, 0, 1)
    ]
    assert integer_sqrt(np.array(values)).tolist() == [math.isqrt(n) for n in values]


@pytest.mark.parametrize("spread", [1, 2, 40, 3000, 2**28])
@pytest.mark.parametrize(
    "width, n_entries, n_pivots", [(1, 9, 1), (2, 256, 4), (16, 100, 16)]
)
def test_pruned_search_matches_brute_force_including_ties(
    spread, width, n_entries, n_pivots
):
    rng = np.random.default_rng(spread)
    points, entries, pivots = (
        rng.integers(-spread, spread, (n, width)) for n in (700, n_entries, n_pivots)
    )
    result = search(points, entries, pivots)
    _, expected = brute_force.k_means(points.tolist(), entries.tolist(), 0)
    assert list(zip(result.entry, result.distance)) == expected


def test_search_prunes_most_entries_on_low_rank_data():
    rng = np.random.default_rng(0)
    points = (300 * rng.normal(size=(2256, 3)) @ rng.normal(size=(3, 16))).astype(int)
    result = search(points[256:], points[:256], choose_pivots(points[:256], 16))
    assert result.n_measured.mean() < 3


@pytest.mark.parametrize(
    "quantiser", [QuantiserConfig(n_entries=20), QuantiserConfig(2, 256, 1, n_pivots=3)]
)
def test_codes_match_reference_k_means_per_subspace(spark, quantiser):
    vectors = np.random.default_rng(1).normal(size=(400, 8))
    vectors[::3] = vectors[0]
    points = [
        brute_force.quantize_vector(vector, quantiser.scale) for vector in vectors
    ]
    expected = brute_force.product_quantize(
        points, quantiser.n_parts, quantiser.n_entries, 3
    )

    df = create_embeddings_df(spark, enumerate(vectors.tolist())).repartition(3)
    pivoted = PivotedVectors.of(df, quantiser)
    codebooks = train_codebooks(pivoted, 3)
    encoded_df = compress(pivoted, codebooks)
    assert "Exchange" not in get_physical_plan(encoded_df)
    encoded_df = encoded_df.withColumn(
        "restored", decompress(F.col("code"), codebooks, quantiser)
    )
    rows = sorted(encoded_df.collect())
    assert (codebooks.tolist(), [(row.code, row.error) for row in rows]) == expected
    for row, point in zip(rows, points, strict=True):
        restored = brute_force.quantize_vector(row.restored, quantiser.scale)
        assert sum((a - b) ** 2 for a, b in zip(restored, point)) == row.error


def test_drops_invalid_vectors_pads_short_ones_and_preserves_columns(spark):
    rows = [(None, [7.0]), (5, [1.0, 2.0, -2.5]), (5, [1.0, 2.0, -2.5]), (6, [])]
    rows += enumerate([None, [None, 1.0], [math.nan] * 9, [1.0, math.inf]])
    df = add_conflicting_columns(
        create_embeddings_df(spark, rows), "code", "to_pivots", "found"
    )
    pivoted = PivotedVectors.of(df, QuantiserConfig(n_parts=2, scale=1))
    codebooks = train_codebooks(pivoted, 2)
    assert codebooks.tolist() == [
        [[1, 2], [1, 2], [0, 0], [7, 0]],
        [[-3, 0], [-3, 0], [0, 0], [0, 0]],
    ]
    encoded_df = compress(pivoted, codebooks)
    assert conflicting_columns_preserved(encoded_df.collect())
    assert to_sorted_tuples(encoded_df, "vec_id", "code", "error", "to_pivots") == [
        (None, b"\3\2", 0, "mine"),
        (5, b"\0\0", 0, "mine"),
        (5, b"\0\0", 0, "mine"),
        (6, b"\2\2", 0, "mine"),
    ]
    assert encoded_df.select(
        decompress(F.lit(None).cast("binary"), codebooks)
    ).first() == (None,)


def test_empty_input_yields_empty_codebooks(spark):
    pivoted = PivotedVectors.of(create_embeddings_df(spark, []))
    codebooks = train_codebooks(pivoted, 2)
    assert codebooks.size == 0 and compress(pivoted, codebooks).isEmpty()
    with pytest.raises(ValueError):
        QuantiserConfig(n_entries=257)
