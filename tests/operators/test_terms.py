"""Tests for vocabularies, term counts and approximate aggregates, checked against exact counts."""

import random
from collections import Counter

import pytest

from plotveil.operators import terms
from plotveil.reports import estimates
from tests.support.forum import table, to_sorted_tuples


def test_capped_vocabulary_breaks_ties_lexicographically(spark):
    df = table(
        spark, [(1, "z Z z b"), (1, "z c"), (2, "a"), (3, " ")], "id long, text string"
    )
    vocabulary_df = terms.fit_vocabulary(df, max_terms=3)
    assert to_sorted_tuples(vocabulary_df) == [
        ("a", 1, 1, 1),
        ("b", 2, 1, 1),
        ("z", 0, 4, 2),
    ]
    counts_df = terms.count_terms(df, vocabulary_df)
    assert to_sorted_tuples(counts_df) == [(1, 0, 1), (1, 0, 3), (1, 2, 1), (2, 1, 1)]


def test_finds_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    rng = random.Random(0)
    words = [f"w{int(1e7 ** rng.random())}" for _ in range(300_000)]
    texts = [
        (" ".join(words[start : start + 50]),) for start in range(0, len(words), 50)
    ]
    estimated_counts = dict(
        to_sorted_tuples(
            terms.frequent_terms(table(spark, texts, "text string").repartition(3))
        )
    )
    exact_counts = Counter(words)
    max_error = len(words) / 2000
    assert {term for term, n in exact_counts.items() if n >= 2 * max_error} <= set(
        estimated_counts
    )
    assert all(
        abs(n - exact_counts[term]) <= max_error <= exact_counts[term]
        for term, n in estimated_counts.items()
    )


def test_frequent_terms_is_empty_for_blank_texts(spark):
    assert terms.frequent_terms(table(spark, [("",), (" ",)], "text string")).isEmpty()


def test_approximate_distinct_counts_are_within_tolerance(spark):
    df = spark.range(100_000).selectExpr(
        "timestamp_seconds(if(id < 10, 0, 40 * 86400)) AS created",
        "string(id % 30000) AS author",
        "id % 7 AS post_id",
        "if(id < 10, '', string(id)) AS text",
    )
    assert to_sorted_tuples(estimates.monthly_distinct_counts(df)) == [
        ("1970-01", 10, 10, 7, 1),
        (
            "1970-02",
            99_990,
            pytest.approx(30_000, rel=0.03),
            7,
            pytest.approx(99_990, rel=0.03),
        ),
        (
            "all",
            100_000,
            pytest.approx(30_000, rel=0.03),
            7,
            pytest.approx(99_991, rel=0.03),
        ),
    ]


def test_score_quantiles_are_observed_values_within_rank_tolerance(spark):
    df = spark.range(50_001).selectExpr(
        "'books' AS subreddit", "id = 0 AS contains_spoiler", "int(id * 2) AS score"
    )
    non_spoiler_row, spoiler_row = to_sorted_tuples(
        estimates.score_quantiles(df.repartition(8))
    )
    assert spoiler_row == ("books", True, 1, 0, 0, 0, 0)
    assert non_spoiler_row[2:] == pytest.approx(
        (50_000, 10_000, 50_000, 90_000, 99_000), abs=200
    )
    assert all(score % 2 == 0 for score in non_spoiler_row[3:])
