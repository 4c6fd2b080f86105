"""Tests for global ordering, quantiles and dataset splits."""

import math
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction

import pytest

from plotveil.operators import ordering, quantiles, splits
from tests.support.forum import parse_utc_timestamp, table, to_sorted_tuples


def _create_timestamped_df(spark, offsets_seconds):
    start = parse_utc_timestamp("2018-01-01")
    timestamps = (
        None if offset is None else start + timedelta(seconds=offset)
        for offset in offsets_seconds
    )
    return table(spark, enumerate(timestamps), "id long, created timestamp")


def test_row_numbers_are_consecutive_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    base_df = _create_timestamped_df(
        spark, [None, *random.Random(0).choices(range(100), k=300), None]
    )
    df = base_df.union(base_df.filter("id < 100"))
    numbered = to_sorted_tuples(
        ordering.number_chronologically(df), "seq", "created", "id"
    )
    assert numbered == [
        (seq, *row) for seq, row in enumerate(to_sorted_tuples(df, "created", "id"), 1)
    ]


def test_random_order_is_uniform_and_deterministic(spark):
    df = spark.range(3000).selectExpr("greatest(id, 999) AS id")
    shuffled = to_sorted_tuples(ordering.number_randomly(df))
    assert [seq for seq, _ in shuffled] == list(range(1, 3001))
    assert Counter(row_id for _, row_id in shuffled)[999] == 1000
    first_decile_ids = [row_id for _, row_id in shuffled[:300]]
    assert first_decile_ids.count(999) == pytest.approx(100, abs=30)
    assert sum(row_id >= 2000 for row_id in first_decile_ids) == pytest.approx(
        100, abs=30
    )
    assert to_sorted_tuples(ordering.number_randomly(df.repartition(3))) == shuffled


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    repeated_df = ordering.repeat_rows(
        spark.sql("SELECT 7 AS id, 1000001L AS times"), "times"
    )
    partition_ids_df = repeated_df.selectExpr("copy", "spark_partition_id() AS task")
    count, total, n_partitions = partition_ids_df.selectExpr(
        "count(1)", "sum(copy)", "count(DISTINCT task)"
    ).first()
    assert (count, total) == (1_000_001, sum(range(1_000_002)))
    assert n_partitions > 1 or spark.sparkContext.defaultParallelism == 1


def test_quantiles_are_exact_for_skewed_values(spark):
    rng = random.Random(0)
    values = [
        -(2**63),
        2**63 - 1,
        *[5] * 300,
        *(rng.getrandbits(n % 60) for n in range(700)),
    ]
    probabilities = [Fraction(n, 10) for n in (0, 3, 7, 8, 10)]
    df = table(spark, [(value,) for value in [*values, None]], "value long")
    assert quantiles.exact_quantiles(df, probabilities) == [
        sorted(values)[max(1, math.ceil(p * len(values))) - 1] for p in probabilities
    ]


def test_random_splits_match_ratios_and_assign_each_id_to_one_split(spark):
    df = spark.range(20_000).selectExpr("id DIV 2 AS id")
    sizes = Counter(
        split for _, split in set(to_sorted_tuples(splits.split_randomly(df)))
    )
    assert sizes.total() == 10_000
    assert sizes == pytest.approx({"train": 7000, "dev": 1000, "test": 2000}, abs=150)


@pytest.mark.parametrize(
    ("seconds", "expected"),
    [
        (range(10), "train " * 7 + "dev test test"),
        ([None, *range(6), 6, 6, 6, 7], "train " * 10 + "test"),
        ([None, None], "train train"),
    ],
)
def test_temporal_splits_assign_ties_and_nulls_to_earlier_split(
    spark, seconds, expected
):
    actual = to_sorted_tuples(
        splits.split_by_time(_create_timestamped_df(spark, seconds)), "id", "split"
    )
    assert [split for _, split in actual] == expected.split()


def test_approximate_temporal_splits_are_within_tolerance_and_disjoint(spark):
    df = spark.range(100_000).selectExpr("id", "timestamp_seconds(id * id) AS created")
    by_split = splits.split_by_time_approx(df.repartition(8)).groupBy("split")
    min_ids = dict(to_sorted_tuples(by_split.min("id")))
    max_ids = dict(to_sorted_tuples(by_split.max("id")))
    assert max_ids == pytest.approx(
        {"train": 69_999, "dev": 79_999, "test": 99_999}, abs=20
    )
    assert min_ids == {
        "train": 0,
        "dev": max_ids["train"] + 1,
        "test": max_ids["dev"] + 1,
    }


def test_split_ratios_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive share"):
        splits.split_randomly(spark.range(1), {"train": 1, "test": 0})
