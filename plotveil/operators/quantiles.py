"""Exact quantiles from histograms, without sorting the rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from plotveil.storage import materialize_with_metrics

# Each pass resolves this many more bits, so a histogram has about 2 ** 14 buckets per quantile.
_BITS_PER_PASS = 14


@dataclass(frozen=True)
class _Bracket:
    """A search interval: the target has 1-based `rank` among the values in [`low`, `high`]."""

    low: int
    high: int
    rank: int

    def narrowed(self, histogram: list[Row]) -> "_Bracket":
        rank = self.rank
        for bucket in histogram:
            if self.low <= bucket.low <= self.high:
                if rank <= bucket.n:
                    break
                rank -= bucket.n
        return _Bracket(bucket.low, bucket.high, rank)


def _histogram(values: DataFrame, *group_exprs: str) -> list[Row]:
    buckets = values.groupBy(*map(F.expr, group_exprs)).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("n"),
    )
    return sorted(buckets.collect(), key=lambda bucket: bucket.low)


def exact_quantiles(
    values: DataFrame, probabilities: Sequence[Fraction]
) -> list[int | None]:
    """Return the value at rank ceil(q * N) for each probability q.

    `values` has a single integer column with N non-null values. Each pass builds a finer histogram
    around the target ranks, until each target bucket holds one distinct value. Timestamps take two
    or three passes, regardless of their distribution.
    """
    values, low, high, n = materialize_with_metrics(
        values.toDF("value"), "min(value)", "max(value)", "count(value)"
    )
    if not n:
        return [None] * len(probabilities)
    brackets = [_Bracket(low, high, max(1, math.ceil(q * n))) for q in probabilities]
    while width := max(bracket.high - bracket.low for bracket in brackets):
        range_filters = [
            f"value BETWEEN {bracket.low} AND {bracket.high}" for bracket in brackets
        ]
        bucket_expr = (
            f"shiftright(value, {max(0, width.bit_length() - _BITS_PER_PASS)})"
        )
        histogram = _histogram(
            values.filter(" OR ".join(range_filters)), bucket_expr, *range_filters
        )
        brackets = [bracket.narrowed(histogram) for bracket in brackets]
    return [bracket.low for bracket in brackets]


def group_medians(
    df: DataFrame, group_columns: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the lower median of each integer measure per group, as `median_<measure>`.

    This is the value at rank ceil(n / 2). Only a group's distinct values and their counts are
    sorted, not its rows.
    """
    counts = df.unpivot(list(group_columns), list(measures), "measure", "value")
    counts = counts.groupBy(*group_columns, "measure", "value").count()
    window = Window.partitionBy(*group_columns, "measure")
    in_upper_half = F.sum("count").over(window.orderBy("value")) * 2 >= F.sum(
        "count"
    ).over(window)
    upper_half = counts.withColumn("in_upper_half", in_upper_half).filter(
        "in_upper_half"
    )
    medians = [
        F.min(F.when(F.col("measure") == name, F.col("value"))).alias(f"median_{name}")
        for name in measures
    ]
    return upper_half.groupBy(*group_columns).agg(*medians)
