"""Assigns rows to the train, dev and test splits without sorting or shuffling them."""

import itertools
from collections.abc import Mapping, Sequence
from fractions import Fraction
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotveil.functions.ids import deterministic_uniform
from plotveil.operators.quantiles import exact_quantiles

# Fraction of the data assigned to each split, in split order.
SPLIT_SHARES = MappingProxyType({"train": 0.7, "dev": 0.1, "test": 0.2})
SPLIT_SEED = 1


def _cumulative_shares(shares: Mapping[str, float]) -> list[Fraction]:
    """Return the exact cumulative fraction of the data at the end of each split except the last."""
    *cumulative, total = itertools.accumulate(
        Fraction(str(share)) for share in shares.values()
    )
    if not cumulative or min(shares.values()) <= 0:
        raise ValueError("a split needs two or more parts, each with a positive share")
    return [share / total for share in cumulative]


def _assign_split(
    value: Column, cutoffs: Sequence[float | None], names: Sequence[str]
) -> Column:
    """Return the first split whose cutoff `value` does not exceed; nulls go to the first split."""
    split = F.lit(names[0])
    for cutoff, name in zip(cutoffs, names[1:], strict=True):
        split = F.when(value > F.lit(cutoff), name).otherwise(split)
    return split


def split_randomly(
    df: DataFrame, shares: Mapping[str, float] = SPLIT_SHARES, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a random `split` column, keyed on `id` so versions of a comment can't leak across splits."""
    cutoffs = [float(share) for share in _cumulative_shares(shares)]
    return df.withColumn(
        "split", _assign_split(deterministic_uniform(seed, "id"), cutoffs, list(shares))
    )


def split_by_time(
    df: DataFrame, shares: Mapping[str, float] = SPLIT_SHARES
) -> DataFrame:
    """Add a chronological `split` column based on `created`, so models are tested on later data.

    Rows exactly at a cutoff go to the earlier split, and rows with a null timestamp to the first.
    """
    micros = F.unix_micros("created")
    cutoffs = exact_quantiles(df.select(micros), _cumulative_shares(shares))
    return df.withColumn("split", _assign_split(micros, cutoffs, list(shares)))


def split_by_time_approx(
    df: DataFrame,
    shares: Mapping[str, float] = SPLIT_SHARES,
    relative_error: float = 0.0001,
) -> DataFrame:
    """Approximate `split_by_time` in one pass; a cutoff may be off by `relative_error` of the rows."""
    micros = F.unix_micros("created")
    probabilities = [float(share) for share in _cumulative_shares(shares)]
    cutoffs = df.agg(
        F.percentile_approx(micros, probabilities, round(1 / relative_error))
    ).first()[0]
    return df.withColumn(
        "split",
        _assign_split(micros, cutoffs or [None] * len(probabilities), list(shares)),
    )
