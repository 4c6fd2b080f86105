"""Many-to-one joins that tolerate skewed join keys.

No broadcast hints are used. Spark broadcasts a side if it is small enough, and otherwise splits
skewed shuffle partitions across tasks.
"""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MATCHED_COLUMN = "_matched"


def _as_column_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _hide_partitioning(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows unchanged, but hide their partitioning by `keys` from the planner.

    Spark applies its skew join optimization only if both sides come directly from a shuffle and
    no later operator relies on that shuffle. An aggregation on the join key, before or after the
    join, would share the join's shuffle and leave the hot key in a single task.
    """
    return rows.withColumns({key: F.greatest(key, key) for key in keys})


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Append the columns of `lookup_df`, which must be unique per key; `how` is inner or left."""
    keys = _as_column_list(on)
    joined = rows.join(_hide_partitioning(lookup_df, keys), keys, how)
    lookup_columns = [name for name in lookup_df.columns if name not in keys]
    return _hide_partitioning(joined, keys).select(*rows.columns, *lookup_columns)


def _build_key_table(
    keys: DataFrame, on: str | Sequence[str], are_distinct: bool
) -> DataFrame:
    key_table = keys.select(*_as_column_list(on))
    return key_table if are_distinct else key_table.distinct()


def keep_matching(
    rows: DataFrame,
    keys: DataFrame,
    on: str | Sequence[str],
    are_distinct: bool = False,
) -> DataFrame:
    """Return the rows whose key occurs in `keys`. Set `are_distinct` to skip deduplicating `keys`.

    Avoids a semi join because the optimizer pushes those below projections, which would shuffle
    full texts when only a label derived from them is needed.
    """
    return lookup_join(rows, _build_key_table(keys, on, are_distinct), on)


def flag_matching(
    rows: DataFrame,
    keys: DataFrame,
    on: str | Sequence[str],
    flag_column: str,
    are_distinct: bool = False,
) -> DataFrame:
    """Add a boolean `flag_column` indicating whether the row's key occurs in `keys`."""
    key_table = _build_key_table(keys, on, are_distinct).withColumn(
        flag_column, F.lit(True)
    )
    return lookup_join(rows, key_table, on, "left").withColumn(
        flag_column, F.isnotnull(flag_column)
    )


def drop_matching(
    rows: DataFrame,
    keys: DataFrame,
    on: str | Sequence[str],
    are_distinct: bool = False,
) -> DataFrame:
    """Return the rows whose key does not occur in `keys`."""
    flagged = flag_matching(rows, keys, on, _MATCHED_COLUMN, are_distinct)
    return flagged.filter(f"NOT {_MATCHED_COLUMN}").drop(_MATCHED_COLUMN)


def keep_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return rows with a duplicate key. Avoids a window, which would put a hot key in one task."""
    return lookup_join(
        rows, rows.groupBy(key).count().filter("count > 1").select(key), key
    )


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by name, optionally filling missing columns with null."""
    return functools.reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)
