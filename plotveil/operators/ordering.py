"""Global row numbering and per-group ranking without moving all rows to a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotveil.session import shuffle_partitions
from plotveil.storage import materialize

# `monotonically_increasing_id` uses this many low bits for the row position and the rest for the
# partition id.
_POSITION_BITS = 33

_COPIES_PER_RUN = 100_000


def number_rows(df: DataFrame, *order_by: Column | str, name: str = "seq") -> DataFrame:
    """Number the rows from 1 in the given order, which should not have large groups of ties.

    Range partitions are sorted and numbered in parallel. Only their row counts go to a single task.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("_range", F.shiftright("_place", _POSITION_BITS))
    rows_before = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = (
        indexed_df.groupBy("_range")
        .count()
        .select("_range", rows_before.alias("_offset"))
    )
    row_number = F.expr(f"_offset + _place - shiftleft(_range, {_POSITION_BITS}) + 1")
    # `offsets` is safe to broadcast: it has one row per shuffle partition.
    return indexed_df.join(F.broadcast(offsets), "_range").select(
        row_number.alias(name), *df.columns
    )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row by its positive `count_column` value, numbering the copies from 1 in `copy`.

    Most rows are exploded without a shuffle. Rows with very high counts are split into chunks and
    spread over a fixed number of partitions, since AQE would otherwise coalesce them as small.
    """
    low_count_df = df.filter(f"{count_column} <= {_COPIES_PER_RUN}").selectExpr(
        "*", "1L AS _first"
    )
    high_count_df = df.filter(f"{count_column} > {_COPIES_PER_RUN}")
    chunks = high_count_df.selectExpr(
        "*", f"explode(sequence(1L, {count_column}, {_COPIES_PER_RUN}L)) AS _first"
    )
    chunk_end = f"least(_first + {_COPIES_PER_RUN - 1}, {count_column})"
    return (
        low_count_df.union(
            chunks.repartition(shuffle_partitions(df.sparkSession), *chunks.columns)
        )
        .selectExpr("*", f"explode(sequence(_first, {chunk_end})) AS copy")
        .drop("_first", count_column)
    )


def _with_copy_number(df: DataFrame) -> DataFrame:
    """Number duplicate rows in `copy`, deterministically across task retries and input orders."""
    return repeat_rows(
        df.groupBy(*df.columns).agg(F.count("*").alias("_times")), "_times"
    )


def number_chronologically(df: DataFrame) -> DataFrame:
    """Number the rows from 1 in `seq`, ordered by `created` (nulls first), then by `id`."""
    tiebreakers = [name for name in df.columns if name not in ("created", "id")]
    return number_rows(
        _with_copy_number(df), "created", "id", *tiebreakers, "copy"
    ).drop("copy")


def number_randomly(df: DataFrame, seed: int = 1) -> DataFrame:
    """Number the rows from 1 in `seq`, in a random order that depends only on the seed."""
    unique_df = _with_copy_number(df)
    sort_key = F.xxhash64(F.lit(seed), *unique_df.columns)
    return number_rows(unique_df, sort_key, *unique_df.columns).drop("copy")


def top_n_per_group(
    df: DataFrame, group_column: str, *order_by: Column | str, n: int | None
) -> DataFrame:
    """Return the first `n` rows of each group (all if `n` is None), with a 1-based `rank`.

    Spark also applies limits of up to 1,000 before the shuffle, so a large group is not shuffled
    in full.
    """
    rank = F.row_number().over(Window.partitionBy(group_column).orderBy(*order_by))
    ranked = df.withColumn("rank", rank)
    return ranked if n is None else ranked.filter(F.col("rank") <= n)
