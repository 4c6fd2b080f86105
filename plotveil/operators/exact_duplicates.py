"""Find and remove rows whose text is an exact duplicate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotveil.functions.ids import content_hash
from plotveil.operators.joins import drop_matching
from plotveil.operators.ordering import repeat_rows
from plotveil.storage import materialize


def count_repeated_keys(keyed_df: DataFrame) -> DataFrame:
    """Return each `id` with a duplicated `text_key`, and its number of such rows as `n_rows`.

    Computed as the id's row count minus its globally unique keys. This avoids a skewed join on the
    text: even a text that fills a third of the table is aggregated to one row per map task.
    """
    unique_keys = (
        keyed_df.groupBy("text_key")
        .agg(F.count("*").alias("copies"), F.min("id").alias("id"))
        .filter("copies = 1")
    )
    deltas = keyed_df.selectExpr("id", "1 AS n").unionByName(
        unique_keys.selectExpr("id", "-1 AS n")
    )
    return deltas.groupBy("id").agg(F.sum("n").alias("n_rows")).filter("n_rows > 0")


def find_duplicate_ids(
    df: DataFrame, id_column: str = "id", text_column: str = "text"
) -> DataFrame:
    """Return each distinct `id` with a duplicated text, and its number of such rows as `n_rows`."""
    keyed_df = df.select(
        F.col(id_column).alias("id"), content_hash(text_column).alias("text_key")
    )
    return count_repeated_keys(keyed_df)


def expand_duplicate_ids(duplicate_counts: DataFrame) -> DataFrame:
    """Repeat each `id` from `find_duplicate_ids` once per row with a duplicated text."""
    return repeat_rows(duplicate_counts, "n_rows").select("id")


def duplicate_ids(
    df: DataFrame, id_column: str = "id", text_column: str = "text"
) -> DataFrame:
    """Return the `id` of every row with a duplicated text, including the first occurrence."""
    return expand_duplicate_ids(find_duplicate_ids(df, id_column, text_column))


def drop_all_duplicate_texts(
    df: DataFrame, id_column: str = "id", text_column: str = "text"
) -> DataFrame:
    """Drop all rows of every id that has a duplicated text, including the first occurrence.

    Duplicated texts are stock phrases, bot notices and spam rather than original content.
    Apply this before any filter, since filtering changes which texts count as duplicates.
    """
    # Materialize the ids so that their size is known. If it is small, `df` is not shuffled.
    ids_to_drop = materialize(
        find_duplicate_ids(df, id_column, text_column).select(
            F.col("id").alias(id_column)
        )
    )
    return drop_matching(df, ids_to_drop, id_column, are_distinct=True)


def deduplicate_keep_first(
    df: DataFrame,
    order_by: tuple[str, ...] = ("id", "created"),
    text_column: str = "text",
) -> DataFrame:
    """Keep the first row per text by `order_by`, adding the text's row count as `n_copies`."""
    other_columns = [name for name in df.columns if name not in order_by]
    first_rows = df.groupBy(content_hash(text_column)).agg(
        F.min(F.struct(*order_by, *other_columns)).alias("first"),
        F.count("*").alias("n_copies"),
    )
    return first_rows.select(*(f"first.{name}" for name in df.columns), "n_copies")
