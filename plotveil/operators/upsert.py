"""Upserts newly fetched comments into the stored comments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotveil import schemas
from plotveil.operators.labels import with_label

_CONTENT_COLUMNS = [
    name for name in schemas.COMMENT.names if name not in ("id", "contains_spoiler")
]


def upsert_comments(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return the current row for each id, with a recomputed label and the merge `action`.

    The fetched row with the highest `line_id` takes precedence. Ids that were not fetched keep the
    stored row with the highest score, with ties broken by the greatest text. The action is
    'inserted', 'updated' or 'kept'. No id is deleted, and the merge is idempotent.
    """
    tie_breakers = [
        "score",
        "text",
        *(name for name in _CONTENT_COLUMNS if name not in ("score", "text")),
    ]
    versions = fetched.select("id", "line_id", *_CONTENT_COLUMNS).unionByName(
        stored.select("id", *_CONTENT_COLUMNS), allowMissingColumns=True
    )
    # Stored rows have a null `line_id`, which sorts lowest, so fetched rows take precedence.
    merged = versions.groupBy("id").agg(
        F.max(F.struct("line_id", *tie_breakers)).alias("winner"),
        F.bool_or(F.isnull("line_id")).alias("was_stored"),
    )
    current = merged.select("id", "winner.*", _merge_action().alias("action"))
    return with_label(current).select(*schemas.COMMENT.names, "action")


def _merge_action() -> Column:
    return (
        F.when(F.isnull("winner.line_id"), "kept")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
