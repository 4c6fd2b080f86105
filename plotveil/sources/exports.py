"""Readers for the JSON Lines comment exports written by collection runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotveil import schemas
from plotveil.functions.spoilers import has_span
from plotveil.functions.times import from_iso_timestamp
from plotveil.sources.dumps import UNLIMITED_FILE_AGE


def parse_created_timestamp(exports: DataFrame) -> DataFrame:
    """Parse the `created` string into a timestamp; invalid values become null."""
    return exports.withColumn("created", from_iso_timestamp("created"))


def read_exports(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read comments from one or more exports, matching fields by name; missing fields are null.

    Exports are written by jobs, so a malformed line fails the read instead of being skipped.
    """
    reader = spark.read.schema(schemas.EXPORT).option("mode", "FAILFAST")
    return parse_created_timestamp(reader.json(list(paths)))


def stream_exports(spark: SparkSession, landing_path: str) -> DataFrame:
    """Stream exports as they arrive in a landing folder, parsing them like `read_exports`."""
    options = {
        "mode": "FAILFAST",
        "recursiveFileLookup": "true",
        "maxFileAge": UNLIMITED_FILE_AGE,
    }
    reader = spark.readStream.schema(schemas.EXPORT).options(**options)
    return parse_created_timestamp(reader.json(landing_path))


def fill_missing_labels(comments: DataFrame) -> DataFrame:
    """Keep stored labels, derive missing ones from the markup and flag those as `relabelled`."""
    return comments.withColumns(
        {
            "contains_spoiler": F.coalesce("contains_spoiler", has_span("text")),
            "relabelled": F.isnull("contains_spoiler"),
        }
    )
