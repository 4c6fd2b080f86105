"""Typed comments and posts as Parquet tables, partitioned by UTC month (`month=YYYY-MM`).

Records are partitioned by creation time, not by their source dump. Each partition can be read on
its own, and a filter on `month` prunes all other partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotveil import storage
from plotveil.functions.times import in_month, utc_month
from plotveil.sources.dumps import UNLIMITED_FILE_AGE
from plotveil.sources.records import RecordKind

MONTH_COLUMN = "month"


def add_month_column(records: DataFrame) -> DataFrame:
    """Add the `month` partition column."""
    return records.withColumn(MONTH_COLUMN, utc_month("created"))


def read_typed_records(
    spark: SparkSession,
    kind: RecordKind,
    folders: Sequence[str],
    month: str | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Read records from the given tables, optionally for one month, with extra string columns.

    Tables that aren't partitioned by month are also supported, but are filtered row by row.
    """
    schema = ", ".join(
        [
            kind.schema.toDDL(),
            *(f"{name} string" for name in (*extra_columns, MONTH_COLUMN)),
        ]
    )
    # Without this option, Spark rejects partitioned tables that have different root paths.
    reader = spark.read.schema(schema).option("ignoreInvalidPartitionPaths", "true")
    records = (
        reader.parquet(*folders) if folders else storage.empty_table(spark, schema)
    )
    if month is not None:
        partition_filter = F.isnull(MONTH_COLUMN) | (F.col(MONTH_COLUMN) == month)
        records = records.filter(partition_filter & in_month(F.col("created"), month))
    return records.drop(MONTH_COLUMN)


def stream_typed_records(
    spark: SparkSession, kind: RecordKind, pattern: str
) -> DataFrame:
    """Stream records from all existing and future tables that match a glob pattern."""
    options = {"recursiveFileLookup": "true", "maxFileAge": UNLIMITED_FILE_AGE}
    return spark.readStream.schema(kind.schema).options(**options).parquet(pattern)
