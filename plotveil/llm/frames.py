"""DataFrame helpers shared by the operators: row keys, safe column naming and labelled sampling."""

import contextlib
import threading
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plotveil.operators.joins import union_all
from plotveil.storage import (
    materialize,
    materialize_partitions,
    materialize_with_metrics,
)

IDENTITY_COLUMNS = ["id", "version"]
NULL_ID = 2**63 - 1
MAX_CLASSES = 32
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = threading.Lock()


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the JVM can read it without Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextlib.contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, restoring the original setting when the last thread exits."""
    with _shuffle_cleanup_lock:
        n_threads, original_value = _shuffle_cleanup_state.get(
            spark, (0, spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        )
        _shuffle_cleanup_state[spark] = n_threads + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            n_threads, _ = _shuffle_cleanup_state.pop(spark)
            if n_threads > 1:
                _shuffle_cleanup_state[spark] = n_threads - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    """Run `materialize` and have Spark delete the step's shuffle files immediately afterwards.

    Otherwise the files remain until the next garbage collection, and a job with several
    shuffle-heavy steps needs enough local disk space for all of them at once.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def materialize_with_metrics_and_cleanup(df: DataFrame, *aggregates: str) -> tuple:
    """Run `materialize_with_metrics` with shuffle file cleanup; see `materialize_and_cleanup`."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_with_metrics(df, *aggregates)


def materialize_splits_and_cleanup(
    df: DataFrame, partition_by: str
) -> dict[str, DataFrame]:
    """Run `materialize_partitions` with shuffle file cleanup; see `materialize_and_cleanup`."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_partitions(df, partition_by)


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def to_utf8_bytes(name: str) -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return F.coalesce(named(name).cast("binary"), F.lit(b""))


def build_identity_columns(id_column: str, text_column: str) -> list[Column]:
    """Build the non-null `id` and `version` columns, a composite key that also orders documents.

    Null ids sort last. `version` is a hash that distinguishes different texts with the same id.
    """
    doc_id = named(id_column).cast("long")
    return [
        F.coalesce(doc_id, F.lit(NULL_ID)).alias("id"),
        F.xxhash64(doc_id, to_utf8_bytes(text_column)).alias("version"),
    ]


def nest_row(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with `extra_columns`."""
    return df.select(F.struct("*").alias("row"), *extra_columns)


def unnest_row(
    df: DataFrame, result_columns: dict[str, Column] | None = None
) -> DataFrame:
    """Reverse `nest_row` and add `result_columns`, replacing columns with the same names."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row").getField(name).alias(name) for name in names}
    columns |= {
        name.lower(): column.alias(name)
        for name, column in (result_columns or {}).items()
    }
    return df.select(*columns.values())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing columns with the same names."""
    nested_df = nest_row(df, struct.alias("result"))
    names = nested_df.schema["result"].dataType.names
    return unnest_row(
        nested_df, {name: F.col("result").getField(name) for name in names}
    )


@dataclass(frozen=True)
class LabelledSample:
    """Distinct texts (`text`, as bytes) with their `label`, and class sizes before sampling."""

    examples: DataFrame
    class_sizes: dict[int, int]


def sample_labelled(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_per_class: int,
    id_column: str,
    text_column: str,
) -> LabelledSample:
    """Take a stratified sample of up to `max_per_class` labelled texts per class, by id hash.

    The sampled ids are broadcast to avoid shuffling the corpus. Null ids and labels are ignored.
    An id or text with several labels gets the maximum label, and an id with several texts
    contributes the one that sorts first.
    """
    doc_id = named(id_column).alias("id")
    labels = labels.select(
        doc_id, named(label_column).cast("int").alias("label")
    ).dropna()
    labels = labels.groupBy("id").agg(F.max("label").alias("label"))
    class_sizes = dict(
        labels.groupBy("label")
        .count()
        .orderBy("label")
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"{label_column} has more than {MAX_CLASSES} classes")

    sample_key = F.pmod(F.xxhash64("id"), F.lit(2**52)) / 2**52
    # Pre-filter so that the top-N step only processes about twice as many rows as it keeps.
    class_samples = [
        labels.where(
            (F.col("label") == label) & (sample_key < 2 * max_per_class / size)
        )
        .orderBy(sample_key, "id")
        .limit(max_per_class)
        for label, size in class_sizes.items()
    ]
    texts_df = documents.select(doc_id, to_utf8_bytes(text_column).alias("text"))
    examples_df = (
        texts_df.join(F.broadcast(union_all(class_samples or [labels.limit(0)])), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    return LabelledSample(examples_df, class_sizes)
