"""Shared storage utilities: scratch tables that survive executor loss, and atomic output writes.

Paths are resolved through the Hadoop FileSystem API, so any store that Spark can access works.
"""

import contextlib
import functools
import io
import posixpath
import tempfile
import uuid
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from pathlib import Path
from urllib.parse import quote
from weakref import WeakKeyDictionary

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme, so it resolves the same on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a `qualify_path` result, for use without a JVM."""
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob or literal path; raise ValueError if none match."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    if not (statuses := file_system.globStatus(hadoop_path)):
        raise ValueError(f"no such input: {pattern}")
    return sorted(status.getPath().toString() for status in statuses)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def _list_visible_entries(spark: SparkSession, folder: str) -> dict:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return {}
    entries = {
        status.getPath().getName(): status
        for status in file_system.listStatus(hadoop_path)
    }
    return {
        name: entries[name]
        for name in sorted(entries)
        if not name.startswith(("_", "."))
    }


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden entry names in a folder, or an empty list if it is missing."""
    return list(_list_visible_entries(spark, folder))


def list_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each entry listed by `list_names`."""
    return {
        name: status.getLen()
        for name, status in _list_visible_entries(spark, folder).items()
    }


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Return the number of row groups in a Parquet file, which caps its scan parallelism."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    _, hadoop_path = _resolve_hadoop_path(spark, path)
    file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with contextlib.closing(parquet.ParquetFileReader.open(file)) as reader:
        return reader.getRowGroups().size()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; raise FileExistsError if `target` already exists."""
    file_system, destination = _resolve_hadoop_path(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(target)
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], destination):
        raise OSError(f"could not rename {source} to {target}")


def _write_file(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with contextlib.closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a single new file."""
    _write_file(spark, path, text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file written by `write_text_file`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with contextlib.closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_atomically(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> str:
    """Create `path` atomically using `write`, unless it already exists, and return `path`.

    `write` targets a hidden staging path that is then renamed, so `path` is never partially
    written and retries are idempotent.
    """
    if not exists(spark, path):
        parent, name = posixpath.split(path.rstrip("/"))
        staging_path = posixpath.join(parent, "_attempts", f"{name}-{uuid.uuid4().hex}")
        write(staging_path)
        rename(spark, staging_path, path)
    return path


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


@functools.cache
def _create_scratch_root(spark: SparkSession) -> str:
    """Create a per-session scratch folder that is deleted when the application exits."""
    root = posixpath.join(_get_shared_folder(spark), f"plotveil-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_hadoop_path(spark, root)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return root


@functools.cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, for sessions started without `--py-files`."""
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{_create_scratch_root(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    _write_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under `spark.checkpoint.dir`.

    What is written there lasts to the end of the enclosing `scratch_scope` or of the application.
    """
    return f"{_scope_folder.get() or _create_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Redirect the block's scratch data to a new folder, and delete that folder on exit."""
    folder = new_scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _table_folders[table] = path
    return table


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table
    supports column pruning and gives the planner accurate size statistics.
    """
    return _store(rows, new_scratch_path(rows.sparkSession, "table"))


def materialize_partitions(
    rows: DataFrame, partition_column: str
) -> dict[str, DataFrame]:
    """Materialize `rows` in a single pass, returning one table per value of `partition_column`.

    The column must hold low-cardinality strings that need no path escaping. Each table can be
    read and dropped independently. A value with no rows maps to an empty table.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession, "tables")
    rows.write.partitionBy(partition_column).parquet(path)
    tables = defaultdict(functools.partial(empty_table, spark, rows.schema))
    for name in list_names(spark, path):
        table = (
            spark.read.schema(rows.schema)
            .option("basePath", path)
            .parquet(f"{path}/{name}")
        )
        tables[name.partition("=")[2]] = table
        _table_folders[table] = f"{path}/{name}"
    return tables


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete its intermediate scratch data."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return _store(compute(), path)


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again; other DataFrames are ignored."""
    for table in tables:
        if folder := _table_folders.pop(table, None):
            file_system, hadoop_path = _resolve_hadoop_path(table.sparkSession, folder)
            file_system.delete(hadoop_path, True)


def materialize_with_metrics(rows: DataFrame, *aggregates: str) -> tuple:
    """Return the materialized table followed by numeric SQL aggregates observed during the write."""
    observation = Observation()
    metric_columns = [F.expr(aggregate).alias(aggregate) for aggregate in aggregates]
    table = materialize(rows.observe(observation, *metric_columns))
    metrics = observation.get
    return table, *(metrics[aggregate] or 0 for aggregate in aggregates)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with `schema` that the optimizer recognizes as an empty relation."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)
