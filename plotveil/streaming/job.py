"""Common streaming job infrastructure: folder layout, checkpointing and exactly-once output."""

import abc
import contextlib
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from plotveil import storage

# Records can be months late and none may be dropped, so there is no watermark to expire state.
# RocksDB keeps this unbounded state on disk instead of on the executor heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_POLL_SECONDS = 5

# Spark config is session-wide, so jobs must start one at a time.
_start_lock = threading.Lock()


class BatchLog:
    """Append-only tables with one atomically committed folder per micro-batch.

    Spark may replay the last batch after a restart. A batch whose folder exists is skipped, and an
    uncommitted batch has no visible output, so every batch takes effect exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return storage.exists(self.spark, f"{self.folder}/batch={batch_id}")

    def commit(self, batch_id: int, write_batch: Callable[[str], None]) -> None:
        """Atomically commit the folder written by `write_batch`, with one subfolder per table."""
        with storage.scratch_scope(self.spark):
            storage.write_atomically(
                self.spark, f"{self.folder}/batch={batch_id}", write_batch
            )

    def folders(self, table: str) -> list[str]:
        """Return the path of `table` in each committed batch, oldest first."""
        batches = sorted(storage.list_names(self.spark, self.folder), key=len)
        return [f"{self.folder}/{batch}/{table}" for batch in batches]

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """Read a table across all committed batches."""
        return self._read_with_batch(table, schema).drop("batch")

    def latest(self, table: str, schema: str, key_columns: Sequence[str]) -> DataFrame:
        """Return the latest committed row for each key in a table of updates."""
        updates = self._read_with_batch(table, schema)
        latest_row = F.max_by(F.struct(*updates.drop("batch").columns), "batch").alias(
            "row"
        )
        return updates.groupBy(*key_columns).agg(latest_row).select("row.*")

    def _read_with_batch(self, table: str, schema: StructType | str) -> DataFrame:
        folders = self.folders(table)
        if not folders:
            return storage.empty_table(self.spark, schema).withColumn("batch", F.lit(0))
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*folders)
        )


@dataclass(frozen=True)
class CompactedTable:
    """A `BatchLog` table that is compacted and sorted by `key` for lookups from later batches.

    Every second batch also rewrites the rows of the previous batch, every fourth those of the
    previous three, and so on. The rows of n batches therefore span at most log2(n) + 1 folders, and
    a filter on the key skips most of the data in each.
    """

    log: BatchLog
    table: str
    schema: str
    key: str

    def _since(self, start: int, folders: list[str]) -> DataFrame:
        active_folders, end = [], len(folders)
        while end > start:
            active_folders.append(folders[end - 1])
            end &= end - 1
        if not active_folders:
            return storage.empty_table(self.log.spark, self.schema)
        return self.log.spark.read.schema(self.schema).parquet(*active_folders)

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self._since(0, self.log.folders(self.table))

    def add(self, batch_df: DataFrame, folder: str) -> None:
        """Write the current batch to its `folder`, merged with any batches due for compaction."""
        folders = self.log.folders(self.table)
        rows_to_compact = self._since(len(folders) & (len(folders) + 1), folders)
        merged = rows_to_compact.unionByName(batch_df.select(rows_to_compact.columns))
        merged.orderBy(self.key, *merged.columns).write.parquet(
            f"{folder}/{self.table}"
        )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate; if one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


@contextlib.contextmanager
def _apply_default_config(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    try:
        for key, value in defaults.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in defaults:
            spark.conf.unset(key)


class StreamJob(abc.ABC):
    """Base class for streaming jobs that store their checkpoint and results in `folder`.

    Restarting a job with the same folder resumes from its checkpoint.
    """

    # Spark config defaults applied during job startup, unless already set on the session.
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.log = BatchLog(spark, f"{folder}/batches")

    @abc.abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    @abc.abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Transform the input streams and return the writer for the job's sink."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job on its input streams.

        `interval` sets a processing-time trigger, such as "1 minute". Without it, the job processes
        all available data and then stops, which suits scheduled runs.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(*streams).trigger(**trigger)
        with _start_lock, _apply_default_config(self.spark, self.settings):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def _each_batch(
        self, stream: DataFrame, write_batch: Callable[[DataFrame, str], None]
    ) -> DataStreamWriter:
        """Build a sink that commits new or updated rows to the log via `write_batch(df, folder)`."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.log.has(batch_id):
                # Spark saves a replayed batch's state only if its rows are recomputed.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.log.commit(batch_id, lambda folder: write_batch(batch_df, folder))

        return stream.writeStream.outputMode("update").foreachBatch(commit_batch)

    def _store(self, batch_df: DataFrame, path: str | None = None) -> DataFrame:
        """Write a batch to `path` (default: scratch) and read it back outside the stream's session.

        That session disables adaptive query execution, which joins need to handle skewed keys.
        """
        path = path or storage.new_scratch_path(self.spark, "batch")
        batch_df.write.parquet(path)
        return self.spark.read.schema(batch_df.schema).parquet(path)
