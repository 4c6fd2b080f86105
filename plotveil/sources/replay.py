"""Writes a snapshot's tables back to their source file formats, so that jobs can be rerun on them.

No rows are modified or dropped. Files are written to the session's scratch folder.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotveil import storage
from plotveil.sources.dumps import stream_dump_lines
from plotveil.sources.records import RecordKind
from plotveil.sources.snapshot import Snapshot

NUM_BATCHES = 2


def write_dump_folder(snapshot: Snapshot, kind: RecordKind) -> str:
    """Write the snapshot's dumps of one kind as text files and return the folder path."""
    path = storage.new_scratch_path(snapshot.spark, kind.name)
    lines = snapshot.dump_lines(kind, spread=False).select("file_name", "line")
    lines.write.partitionBy("file_name").text(path)
    return path


def export_folders(snapshot: Snapshot) -> list[str]:
    """Write each export in the snapshot to its own JSON Lines folder and return the paths."""
    path = storage.new_scratch_path(snapshot.spark, "exports")
    snapshot.table("exported_comments").write.partitionBy("export_name").json(path)
    return [f"{path}/{name}" for name in storage.list_names(snapshot.spark, path)]


def write_allowlist_file(snapshot: Snapshot) -> str:
    """Write the snapshot's allowlist as text and return the path."""
    path = storage.new_scratch_path(snapshot.spark, "allowlist")
    snapshot.table("allowlist").select("line").write.text(path)
    return path


@dataclass(frozen=True)
class Feed:
    """A `stream` that reads the `landing` folder, with its pending files staged in `waiting`."""

    stream: DataFrame
    landing: str
    waiting: str

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Feed":
        """Return a copy of this feed with `func` applied to its stream."""
        return Feed(func(self.stream), self.landing, self.waiting)


def _create_feed_folders(spark: SparkSession) -> tuple[str, str]:
    landing_path = storage.new_scratch_path(spark, "landing")
    storage.make_folder(spark, landing_path)
    return landing_path, storage.new_scratch_path(spark, "waiting")


def _assign_batch(key_column: str | None) -> Column:
    key = F.monotonically_increasing_id() if key_column is None else key_column
    return F.pmod(F.xxhash64(key), NUM_BATCHES)


def create_dump_feed(
    snapshot: Snapshot,
    kind: RecordKind,
    read_stream: Callable[[SparkSession, str], DataFrame] = stream_dump_lines,
) -> Feed:
    """Create a feed of the snapshot's dumps of one kind, assigning each dump to a batch by hash."""
    landing_path, staging_path = _create_feed_folders(snapshot.spark)
    lines = snapshot.dump_lines(kind, spread=False).select("file_name", "line")
    lines = lines.withColumn("delivery", _assign_batch("file_name"))
    lines.write.partitionBy("delivery", "file_name").text(staging_path)
    return Feed(read_stream(snapshot.spark, landing_path), landing_path, staging_path)


def create_row_feed(df: DataFrame, together_by: str | None = None) -> Feed:
    """Create a feed of typed rows, hashed into batches per row or by the `together_by` column."""
    spark = df.sparkSession
    landing_path, staging_path = _create_feed_folders(spark)
    batched = df.withColumn("delivery", _assign_batch(together_by))
    batched.write.partitionBy("delivery").parquet(staging_path)
    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", "true")
    return Feed(reader.parquet(landing_path), landing_path, staging_path)


def replay_batches(*feeds: Feed) -> Iterator[int]:
    """Move staged files to each feed's landing folder batch by batch, yielding each batch ID."""
    for batch_id in range(NUM_BATCHES):
        for feed in feeds:
            spark = feed.stream.sparkSession
            source = f"{feed.waiting}/delivery={batch_id}"
            if storage.exists(spark, source):
                storage.rename(spark, source, f"{feed.landing}/{batch_id}")
        yield batch_id
