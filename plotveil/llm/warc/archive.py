"""Spark jobs that write and read an archive: a directory containing `files/` and `manifest/`.

Records are sorted by URL and range-partitioned into shards. Range boundaries come from a hash-based
sample, so the output does not depend on how the input is partitioned. Payloads are shuffled once.
Planning and revisit records rely on payload digests rather than on the payloads themselves.

A task renames a file to its final name only once it is complete, and the manifest is committed last
and atomically. Readers only open files listed in the manifest, so orphaned files from failed tasks
are never read. Executors access the directory through Arrow file systems.
"""

import bisect
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plotveil import storage
from plotveil.llm.frames import (
    named,
    materialize_and_cleanup,
    materialize_with_metrics_and_cleanup,
    to_utf8_bytes,
)
from plotveil.llm.warc.files import read_file, write_shard
from plotveil.llm.warc.records import (
    Capture,
    parse_record,
    build_response_record,
    build_revisit_record,
)
from plotveil.operators.joins import lookup_join
from plotveil.operators.ordering import repeat_rows

MANIFEST_FIELDS = "file string, n_records long, n_bytes long, sha256 string"
RECORD_FIELDS = (
    "page_id long, url string, date string, record_id string, record_type string, payload binary,"
    " payload_bytes long, payload_digest string, refers_to long, refers_to_record string,"
    " file string, offset long"
)
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 16
_BATCH_BYTES = 1 << 22
_MIN_SHARD_BYTES = 1 << 24
_TARGET_SHARD_COUNT = 1024
# Pages compress about 4:1, so a shard of this size fills two files.
_SHARD_TO_FILE_SIZE_RATIO = 8
_MOST_REPEATED = 200_000


@dataclass(frozen=True)
class ArchiveLayout:
    """File size, sharding and deduplication settings for an archive.

    Files hold at most `file_bytes` compressed bytes. Each shard is written by one task. By default
    a shard fills about two files, or less if that would limit parallelism. `shard_bytes` overrides
    the payload size per shard, and `max_shards` caps the shard count in either case.
    Duplicate payloads of at least `min_revisit_bytes` are stored only once.
    """

    file_bytes: int = 1 << 28
    shard_bytes: int | None = None
    max_shards: int = 1 << 16
    min_revisit_bytes: int = 0

    def n_shards(self, n_bytes: int) -> int:
        """Return the number of shards to use for `n_bytes` of records."""
        target_bytes = max(n_bytes / _TARGET_SHARD_COUNT, _MIN_SHARD_BYTES)
        shard_bytes = self.shard_bytes or min(
            target_bytes, _SHARD_TO_FILE_SIZE_RATIO * self.file_bytes
        )
        return min(max(math.ceil(n_bytes / shard_bytes), 1), self.max_shards)


def _build_captures(
    pages: DataFrame,
    id_column: str,
    url_column: str,
    html_column: str,
    date_column: str | None,
) -> DataFrame:
    """Return each page's `capture`, `payload`, `digest` and a binary `key` for total ordering."""
    seconds = (
        F.coalesce(F.unix_seconds(named(date_column)), F.lit(0))
        if date_column
        else F.lit(0)
    )
    utc_timestamp = F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    date = F.regexp_replace(utc_timestamp.cast("string"), " (.*)", "T$1Z").alias("date")
    page_id = named(id_column).cast("long").alias("page_id")
    url = F.make_valid_utf8(named(url_column).cast("string")).alias("url")
    sortable_id = F.lpad(F.hex(F.col("capture.page_id").bitwiseXOR(-(2**63))), 16, "0")
    sort_key = F.concat_ws("\0", "capture.url", sortable_id, "capture.date", "digest")
    capture = F.struct(page_id, url, date).alias("capture")
    return (
        pages.select(capture, to_utf8_bytes(html_column).alias("payload"))
        .withColumn("digest", F.sha1("payload"))
        .withColumn("key", sort_key.cast("binary"))
    )


def _key_with_copy_number(copy_number: Column) -> Column:
    """Append the copy number to `key`, so that duplicate rows can be spread across shards."""
    return F.concat("key", F.unhex(F.lpad(F.hex(copy_number), 12, "0"))).alias("key")


def _plan_records(index: DataFrame, repeated: DataFrame) -> DataFrame:
    """Return one row per record, with `original` (revisits only) and estimated bytes as `weight`."""
    copy_counts = index.groupBy(index.columns).agg(F.count("*").alias("n_copies"))
    copy_counts = lookup_join(
        copy_counts, repeated.select("digest", "original"), "digest", "left"
    )
    original = F.expr("if(capture != original OR copy > 1, original, NULL)")
    weight = F.when(original.isNull(), F.col("size")).otherwise(0) + _HEADER_BYTES
    return repeat_rows(copy_counts, "n_copies").withColumns(
        {
            "key": _key_with_copy_number(F.col("copy")),
            "original": original,
            "weight": weight,
        }
    )


def _select_response_payloads(
    captures: DataFrame, repeated: DataFrame, has_repeated_originals: bool
) -> DataFrame:
    """Return the `key` and `payload` of each response record, plus a few leftover duplicates.

    The digests with the most duplicate bytes are broadcast, so that their duplicates are dropped
    before the shuffle. The remaining duplicates are few and are dropped after the shuffle.
    """
    top_duplicates = repeated.orderBy(F.desc("waste"), "digest").limit(_MOST_REPEATED)
    joined = captures.join(
        F.broadcast(top_duplicates.select("digest", "needed")), "digest", "left"
    )
    is_original = F.col("needed") == F.xxhash64("capture")
    columns = _key_with_copy_number(F.lit(1)), "payload"
    if not has_repeated_originals:
        return joined.where(F.isnull("needed") | is_original).select(*columns)
    distinct_originals = joined.where(is_original).select(*columns).distinct()
    return joined.where(F.isnull("needed")).select(*columns).union(distinct_originals)


def _range_partition_id(plan: DataFrame, n_bytes: int, n_shards: int) -> Column:
    """Return the range partition id of `key`. Partitions are roughly equal in bytes."""
    uniform_hash = F.pmod(F.xxhash64("key"), F.lit(2**52)) / 2**52
    sample_probability = F.col("weight") * (
        _SAMPLES_PER_SHARD * n_shards / max(n_bytes, 1)
    )
    sampled_keys = plan.where(uniform_hash < sample_probability).select("key")
    sample = sorted(row.key for row in sampled_keys.collect())
    boundaries = [
        sample[len(sample) * shard // n_shards]
        for shard in range(1, n_shards)
        if sample
    ]

    @F.arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect.bisect(boundaries, key) for key in keys.to_pylist()], "int32"
        )

    return assign_shard("key")


def _records(rows: Iterable[dict]) -> Iterator[tuple[bytes, str]]:
    """Yield the serialized record and date for each row from `_plan_records`.

    A separate payload row must precede the plan row that it belongs to.
    """
    payload = None
    for row in rows:
        if row["payload"] is not None:
            payload = row["payload"]
        if row["capture"]:
            capture = Capture(**row["capture"])
            copy_index = row["copy"] - 1
            if row["original"]:
                original = Capture(**row["original"])
                sha1 = bytes.fromhex(row["digest"])
                yield build_revisit_record(
                    capture, original, sha1, row["size"], copy_index
                ), capture.date
            else:
                yield build_response_record(capture, payload, copy_index), capture.date


def _sharded_rows(captures: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Union the plan and payload rows, partition them by `shard` and sort each partition."""
    captures = captures.withColumn("size", F.length("payload"))
    # Payloads below the revisit threshold stay inline in each of their plan rows.
    is_small = F.col("size") < layout.min_revisit_bytes
    index = storage.materialize(
        captures.withColumn("payload", F.when(is_small, F.col("payload")))
    )
    duplicates = (
        index.where(~is_small)
        .groupBy("digest")
        .agg(
            F.max("capture").alias("original"),
            F.xxhash64(F.max("capture")).alias("needed"),
            F.expr(f"(count(1) - 1) * (max(size) + {_HEADER_BYTES}L) AS waste"),
        )
    )
    duplicates = materialize_and_cleanup(duplicates.where("waste > 0"))
    plan, n_bytes, n_repeated_originals = materialize_with_metrics_and_cleanup(
        _plan_records(index, duplicates), "sum(weight)", "count_if(capture = original)"
    )
    n_shards = layout.n_shards(n_bytes)
    return (
        _select_response_payloads(
            captures.where(~is_small), duplicates, n_repeated_originals > 0
        )
        .unionByName(plan.drop("weight"), allowMissingColumns=True)
        .withColumn("shard", _range_partition_id(plan, n_bytes, n_shards))
        .repartitionById(n_shards, F.col("shard"))
        .sortWithinPartitions("key", "copy")
    )


def _write_files(captures: DataFrame, folder: str, layout: ArchiveLayout) -> DataFrame:
    """Return a lazy manifest DataFrame that writes the archive files when evaluated."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            for entry in write_shard(
                folder, shard, _records(shard_rows), layout.file_bytes
            ):
                yield pa.RecordBatch.from_pylist([entry])

    return _sharded_rows(captures, layout).mapInArrow(write_partition, MANIFEST_FIELDS)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a committed archive, with one `MANIFEST_FIELDS` row per file."""
    return spark.read.schema(MANIFEST_FIELDS).json(
        f"{folder}/manifest", mode="FAILFAST"
    )


def write_archive(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    date_column: str | None = None,
) -> DataFrame:
    """Write one record per row, unless `folder` has a committed archive, and return the manifest.

    Among pages with identical payloads, the one with the largest id becomes a response record and
    the rest become revisit records. Null ids sort lowest, and ties are broken by URL and date.
    A duplicate row becomes a revisit of its first copy.

    Null HTML is written as an empty payload, a null or missing date defaults to the Unix epoch, and
    null ids and URLs round-trip as null. Other columns are ignored. Empty input produces no files.
    """
    spark = pages.sparkSession

    def write_files_and_manifest(manifest_path: str) -> None:
        storage.make_folder(spark, f"{folder}/files")
        captures = _build_captures(
            pages, id_column, url_column, html_column, date_column
        )
        with storage.scratch_scope(spark):
            files_dir = storage.qualify_path(spark, f"{folder}/files")
            _write_files(captures, files_dir, layout).write.json(manifest_path)

    storage.write_atomically(spark, f"{folder}/manifest", write_files_and_manifest)
    return read_manifest(spark, folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive into one `RECORD_FIELDS` row per page, verifying all checksums and digests.

    Revisit records have a null `payload`, but carry the size and digest of the original payload.
    """
    schema = StructType.fromDDL(RECORD_FIELDS)
    files_dir = storage.qualify_path(spark, f"{folder}/files")
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for offset, record in read_file(files_dir, entry["file"], entry["sha256"]):
                if fields := parse_record(record):
                    rows.append(fields | {"file": entry["file"], "offset": offset})
                    n_bytes += len(record)
                if n_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    manifest = read_manifest(spark, folder)
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )
