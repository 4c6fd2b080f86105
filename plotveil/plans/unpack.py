"""Decompresses downloads for collection, keeping one copy of each dump and reporting on every file.

Downloads are stored as `KIND/NAME.FORMAT`. Each dump is decompressed to the text file `KIND/NAME`,
which can then be read in parallel. The compressed files are not splittable, so each dump is
streamed by a single task in constant memory. Executors access both directories through PyArrow
file systems.

Dumps are written atomically and never overwritten. Downloads are never modified.
"""

import logging
import uuid
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from plotveil import schemas, storage
from plotveil.sources import sinks
from plotveil.sources.packings import (
    COMPRESSION_FORMATS,
    CorruptDownloadError,
    decompress_file,
)
from plotveil.sources.records import RECORD_KINDS

_log = logging.getLogger(__name__)

TAKEN = "taken"
SPARE = "spare"
BROKEN = "broken"
IGNORED = "ignored"
_BUFFER_BYTES = 1 << 20
_REPORT_SCHEMA = to_arrow_schema(schemas.DOWNLOAD)


def _open(path: str) -> pa.NativeFile:
    file_system, location = storage.resolve_arrow_path(path)
    return file_system.open_input_stream(location, None, _BUFFER_BYTES)


def _compute_size_and_checksum(
    chunks: Iterable[bytes], write: Callable[[bytes], object] = len
) -> dict[str, int]:
    """Return the total size and CRC32 checksum of `chunks`, passing each chunk to `write`."""
    n_bytes = checksum = 0
    for chunk in chunks:
        write(chunk)
        n_bytes = n_bytes + len(chunk)
        checksum = zlib.crc32(chunk, checksum)
    return {"unpacked_bytes": n_bytes, "crc32": checksum}


def _write_atomically(chunks: Iterable[bytes], path: str) -> dict[str, int]:
    """Write `chunks` to a hidden temporary file and rename it to `path` on success."""
    file_system, location = storage.resolve_arrow_path(path)
    temp_path = f"{location.rpartition('/')[0]}/.{uuid.uuid4().hex}.unpacking"
    stream = file_system.open_output_stream(temp_path, None, _BUFFER_BYTES)
    try:
        with stream:
            stats = _compute_size_and_checksum(chunks, stream.write)
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, location)
    return stats


def _checksum_stored_file(path: str) -> dict[str, int] | None:
    file_system, location = storage.resolve_arrow_path(path)
    if file_system.get_file_info(location).type == FileType.NotFound:
        return None
    with _open(path) as file:
        return _compute_size_and_checksum(iter(partial(file.read, _BUFFER_BYTES), b""))


def _verify_and_unpack_dump(
    files: list[dict], download_root: str, dump_root: str
) -> Iterator[dict]:
    """Verify each file of a dump, preferred compression format first, and unpack the first valid one.

    If the dump already exists, the first file with a matching size and checksum is marked `TAKEN`.
    """
    target = f"{dump_root}/{files[0]['kind']}/{files[0]['file_name']}"
    stored_stats = _checksum_stored_file(target)
    has_match = False
    for file in sorted(
        files, key=lambda f: COMPRESSION_FORMATS.index(f["packing"]), reverse=True
    ):
        try:
            with _open(
                f"{download_root}/{file['kind']}/{file['download']}"
            ) as compressed:
                chunks = decompress_file(compressed, file["packing"])
                stats = (
                    _compute_size_and_checksum(chunks)
                    if stored_stats
                    else _write_atomically(chunks, target)
                )
        except CorruptDownloadError as error:
            yield file | {"outcome": BROKEN, "problem": str(error)}
            continue
        stored_stats = stored_stats or stats
        if stats != stored_stats:
            yield file | stats | {
                "outcome": SPARE,
                "problem": "differs from the stored dump",
            }
        else:
            yield file | stats | {"outcome": SPARE if has_match else TAKEN}
            has_match = True


def _list_downloads(
    spark: SparkSession, download_root: str
) -> dict[tuple[str, str], list[dict]]:
    """List downloaded files, grouped by kind and dump name. There are only a few per month."""
    files_by_dump = defaultdict(list)
    for kind in RECORD_KINDS:
        for download, size in storage.list_sizes(
            spark, f"{download_root}/{kind.name}"
        ).items():
            name, _, extension = download.rpartition(".")
            file = {"kind": kind.name, "download": download, "size_bytes": size}
            if name and extension in COMPRESSION_FORMATS:
                files_by_dump[kind.name, name].append(
                    file | {"file_name": name, "packing": extension}
                )
            else:
                files_by_dump[kind.name, None].append(file | {"outcome": IGNORED})
    return files_by_dump


def _file_names_and_sizes(files: list[dict]) -> set[tuple[str, int]]:
    return {(file["download"], file["size_bytes"]) for file in files}


@dataclass(frozen=True)
class UnpackJob:
    """Decompresses the files under `downloads` into `dump_root`, which also holds `reports/`."""

    spark: SparkSession
    downloads: str
    dump_root: str

    @property
    def _reports(self) -> str:
        return f"{self.dump_root}/reports"

    def report(self) -> DataFrame:
        """Read each download's latest outcome: taken, spare, broken or ignored (unknown name)."""
        reader = self.spark.read.schema(schemas.DOWNLOAD).option("mode", "FAILFAST")
        names = storage.list_names(self.spark, self._reports)
        return reader.json([f"{self._reports}/{name}" for name in names[-1:]])

    def run(self) -> DataFrame:
        """Unpack any missing dumps and return the new `report`.

        An existing dump is re-verified only if the names or sizes of its downloads have changed.
        """
        if not storage.exists(self.spark, self.downloads):
            raise ValueError(f"no such input: {self.downloads}")
        last_report = defaultdict(list)
        existing_dumps = set()
        for file in self.report().toArrow().to_pylist():
            last_report[file["kind"], file["file_name"]].append(file)
        for kind in RECORD_KINDS:
            kind_dir = f"{self.dump_root}/{kind.name}"
            storage.make_folder(self.spark, kind_dir)
            existing_dumps |= {
                (kind.name, name) for name in storage.list_names(self.spark, kind_dir)
            }

        skipped_files, pending_dumps = [], []
        for (kind, name), files in _list_downloads(self.spark, self.downloads).items():
            if name is None:
                skipped_files += files
            elif (kind, name) in existing_dumps and _file_names_and_sizes(
                files
            ) == _file_names_and_sizes(last_report[kind, name]):
                skipped_files += last_report[kind, name]
            else:
                pending_dumps.append(files)
        skipped_df = self.spark.createDataFrame(
            pa.Table.from_pylist(skipped_files, _REPORT_SCHEMA)
        )
        writer = sinks.json_lines_writer(
            skipped_df.union(self._settle(pending_dumps)).repartition(1)
        )
        version = 1 + max(
            map(int, storage.list_names(self.spark, self._reports)), default=0
        )
        storage.write_atomically(
            self.spark, f"{self._reports}/{version:06}", writer.save
        )

        for file in self.report().where("problem IS NOT NULL").toLocalIterator():
            _log.warning(
                "%s/%s is %s: %s", file.kind, file.download, file.outcome, file.problem
            )
        return self.report()

    def _settle(self, dumps: list[list[dict]]) -> DataFrame:
        """Return a lazy report on `dumps`; evaluating it unpacks each dump in a separate task."""
        storage.ship_library(self.spark)
        roots = [
            storage.qualify_path(self.spark, path)
            for path in (self.downloads, self.dump_root)
        ]

        def unpack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for index in (
                index for batch in batches for index in batch["id"].to_pylist()
            ):
                report_rows = list(_verify_and_unpack_dump(dumps[index], *roots))
                yield pa.RecordBatch.from_pylist(report_rows, _REPORT_SCHEMA)

        indices = self.spark.range(len(dumps), numPartitions=max(len(dumps), 1))
        return indices.mapInArrow(unpack_partition, schemas.DOWNLOAD)
