"""Ingests dump files incrementally as they arrive."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from plotveil import schemas, storage
from plotveil.plans.ingest import RECORDS, REJECTS, save_parsed
from plotveil.sources.dumps import read_dump_files, stream_dump_files
from plotveil.sources.records import RECORD_KINDS, RecordKind, parse_lines
from plotveil.sources.typed import read_typed_records, stream_typed_records
from plotveil.streaming.job import StreamJob, await_queries

_log = logging.getLogger(__name__)

_INGESTED_DUMPS_FILE = "taken-dumps.json"


class IncrementalIngest(StreamJob):
    """Appends the dumps listed by `stream_dump_files` to a typed table and a quarantine table.

    The checkpoint tracks processed files, so a run with no new files is a no-op. Each batch also
    writes a manifest of dump names and their source locations, and a known name at another location
    is skipped. This check uses only the file listing, so new dumps are read once and skipped dumps
    are never read.
    """

    def __init__(self, spark: SparkSession, folder: str, kind: RecordKind):
        super().__init__(spark, folder)
        self.kind = kind

    def _writer(self, files: DataFrame) -> DataStreamWriter:
        return self._each_batch(files, self._add)

    def _add(self, files: DataFrame, folder: str) -> None:
        manifest_paths = self.log.folders(_INGESTED_DUMPS_FILE)
        manifest = (
            json.loads(storage.read_text_file(self.spark, manifest_paths[-1]))
            if manifest_paths
            else {}
        )
        # Safe to collect: one row per file, and the stream has already listed them on the driver.
        batch_files = sorted(files.select("file_name", "location", "path").collect())
        duplicates = {
            location
            for name, location, _ in batch_files
            if manifest.setdefault(name, location) != location
        }
        if duplicates:
            _log.warning(
                "skipping dumps whose names were already taken: %s", sorted(duplicates)
            )
        new_paths = [
            path for _, location, path in batch_files if location not in duplicates
        ]
        save_parsed(
            parse_lines(read_dump_files(self.spark, new_paths), self.kind),
            self.kind,
            folder,
        )
        storage.write_text_file(
            self.spark, f"{folder}/{_INGESTED_DUMPS_FILE}", json.dumps(manifest)
        )

    def result(self, month: str | None = None) -> DataFrame:
        """Return the ingested typed records with their source `file_name`, optionally for one month."""
        return read_typed_records(
            self.spark, self.kind, self.log.folders(RECORDS), month, ["file_name"]
        )

    def stream(self) -> DataFrame:
        """Return the typed records as a stream, so downstream jobs process each dump once."""
        return stream_typed_records(
            self.spark, self.kind, f"{self.log.folder}/batch=*/{RECORDS}"
        )

    def rejects(self) -> DataFrame:
        """Return the lines quarantined so far, with their rejection reasons."""
        return self.log.read(REJECTS, schemas.REJECT)


def watch_dumps(
    job: StreamJob, *landing_folders: str, interval: str | None = None
) -> None:
    """Run a job on the dumps in `landing_folders`: comments first, then optionally posts.

    The dumps pass through an `IncrementalIngest` in the job's folder, which deduplicates them by
    file name and quarantines invalid lines. See `StreamJob.start` for `interval`.
    """
    streams_by_job = {
        IncrementalIngest(job.spark, f"{job.folder}/{kind.name}", kind): (
            stream_dump_files(job.spark, landing_folder)
        )
        for kind, landing_folder in zip(RECORD_KINDS, landing_folders, strict=False)
    }
    ingest_queries = [
        ingest.start(files, interval=interval)
        for ingest, files in streams_by_job.items()
    ]
    if interval is None:
        await_queries(*ingest_queries)
    await_queries(
        *ingest_queries,
        job.start(*(ingest.stream() for ingest in streams_by_job), interval=interval),
    )
