"""Manages the output directory of a batch job run."""

import dataclasses
import json
import re
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrameWriter, SparkSession

from plotveil import storage


class Run:
    """Writes each stage of a job once, to `output_root/run_id/STAGE`.

    If `run_id` is omitted, a unique id is generated so other runs' outputs are never overwritten.
    Passing the id of an interrupted run resumes it: completed stages are reused, and partial
    writes are never visible.
    """

    def __init__(
        self, spark: SparkSession, output_root: str, run_id: str | None = None
    ):
        if run_id is None:
            run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", run_id):
            raise ValueError(f"a run id must be a plain folder name, not {run_id!r}")
        self.spark = spark
        self.id = run_id
        self.folder = f"{output_root.rstrip('/')}/{run_id}"

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Run":
        """Create a run whose outputs exist only for the lifetime of the Spark application."""
        return cls(spark, storage.new_scratch_path(spark, "runs"))

    def path(self, stage: str) -> str:
        """Return the final output path of a stage."""
        return f"{self.folder}/{stage}"

    def stage(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write a stage atomically with `write_fn` unless it is complete, and return its path."""
        return storage.write_atomically(self.spark, self.path(name), write_fn)

    def save(self, name: str, writer_factory: Callable[[], DataFrameWriter]) -> str:
        """Save a single-table stage, calling `writer_factory` only if the stage is incomplete."""
        return self.stage(name, lambda path: writer_factory().save(path))

    def pin_options(
        self, job_name: str, options: object, input_paths: Sequence[str]
    ) -> None:
        """Persist a job's options and input paths, and raise if they differ on resume."""
        options_json = json.dumps(
            dataclasses.asdict(options) | {"inputs": input_paths}, indent=2
        )
        path = self.stage(
            f"{job_name}-options.json",
            lambda path: storage.write_text_file(self.spark, path, options_json),
        )
        if storage.read_text_file(self.spark, path) != options_json:
            raise ValueError(
                f"run {self.id} was started with other options; see {path}"
            )
