"""Parses dumps once into a typed table partitioned by month, and quarantines invalid lines."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from plotveil import schemas
from plotveil.functions.times import utc_month
from plotveil.plans.run import Run
from plotveil.sources import sinks
from plotveil.sources.dumps import read_dump_lines
from plotveil.sources.records import BAD_RECORD, INVALID_JSON, RecordKind, parse_lines
from plotveil.sources.typed import MONTH_COLUMN, read_typed_records

_log = logging.getLogger(__name__)

RECORDS = "records"
REJECTS = "rejects"


@dataclass(frozen=True)
class IngestResult:
    """The typed `records` of one record kind, and the `rejects` with their rejection reasons."""

    records: DataFrame
    rejects: DataFrame


def save_parsed(parsed: DataFrame, kind: RecordKind, path: str) -> None:
    """Write parsed lines to `path/records` or `path/rejects` in one pass, logging reject counts."""
    reject_counts = Observation()
    observed = parsed.observe(
        reject_counts,
        *(
            F.count_if(F.col("reason") == r).alias(r)
            for r in (INVALID_JSON, BAD_RECORD)
        ),
    )
    outcome = F.when(F.isnull("reason"), RECORDS).otherwise(REJECTS)
    month = F.when(F.isnull("reason"), utc_month("created")).otherwise("none")
    output_df = observed.withColumns({"outcome": outcome, MONTH_COLUMN: month})
    sinks.parquet(output_df).partitionBy("outcome", MONTH_COLUMN).save(
        f"{path}/_parsed"
    )
    partitions = {RECORDS: RECORDS, f"{REJECTS}/{MONTH_COLUMN}=none": REJECTS}
    renames = {
        f"_parsed/outcome={partition}": name for partition, name in partitions.items()
    }
    sinks.rename_partition_folders(parsed.sparkSession, path, renames)
    if any(reject_counts.get.values()):
        _log.warning(
            "quarantined lines of the %s dumps: %s", kind.name, reject_counts.get
        )


def ingest(
    run: Run, kind: RecordKind, dump_paths: str | list[str], month: str | None = None
) -> IngestResult:
    """Ingest dumps from one or more paths into the run's `comments` or `submissions` stage.

    All records are stored; `month` only filters the records that are read back.
    """

    def write(path: str) -> None:
        save_parsed(
            parse_lines(read_dump_lines(run.spark, dump_paths), kind), kind, path
        )

    stage_dir = run.stage(kind.name, write)
    return IngestResult(
        records=read_typed_records(run.spark, kind, [f"{stage_dir}/{RECORDS}"], month),
        rejects=run.spark.read.schema(schemas.REJECT).parquet(f"{stage_dir}/{REJECTS}"),
    )
