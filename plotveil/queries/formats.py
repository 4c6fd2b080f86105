"""Round-trip queries that write a snapshot's tables in each file format and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotveil import schemas
from plotveil.operators.joins import union_all
from plotveil.plans import statistics
from plotveil.plans.dataset import build_dataset
from plotveil.plans.run import Run
from plotveil.reports.activity import community_activity, leader_names
from plotveil.sources import replay, sinks
from plotveil.sources.allowlist import read_allowlist
from plotveil.sources.dumps import read_records
from plotveil.sources.exports import read_exports
from plotveil.sources.records import COMMENTS, POSTS, RecordKind
from plotveil.sources.snapshot import Snapshot
from plotveil.storage import materialize


def _read_dump_records(spark: SparkSession, folder: str, kind: RecordKind) -> DataFrame:
    return read_records(
        spark, replay.write_dump_folder(Snapshot(spark, folder), kind), kind
    )


def scan_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Read comments and their source file names from the dumps without persisting them."""
    return _read_dump_records(spark, folder, COMMENTS)


def scan_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    """Read the distinct communities from the allowlist file."""
    return read_allowlist(
        spark, replay.write_allowlist_file(Snapshot(spark, folder))
    ).distinct()


def scan_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Read posts and their source file names from the dumps without persisting them."""
    return _read_dump_records(spark, folder, POSTS)


def union_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Union the comments from all JSON Lines exports by field name."""
    return read_exports(spark, replay.export_folders(Snapshot(spark, folder)))


def scan_exported(spark: SparkSession, folder: str) -> DataFrame:
    """Return `union_inputs` without `distinguished`, which can only be set on positives."""
    return union_inputs(spark, folder).drop("distinguished")


def sink_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Export the labelled stored comments as JSON Lines and read them back."""
    comments = Snapshot(spark, folder).labelled_comments()
    path = Run.temporary(spark).save(
        "comments", lambda: sinks.json_lines_writer(comments)
    )
    return read_exports(spark, [path])


def sink_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write monthly counts of stored comments as CSV and read them back."""
    run = Run.temporary(spark)
    comments = Snapshot(spark, folder).labelled_comments()
    statistics.write_monthly_totals(run, materialize(community_activity(comments)))
    return statistics.read_series(run, statistics.MONTHLY_COMMENTS)


def sink_wide_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip a wide CSV of monthly positive counts per top community, then all others."""
    run = Run.temporary(spark)
    activity = materialize(
        community_activity(Snapshot(spark, folder).labelled_comments())
    )
    statistics.write_wide_report(run, activity, leader_names(activity))
    return statistics.read_wide_report(run)


def sink_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Build the default dataset and read each split back from its folder, as a model would."""
    dataset = build_dataset(
        Run.temporary(spark), replay.export_folders(Snapshot(spark, folder))
    )
    return union_all(
        spark.read.json(path, schema=schemas.EXAMPLE).withColumn("split", F.lit(split))
        for split, path in dataset.folders.items()
    )
