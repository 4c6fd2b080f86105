"""Queries that replay a snapshot in batches, restarting the streaming job for each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotveil import storage
from plotveil.operators.labels import with_label
from plotveil.sources import replay
from plotveil.sources.dumps import stream_dump_files
from plotveil.sources.records import (
    COMMENTS,
    RecordKind,
    select_valid_records,
    parse_lines,
)
from plotveil.sources.snapshot import Snapshot
from plotveil.streaming.counts import MonthlyCounts, SpoilerBursts, TopCommunities
from plotveil.streaming.duplicates import NearDuplicates, UniqueComments
from plotveil.streaming.ingest import IncrementalIngest
from plotveil.streaming.job import StreamJob
from plotveil.streaming.selection import PositivesExport, SpoilerDelays


def _job_folder(spark: SparkSession) -> str:
    return storage.new_scratch_path(spark, "stream")


def _run_streaming_job(job: StreamJob, *feeds: replay.Feed) -> DataFrame:
    for _ in replay.replay_batches(*feeds):
        job.start(*(feed.stream for feed in feeds)).awaitTermination()
    return job.result()


def _comment_feed(snapshot: Snapshot, *columns: str) -> replay.Feed:
    return replay.create_row_feed(snapshot.comments().select(*columns)).transform(
        with_label
    )


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest comments and posts incrementally, loading only new dump files on each run."""
    snapshot = Snapshot(spark, folder)

    def ingest_records(kind: RecordKind) -> DataFrame:
        job = IncrementalIngest(spark, _job_folder(spark), kind)
        ingested = _run_streaming_job(
            job, replay.create_dump_feed(snapshot, kind, stream_dump_files)
        )
        return ingested.select(
            "file_name", "id", "created", "subreddit", F.col("score").cast("long")
        )

    return snapshot.for_both_kinds(ingest_records)


def stream_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Update monthly counts of comments and positives as dump files arrive."""
    lines = replay.create_dump_feed(Snapshot(spark, folder), COMMENTS)
    comments = lines.transform(
        lambda stream: select_valid_records(parse_lines(stream, COMMENTS), COMMENTS)
    )
    return _run_streaming_job(MonthlyCounts(spark, _job_folder(spark)), comments)


def stream_top_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Track the top five communities per month, counting redelivered comments only once."""
    feed = _comment_feed(Snapshot(spark, folder), "id", "text", "created", "subreddit")
    return _run_streaming_job(TopCommunities(spark, _job_folder(spark)), feed)


def stream_spoiler_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Count positives per community in 7-day sliding windows to show spikes monthly totals hide."""
    feed = _comment_feed(Snapshot(spark, folder), "text", "created", "subreddit")
    return _run_streaming_job(SpoilerBursts(spark, _job_folder(spark)), feed)


def stream_positives(spark: SparkSession, folder: str) -> DataFrame:
    """Continuously export positive comments on clean posts in allowlisted communities."""
    snapshot = Snapshot(spark, folder)
    job = PositivesExport(
        spark, _job_folder(spark), snapshot.posts(), snapshot.allowlist()
    )
    exported = _run_streaming_job(job, _comment_feed(snapshot, "*"))
    return exported.select("id", "text", "post_id", "subreddit")


def stream_comment_post_join(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the delay from an unflagged post to its positives, regardless of arrival order."""
    snapshot = Snapshot(spark, folder)
    comments = _comment_feed(snapshot, "id", "text", "created", "post_id")
    posts = replay.create_row_feed(snapshot.posts().select("id", "created", "spoiler"))
    return _run_streaming_job(SpoilerDelays(spark, _job_folder(spark)), comments, posts)


def stream_dedup_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Keep comments with unique text, retracting a comment as soon as a duplicate arrives."""
    comments = (
        Snapshot(spark, folder).comments().select("id", "text", "created", "subreddit")
    )
    return _run_streaming_job(
        UniqueComments(spark, _job_folder(spark)), replay.create_row_feed(comments)
    )


def stream_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate ids incrementally by comparing each export with earlier exports."""
    exports = (
        Snapshot(spark, folder).exports(spread=True).select("id", "text", "export_name")
    )
    feed = replay.create_row_feed(exports, together_by="export_name")
    return _run_streaming_job(NearDuplicates(spark, _job_folder(spark)), feed)
