"""Run the batch jobs end to end on a snapshot's files and read the results from their outputs."""

from pyspark.sql import DataFrame, SparkSession

from plotveil.plans.collect import (
    NEGATIVES,
    OUTPUTS,
    POSITIVES,
    STATISTICS,
    Collection,
    CollectOptions,
    collect,
)
from plotveil.plans.dataset import (
    DatasetOptions,
    build_dataset,
    build_dataset_from_dumps,
)
from plotveil.plans.run import Run
from plotveil.plans.update import UpdateOptions, update_corpus
from plotveil.session import run_concurrently
from plotveil.sources import replay
from plotveil.sources.records import COMMENTS, POSTS
from plotveil.sources.snapshot import Snapshot
from plotveil.storage import scratch_scope


def _collect_options(snapshot: Snapshot, *outputs: str) -> CollectOptions:
    if POSITIVES not in outputs and NEGATIVES not in outputs:
        return CollectOptions(
            replay.write_dump_folder(snapshot, COMMENTS), outputs=outputs
        )
    input_paths = run_concurrently(
        snapshot.spark,
        lambda: replay.write_dump_folder(snapshot, COMMENTS),
        lambda: replay.write_dump_folder(snapshot, POSTS),
        lambda: replay.write_allowlist_file(snapshot),
    )
    return CollectOptions(*input_paths, outputs=outputs)


def _run_collection(spark: SparkSession, folder: str, *outputs: str) -> Collection:
    run = Run.temporary(spark)
    with scratch_scope(spark):
        return collect(run, _collect_options(Snapshot(spark, folder), *outputs))


def _build_examples(
    spark: SparkSession, folder: str, options: DatasetOptions
) -> DataFrame:
    run = Run.temporary(spark)
    with scratch_scope(spark):
        return build_dataset(
            run, replay.export_folders(Snapshot(spark, folder)), options
        ).examples


def job_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids of dump comments with duplicate text, which every collection run writes."""
    return _run_collection(spark, folder).duplicate_ids()


def job_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly reports for all comments, positives and the top communities."""
    return _run_collection(spark, folder, STATISTICS).statistics()


def job_positives(spark: SparkSession, folder: str) -> DataFrame:
    """Export positives from allowlisted communities, on posts with no content warning."""
    return _run_collection(spark, folder, POSITIVES).exported(POSITIVES)


def job_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Export negatives sampled to match each community's positive count."""
    return _run_collection(spark, folder, NEGATIVES).exported(NEGATIVES)


def job_collect_all(spark: SparkSession, folder: str) -> DataFrame:
    """Run a collection with all outputs enabled and return their summary counts."""
    return _run_collection(spark, folder, *OUTPUTS).summary()


def job_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the default dataset: plain text, document-level labels and random splits."""
    return _build_examples(spark, folder, DatasetOptions())


def job_dataset_token_temporal(spark: SparkSession, folder: str) -> DataFrame:
    """Build a plain-text dataset with spoiler tags, using the newest data as the test split."""
    return _build_examples(
        spark, folder, DatasetOptions(label_level="token", temporal=True)
    )


def job_dataset_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Build the default dataset, excluding every comment that has a near-duplicate."""
    return _build_examples(spark, folder, DatasetOptions(deduplicate=True))


def job_dataset_html(
    spark: SparkSession, folder: str, label_level: str = "token"
) -> DataFrame:
    """Build the HTML dataset, keeping spoiler tags unless `label_level` is 'document'."""
    return _build_examples(
        spark, folder, DatasetOptions(text_mode="html", label_level=label_level)
    )


def job_dumps_to_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the balanced default dataset from the raw dumps in a single restartable run."""
    run = Run.temporary(spark)
    with scratch_scope(spark):
        options = _collect_options(Snapshot(spark, folder), POSITIVES, NEGATIVES)
        return build_dataset_from_dumps(run, options).examples


def job_update_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Update the stored corpus from the dumps and return the added, withdrawn and kept comments."""
    snapshot = Snapshot(spark, folder)
    run = Run.temporary(spark)
    with scratch_scope(spark):
        incoming = _collect_options(snapshot, POSITIVES)
        stored_paths = snapshot.path("forum_comments"), snapshot.path("forum_posts")
        update = update_corpus(
            run,
            UpdateOptions(
                *stored_paths, incoming.comments, incoming.posts, incoming.allowlist
            ),
        )
    comments = update.corpus.filter("change = 'kept'").union(update.changes)
    columns = (
        "id",
        "text",
        "post_id",
        "subreddit",
        "created",
        "contains_spoiler",
        "change",
    )
    return comments.select(*columns)
