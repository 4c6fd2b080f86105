"""Queries that select stored comments for the corpus and report on each filter's impact."""

from pyspark.sql import DataFrame, SparkSession

from plotveil.operators import sampling, selection
from plotveil.operators.exact_duplicates import (
    drop_all_duplicate_texts,
    deduplicate_keep_first,
    find_duplicate_ids,
)
from plotveil.reports import selection as reports
from plotveil.sources import replay
from plotveil.sources.allowlist import read_allowlist
from plotveil.sources.snapshot import Snapshot
from plotveil.storage import materialize

_SAMPLE_COLUMNS = ("id", "text", "subreddit", "created", "score")


def _eligible(snapshot: Snapshot) -> DataFrame:
    allowlist = snapshot.allowlist()
    post_ids = selection.select_clean_post_ids(snapshot.posts(), allowlist)
    duplicate_ids = materialize(find_duplicate_ids(snapshot.comments()).select("id"))
    return selection.select_eligible_comments(
        snapshot.labelled_comments(), duplicate_ids, post_ids, allowlist
    )


def dedup_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored comments, excluding every id that has a duplicate text."""
    return drop_all_duplicate_texts(Snapshot(spark, folder).comments())


def dedup_exact_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate comments by text, keeping the lowest id and adding the occurrence count."""
    comments = Snapshot(spark, folder).comments()
    return deduplicate_keep_first(comments.select("text", "id", "created"))


def clean_post_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids of posts in allowlisted communities with no spoiler or NSFW warning."""
    snapshot = Snapshot(spark, folder)
    allowlist = read_allowlist(spark, replay.write_allowlist_file(snapshot))
    return selection.select_clean_post_ids(snapshot.posts(), allowlist)


def negative_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Return the comments without spoiler markup that are eligible for negative sampling."""
    negatives = selection.select_negatives(_eligible(Snapshot(spark, folder)))
    return negatives.select("id", "text", "author", "score", "post_id", "subreddit")


def sampling_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each community's negative sampling fraction and whether it has too few negatives."""
    return sampling.build_sampling_plan(_eligible(Snapshot(spark, folder)))


def balanced_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample negatives so that each community's classes are balanced in expectation."""
    eligible = _eligible(Snapshot(spark, folder))
    eligible = materialize(eligible.select(*_SAMPLE_COLUMNS, "contains_spoiler"))
    sample = sampling.sample_negatives(eligible, sampling.build_sampling_plan(eligible))
    return sample.select(*_SAMPLE_COLUMNS)


def balanced_sample_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Sample negatives so that each community's classes are exactly balanced."""
    eligible = _eligible(Snapshot(spark, folder))
    eligible = materialize(eligible.select(*_SAMPLE_COLUMNS, "contains_spoiler"))
    sample = sampling.sample_negatives_exactly(
        eligible, sampling.build_sampling_plan(eligible)
    )
    return sample.select(*_SAMPLE_COLUMNS)


def filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the positives and negatives removed by each filter, individually and cumulatively."""
    snapshot = Snapshot(spark, folder)
    allowlist = snapshot.allowlist()
    post_ids = selection.select_clean_post_ids(snapshot.posts(), allowlist)
    return reports.filter_funnel(snapshot.labelled_comments(), post_ids, allowlist)


def allowlist_review(spark: SparkSession, folder: str) -> DataFrame:
    """Identify allowlisted communities with no positives and unlisted ones that have some."""
    snapshot = Snapshot(spark, folder)
    return reports.allowlist_review(snapshot.labelled_comments(), snapshot.allowlist())


def post_flag_spoiler_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return comment spoiler rates grouped by the post's flags and title warning."""
    snapshot = Snapshot(spark, folder)
    return reports.post_flag_rates(snapshot.labelled_comments(), snapshot.posts())


def repeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return row, author and community counts and the time range for each duplicate text."""
    return reports.duplicate_text_stats(Snapshot(spark, folder).labelled_comments())


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return comment, duplicate and spoiler counts per author to help identify unknown bots."""
    return reports.author_activity(Snapshot(spark, folder).labelled_comments())
