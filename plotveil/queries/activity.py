"""Queries on comment activity by community and month, and on reply thread structure."""

from pyspark.sql import DataFrame, SparkSession

from plotveil.operators import terms, threads
from plotveil.operators.exact_duplicates import drop_all_duplicate_texts
from plotveil.operators.selection import positives
from plotveil.plans import statistics
from plotveil.plans.run import Run
from plotveil.reports import activity, estimates
from plotveil.sources.snapshot import Snapshot
from plotveil.storage import materialize


def _unique_comments(spark: SparkSession, folder: str) -> DataFrame:
    return drop_all_duplicate_texts(Snapshot(spark, folder).labelled_comments())


def _spoiler_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.community_activity(positives(_unique_comments(spark, folder)))


def _compute_ranking(spark: SparkSession, folder: str, month: str | None) -> DataFrame:
    counts = materialize(
        activity.community_counts(_unique_comments(spark, folder), month)
    )
    statistics.write_ranking(Run.temporary(spark), counts)
    return activity.rank_communities(counts)


def monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count comments and positives per month, excluding all comments with duplicate text."""
    return activity.monthly_counts(_unique_comments(spark, folder))


def monthly_community_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute `monthly_counts` per community."""
    return activity.community_activity(_unique_comments(spark, folder))


def community_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count positives per community, excluding all comments with duplicate text."""
    return activity.community_counts(_unique_comments(spark, folder))


def top_communities_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five communities with the most positives in each month."""
    return activity.top_communities(_spoiler_activity(spark, folder))


def top_community_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct communities that ranked in the top five in any month."""
    return activity.leading_communities(_spoiler_activity(spark, folder))


def pivot_top_with_others(spark: SparkSession, folder: str) -> DataFrame:
    """Write the wide monthly report and return its lines, with the header as line 0."""
    counts = materialize(_spoiler_activity(spark, folder))
    run = Run.temporary(spark)
    statistics.write_wide_report(run, counts, activity.leader_names(counts))
    return statistics.read_wide_lines(run)


def community_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank communities by number of positives, and also write the ranking as CSV."""
    return _compute_ranking(spark, folder, None)


def community_ranking_for_month(
    spark: SparkSession, folder: str, month: str = "2018-06"
) -> DataFrame:
    """Compute `community_ranking` for a single `YYYY-MM` month."""
    return _compute_ranking(spark, folder, month)


def community_spoiler_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each community's share of positives per month and over a rolling 3-month window."""
    return activity.spoiler_trend(
        activity.community_activity(_unique_comments(spark, folder))
    )


def thread_depths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comment's root (its highest known ancestor) and its depth from that root."""
    return threads.thread_depths(Snapshot(spark, folder).comments())


def spoiler_reply_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return untagged descendants of positives, with the distance to the nearest such ancestor."""
    return threads.replies_to_spoilers(Snapshot(spark, folder).labelled_comments())


def approx_monthly_distincts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of authors, posts and texts, per month and for the whole corpus."""
    return estimates.monthly_distinct_counts(Snapshot(spark, folder).comments())


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate score quantiles per community and class, for tuning the minimum score threshold."""
    return estimates.score_quantiles(Snapshot(spark, folder).labelled_comments())


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the terms that account for at least 0.1% of all tokens, with approximate counts."""
    return terms.frequent_terms(Snapshot(spark, folder).comments(spread=True))
