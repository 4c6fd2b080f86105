"""Spoiler activity by community and month. Inputs are labelled comments, normally deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotveil.functions.times import in_month, month_ordinal, utc_month
from plotveil.operators.ordering import number_rows, top_n_per_group
from plotveil.operators.selection import positives

TOP_COMMUNITIES = 5


def monthly_counts(comments: DataFrame, *group_columns: str) -> DataFrame:
    """Count comments and positives by `month` and `group_columns`; also works on streams."""
    return comments.groupBy(utc_month("created").alias("month"), *group_columns).agg(
        F.count("*").alias("n_comments"),
        F.count_if("contains_spoiler").alias("n_positives"),
    )


def community_activity(comments: DataFrame) -> DataFrame:
    """Build the activity table (`monthly_counts` per community) that most other reports use."""
    return monthly_counts(comments, "subreddit")


def monthly_totals(activity: DataFrame) -> DataFrame:
    """Sum monthly activity across all communities."""
    return activity.groupBy("month").agg(
        F.sum("n_comments").alias("n_comments"),
        F.sum("n_positives").alias("n_positives"),
    )


def top_communities(activity: DataFrame, n: int | None = TOP_COMMUNITIES) -> DataFrame:
    """Return each month's top `n` communities by positives (all if None), breaking ties by name."""
    counts = activity.filter("n_positives > 0").selectExpr(
        "month", "subreddit", "n_positives AS n"
    )
    ranked = top_n_per_group(counts, "month", F.desc("n"), "subreddit", n=n)
    return ranked.select("month", "rank", "subreddit", "n")


def leading_communities(
    activity: DataFrame, n: int | None = TOP_COMMUNITIES
) -> DataFrame:
    """Return the leaders: each distinct `subreddit` ranked in the top `n` in any month."""
    return top_communities(activity, n).select("subreddit").distinct()


def leader_names(activity: DataFrame, n: int = TOP_COMMUNITIES) -> list[str]:
    """Collect the sorted leader names for use as column headers; at most `n` per month."""
    return sorted(row.subreddit for row in leading_communities(activity, n).collect())


def leader_counts(activity: DataFrame, leaders: Sequence[str]) -> DataFrame:
    """Return a `counts` array per month with positives: one count per leader, then all others.

    Uses an array rather than a pivot to avoid column name collisions: a community may be called
    `month` or `others`, or differ from another only in case.
    """
    names = F.lit(list(leaders)).cast("array<string>")
    others_slot = len(leaders) + 1
    slot = F.coalesce(
        F.nullifzero(F.array_position(names, F.col("subreddit"))), F.lit(others_slot)
    )
    by_month_slot = activity.filter("n_positives > 0").groupBy(
        "month", slot.alias("slot")
    )
    by_month = by_month_slot.agg(F.sum("n_positives").alias("n")).groupBy("month")
    slot_counts = by_month.agg(
        F.expr("map_from_entries(collect_list(struct(slot, n))) AS cells")
    )
    return slot_counts.selectExpr(
        "month",
        f"transform(sequence(1L, {others_slot}L), slot -> coalesce(cells[slot], 0)) AS counts",
    )


def format_wide_header(leaders: Sequence[str]) -> str:
    """Format the CSV header of the wide monthly report."""
    return ",".join(["month", *leaders, "others"])


def format_wide_lines(activity: DataFrame, leaders: Sequence[str]) -> DataFrame:
    """Format the data rows of the wide monthly report as one CSV `line` per month."""
    return leader_counts(activity, leaders).selectExpr(
        "month || '-01 00:00:00,' || array_join(cast(counts AS array<string>), ',') AS line"
    )


def community_counts(comments: DataFrame, month: str | None = None) -> DataFrame:
    """Count positives per community as `n`, optionally for a single `YYYY-MM` month."""
    if month is not None:
        comments = comments.filter(in_month(F.col("created"), month))
    return positives(comments).groupBy("subreddit").agg(F.count("*").alias("n"))


def rank_communities(counts: DataFrame) -> DataFrame:
    """Add `rank` to `community_counts`, ordering by count descending, then name ascending."""
    ranked = number_rows(counts, F.desc("n"), "subreddit")
    return ranked.selectExpr("subreddit", "n", "int(seq) AS rank")


def spoiler_trend(activity: DataFrame) -> DataFrame:
    """Compute positive rates (monthly, rolling 3 calendar months) and running totals per community."""
    cumulative_window = Window.partitionBy("subreddit").orderBy(month_ordinal("month"))
    window_3m = cumulative_window.rangeBetween(-2, 0)
    return activity.select(
        "subreddit",
        "month",
        "n_comments",
        "n_positives",
        F.expr("n_positives / n_comments AS share"),
        (
            F.sum("n_positives").over(window_3m) / F.sum("n_comments").over(window_3m)
        ).alias("share_3m"),
        F.sum("n_positives").over(cumulative_window).alias("positives_to_date"),
    )
