"""Incrementally updates activity reports from a stream of labelled comments.

Rows are counted in their event-time month or week, however late they arrive. Each batch writes
only the report rows that it changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from plotveil.functions.times import utc_date, utc_month
from plotveil.operators.joins import keep_matching
from plotveil.operators.selection import positives
from plotveil.reports.activity import monthly_counts, top_communities
from plotveil.streaming.job import ROCKSDB_STATE_CONFIG, StreamJob

_UPDATES_TABLE = "updates"


def _write_updates(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(f"{folder}/{_UPDATES_TABLE}")


class MonthlyCounts(StreamJob):
    """Counts comments and positives per month, without deduplicating rows."""

    def _writer(self, comments: DataFrame) -> DataStreamWriter:
        return self._each_batch(monthly_counts(comments), _write_updates)

    def result(self) -> DataFrame:
        """Return `n_comments` and `n_positives` per `month`."""
        schema = "month string, n_comments bigint, n_positives bigint"
        return self.log.latest(_UPDATES_TABLE, schema, ["month"])


class TopCommunities(StreamJob):
    """Ranks each month's top five communities by positive count, deduplicating redelivered ids."""

    settings = ROCKSDB_STATE_CONFIG

    def _writer(self, comments: DataFrame) -> DataStreamWriter:
        ids = positives(comments).select(
            utc_month("created").alias("month"), "subreddit", "id"
        )
        counts = (
            ids.dropDuplicates()
            .groupBy("month", "subreddit")
            .agg(F.count("*").alias("n"))
        )
        return self._each_batch(counts, self._rerank)

    def _rerank(self, updated_counts: DataFrame, folder: str) -> None:
        # Counts never decrease, so only the previous top communities and updated ones can rank.
        updated_counts = self._store(updated_counts)
        previous_top = keep_matching(self.result(), updated_counts, "month").drop(
            "rank"
        )
        candidates = updated_counts.unionByName(previous_top).groupBy(
            "month", "subreddit"
        )
        _write_updates(
            top_communities(candidates.agg(F.max("n").alias("n_positives"))), folder
        )

    def result(self) -> DataFrame:
        """Return the `subreddit` and its count `n` per `month` and `rank`."""
        schema = "month string, rank int, subreddit string, n bigint"
        return self.log.latest(_UPDATES_TABLE, schema, ["month", "rank"])


class SpoilerBursts(StreamJob):
    """Counts each community's comments in seven-day windows that slide daily at UTC midnight."""

    def _writer(self, comments: DataFrame) -> DataStreamWriter:
        window_counts = comments.groupBy(
            "subreddit", F.window("created", "7 days", "1 day")
        ).agg(
            F.count("*").alias("n_comments"),
            F.count_if("contains_spoiler").alias("n_positives"),
        )
        bursts = window_counts.filter("n_positives > 0").select(
            "subreddit",
            utc_date("window.start").alias("window_start"),
            "n_comments",
            "n_positives",
        )
        return self._each_batch(bursts, _write_updates)

    def result(self) -> DataFrame:
        """Return `n_comments` and `n_positives` per `subreddit` and `window_start` with positives."""
        schema = (
            "subreddit string, window_start date, n_comments bigint, n_positives bigint"
        )
        return self.log.latest(_UPDATES_TABLE, schema, ["subreddit", "window_start"])
