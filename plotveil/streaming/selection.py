"""Selects positives from a stream of labelled comments and joins them to their posts.

The joins run as batch queries. A join inside a stateful stream has no adaptive query execution, so
a thread with a large share of the comments would end up in a single skewed task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from plotveil import schemas
from plotveil.functions.ids import content_hash
from plotveil.operators import selection
from plotveil.operators.joins import keep_matching
from plotveil.sources import sinks
from plotveil.sources.exports import read_exports
from plotveil.storage import materialize
from plotveil.streaming.job import ROCKSDB_STATE_CONFIG, CompactedTable, StreamJob

_WEEK_MICROS = 7 * 86_400 * 1_000_000


class PositivesExport(StreamJob):
    """Appends eligible positives to a JSON Lines export that the dataset job can read.

    Redelivered comments are deduplicated, while an edited comment adds a row. Posts are read once,
    when the job is initialized.
    """

    settings = ROCKSDB_STATE_CONFIG

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        posts: DataFrame,
        allowlist: DataFrame,
        rules: selection.SelectionRules = selection.DEFAULT_RULES,
    ):
        super().__init__(spark, folder)
        self.post_ids = materialize(
            selection.select_clean_post_ids(posts, allowlist, rules)
        )
        self.allowlist = allowlist
        self.rules = rules

    def _writer(self, comments: DataFrame) -> DataStreamWriter:
        positives = selection.positives(comments).filter(self.rules.by_person())
        hashed = positives.withColumn("text_key", content_hash("text"))
        deduplicated = hashed.dropDuplicates(["id", "text_key", "post_id", "subreddit"])
        return self._each_batch(
            deduplicated.select(*schemas.COMMENT.names), self._export
        )

    def _export(self, positives: DataFrame, folder: str) -> None:
        allowlisted = selection.filter_allowed_communities(
            self._store(positives), self.allowlist
        )
        sinks.json_lines_writer(
            selection.filter_by_post_ids(allowlisted, self.post_ids)
        ).save(f"{folder}/export")

    def export_folders(self) -> list[str]:
        """Return the JSON Lines folders written so far, one per batch."""
        return self.log.folders("export")

    def result(self) -> DataFrame:
        """Return the comments exported so far."""
        return read_exports(self.spark, self.export_folders())


class SpoilerDelays(StreamJob):
    """Computes the delay from an unflagged post to each of its positives within one week.

    Takes a comment stream and a post stream. Both are stored in a narrow event table, so either
    side may arrive first. The table is sorted by event time, and each batch reads only the events
    within a week of its own time range.
    """

    _EVENTS = "post_id bigint, micros bigint, comment_id bigint"
    _DELAYS = "id bigint, post_id bigint, delay_seconds bigint"

    def _writer(self, comments: DataFrame, posts: DataFrame) -> DataStreamWriter:
        comment_events = selection.positives(comments).selectExpr(
            "post_id", "created", "id AS comment_id"
        )
        post_events = posts.filter("NOT spoiler").selectExpr("id AS post_id", "created")
        events = comment_events.unionByName(post_events, allowMissingColumns=True)
        events = events.withColumn("micros", F.unix_micros("created")).drop("created")
        return self._each_batch(events, self._match)

    def _match(self, events: DataFrame, folder: str) -> None:
        history = CompactedTable(self.log, "events", self._EVENTS, "micros")
        new_events = self._store(events)
        min_micros, max_micros = (
            micros or 0
            for micros in new_events.agg(F.min("micros"), F.max("micros")).first()
        )
        history_in_range = history.read().filter(
            F.col("micros").between(
                min_micros - _WEEK_MICROS, max_micros + _WEEK_MICROS
            )
        )
        prior_events = keep_matching(history_in_range, new_events, "post_id")
        delays = _compute_delays(
            new_events, new_events.unionByName(prior_events)
        ).union(_compute_delays(prior_events, new_events))
        delays.write.parquet(f"{folder}/delays")
        history.add(new_events, folder)

    def result(self) -> DataFrame:
        """Return the distinct `id`, `post_id` and `delay_seconds` rows for matched comments."""
        return self.log.read("delays", self._DELAYS).distinct()


def _compute_delays(comment_events: DataFrame, post_events: DataFrame) -> DataFrame:
    # Deduplicate posts before the join to avoid fanning out comments.
    posts = post_events.filter("comment_id IS NULL").selectExpr(
        "post_id", "micros AS posted"
    )
    return (
        comment_events.filter("comment_id IS NOT NULL")
        .join(posts.distinct(), "post_id")
        .withColumn("delay", F.col("micros") - F.col("posted"))
        .filter(F.col("delay").between(0, _WEEK_MICROS))
        .selectExpr("comment_id AS id", "post_id", "delay DIV 1000000 AS delay_seconds")
    )
