"""Detects exact and near duplicates in a stream of comments.

A late record can turn much older rows into duplicates, so state never expires.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from plotveil.functions.ids import content_hash
from plotveil.operators.joins import drop_matching, flag_matching, keep_matching
from plotveil.operators.similarity import screen, tallies
from plotveil.operators.similarity.threshold import JaccardThreshold
from plotveil.operators.similarity.token_sets import Corpus, tokenize
from plotveil.storage import materialize
from plotveil.streaming.job import ROCKSDB_STATE_CONFIG, StreamJob
from plotveil.streaming.recall import CHAINED_STATE_CONFIG, lookup_values_by_key


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy("text_key").agg(
        F.count("*").alias("copies"), F.bit_xor("id").alias("ids")
    )


class DuplicateIds(StreamJob):
    """Tracks ids with a duplicate text; a later duplicate also flags the original comment.

    The state holds each text's count and the XOR of its ids. When the first duplicate arrives, the
    original id is recovered from the XOR, so no batch needs to read an earlier one.
    """

    settings = ROCKSDB_STATE_CONFIG

    # Columns persisted for each comment.
    _COLUMNS: tuple[str, ...] = ("id",)

    def _writer(self, comments: DataFrame) -> DataStreamWriter:
        rows = comments.select(*self._COLUMNS, content_hash("text").alias("text_key"))
        rows_and_counts = rows.unionByName(
            _count_duplicates(rows), allowMissingColumns=True
        )
        return self._each_batch(rows_and_counts, self._add)

    def _add(self, rows_and_counts: DataFrame, folder: str) -> None:
        batch_df = self._store(rows_and_counts, f"{folder}/rows")
        duplicate_counts = batch_df.filter("copies > 1").select(
            "text_key", "copies", "ids"
        )
        new_rows = batch_df.filter("copies IS NULL")
        new_duplicates = keep_matching(
            new_rows, duplicate_counts, "text_key", are_distinct=True
        )
        original_ids = (
            duplicate_counts.join(
                _count_duplicates(new_duplicates).toDF("text_key", "n_new", "new_ids"),
                "text_key",
            )
            .filter("copies = n_new + 1")
            .selectExpr("ids ^ new_ids AS id")
        )
        new_duplicates.select("id").union(original_ids).write.parquet(
            f"{folder}/withdrawn"
        )

    def result(self) -> DataFrame:
        """Return each distinct `id` flagged as a duplicate so far."""
        return self.log.read("withdrawn", "id bigint").distinct()


class UniqueComments(DuplicateIds):
    """Tracks the comments whose id is not flagged by `DuplicateIds`."""

    _COLUMNS = ("id", "text", "created", "subreddit")
    _ROWS = "id bigint, text string, created timestamp, subreddit string, copies bigint"

    def result(self) -> DataFrame:
        """Return the `id`, `text`, `created` and `subreddit` of comments that are unique so far."""
        comments = (
            self.log.read("rows", self._ROWS).filter("copies IS NULL").drop("copies")
        )
        return drop_matching(comments, super().result(), "id", are_distinct=True)


class NearDuplicates(StreamJob):
    """Finds the exact set of ids with a neighbour, as defined by `operators.near_duplicates`.

    The state indexes ids by the part hashes of their token sets (see `similarity.screen`), and
    token sets by id. Each batch looks up the ids that share a part hash with it, then all their
    token sets, since an edited id may already have been a neighbour. No other history is read. The
    batch searches those sets and writes each id's neighbour count increment, not the pairs.
    """

    settings = ROCKSDB_STATE_CONFIG | CHAINED_STATE_CONFIG

    _GAINS = "id bigint, n_neighbours bigint, first_neighbour bigint"

    def __init__(self, spark: SparkSession, folder: str, max_distance: float = 0.05):
        super().__init__(spark, folder)
        self.threshold = JaccardThreshold(max_distance)

    def _writer(self, comments: DataFrame) -> DataStreamWriter:
        tokenized = tokenize(comments)
        candidate_ids = lookup_values_by_key(
            screen.explode_part_hashes(tokenized, self.threshold).selectExpr(
                "part key", "id value"
            )
        )
        token_sets = lookup_values_by_key(
            tokenized.selectExpr("id key", "tokens value"),
            candidate_ids.selectExpr("value key"),
        )
        candidates = token_sets.toDF("id", "tokens").withColumn(
            "set_id", content_hash("tokens")
        )
        # Omit the tokens from new rows to distinguish them from the rows looked up in state.
        new_rows = tokenized.select("id", "set_id").dropDuplicates()
        return self._each_batch(
            candidates.unionByName(new_rows, allowMissingColumns=True), self._add
        )

    def _add(self, candidates_and_new_rows: DataFrame, folder: str) -> None:
        batch_df = self._store(candidates_and_new_rows)
        candidates = Corpus(batch_df.filter("tokens IS NOT NULL"))
        new_rows = batch_df.filter("tokens IS NULL")
        members = flag_matching(
            candidates.members(), new_rows, ["id", "set_id"], "is_new", True
        )
        token_sets = screen.filter_candidates(candidates, self.threshold).sets()
        increments = tallies.count_new_neighbours(
            materialize(token_sets), materialize(members), self.threshold
        )
        increments.write.parquet(f"{folder}/gains")

    def result(self) -> DataFrame:
        """Return `n_neighbours` and the smallest `first_neighbour` per `id` matched so far."""
        return tallies.sum_neighbour_counts(self.log.read("gains", self._GAINS))
