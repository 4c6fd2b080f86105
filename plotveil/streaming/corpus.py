"""Incremental corpus pipeline: from incoming dumps to statistics, positives and the negative pool.

Three streams process each record once. Two ingest dumps, deduplicated by file name, and store their
records partitioned by month. The third hashes new texts and uses its state to find duplicate ids.
The derived outputs are then published as a `CorpusVersion`. A late duplicate can exclude a comment
from any month and a late post can make one eligible, so each version covers all months. Building
one requires no dump parsing or text comparison.
"""

import dataclasses
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotveil import schemas, storage
from plotveil.operators import selection
from plotveil.operators.joins import flag_matching
from plotveil.plans import statistics
from plotveil.plans.run import Run
from plotveil.reports.activity import leader_names
from plotveil.session import run_concurrently
from plotveil.sources import sinks
from plotveil.sources.allowlist import read_allowlist
from plotveil.sources.dumps import stream_dump_files
from plotveil.sources.exports import read_exports
from plotveil.sources.records import COMMENTS, RECORD_KINDS
from plotveil.sources.typed import MONTH_COLUMN, read_typed_records, add_month_column
from plotveil.streaming.duplicates import DuplicateIds
from plotveil.streaming.ingest import IncrementalIngest
from plotveil.streaming.job import await_queries

_INPUTS_FILE = "inputs.json"


def _count_by_month(
    comments: DataFrame, duplicate_ids: DataFrame, eligible: DataFrame
) -> DataFrame:
    """Aggregate comment counts by month and subreddit, matching `schemas.CORPUS_COUNTS`."""
    flagged = flag_matching(
        comments, duplicate_ids, "id", "is_repeated", are_distinct=True
    )
    accepted_counts = (
        add_month_column(flagged)
        .groupBy(MONTH_COLUMN, "subreddit")
        .agg(
            F.expr("count(1) AS n_accepted"),
            F.expr("count_if(NOT is_repeated) AS n_comments"),
            F.expr("count_if(NOT is_repeated AND contains_spoiler) AS n_marked"),
        )
    )
    eligible_counts = (
        add_month_column(eligible)
        .groupBy(MONTH_COLUMN, "subreddit")
        .agg(
            F.expr("count_if(contains_spoiler) AS n_positives"),
            F.expr("count_if(NOT contains_spoiler) AS n_pool"),
        )
    )
    return accepted_counts.join(
        eligible_counts, [MONTH_COLUMN, "subreddit"], "left"
    ).fillna(0)


@dataclasses.dataclass(frozen=True)
class CorpusVersion:
    """An immutable, atomically published snapshot of the corpus after one run."""

    spark: SparkSession
    folder: str

    def counts(self) -> DataFrame:
        """Return the comment counts after each filtering step, per `month` and `subreddit`.

        The counts are `n_accepted`; `n_comments`, which excludes ids with a duplicate text;
        `n_marked`, the subset containing a spoiler; and the class sizes `n_positives` and `n_pool`.
        """
        return self.spark.read.schema(schemas.CORPUS_COUNTS).parquet(
            f"{self.folder}/counts"
        )

    def positives(self) -> DataFrame:
        """Read the positives export, which the dataset job can consume."""
        return read_exports(self.spark, [f"{self.folder}/positives"])

    def pool(self, month: str | None = None) -> DataFrame:
        """Read the eligible negatives, optionally filtered to one month."""
        return read_typed_records(self.spark, COMMENTS, [f"{self.folder}/pool"], month)

    def statistics(self) -> DataFrame:
        """Read the monthly reports as a single long-format table."""
        return statistics.read_statistics(self._reports, leader_names(self._activity()))

    @property
    def _reports(self) -> Run:
        return Run(self.spark, self.folder, "statistics")

    def _activity(self) -> DataFrame:
        nonzero_counts = self.counts().filter("n_comments > 0")
        return nonzero_counts.selectExpr(
            MONTH_COLUMN, "subreddit", "n_comments", "n_marked AS n_positives"
        )

    def write(
        self, comments: DataFrame, duplicate_ids: DataFrame, eligible: DataFrame
    ) -> None:
        """Write this version from all comments, distinct duplicate ids and eligible comments."""

        def write_reports() -> None:
            _count_by_month(comments, duplicate_ids, eligible).write.parquet(
                f"{self.folder}/counts"
            )
            activity, run = self._activity(), self._reports
            run_concurrently(
                self.spark,
                lambda: statistics.write_monthly_totals(run, activity),
                lambda: statistics.write_wide_report(
                    run, activity, leader_names(activity)
                ),
            )

        positives = selection.positives(eligible)
        negatives = add_month_column(selection.select_negatives(eligible)).hint(
            "rebalance", MONTH_COLUMN
        )
        run_concurrently(
            self.spark,
            write_reports,
            lambda: sinks.json_lines_writer(positives).save(f"{self.folder}/positives"),
            lambda: sinks.parquet(negatives)
            .partitionBy(MONTH_COLUMN)
            .save(f"{self.folder}/pool"),
        )


class IncrementalCorpus:
    """A resumable pipeline that stores typed tables, checkpoints and corpus versions in `folder`.

    Older versions are retained in `editions/` for their readers; only the latest is needed here.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.comments, self.posts = (
            IncrementalIngest(spark, f"{folder}/{kind.name}", kind)
            for kind in RECORD_KINDS
        )
        self._repeated = DuplicateIds(spark, f"{folder}/repeated-ids")
        self._editions = f"{folder}/editions"

    def current(self) -> CorpusVersion | None:
        """Return the latest corpus version, or None if no run has completed."""
        versions = storage.list_names(self.spark, self._editions)
        return (
            CorpusVersion(self.spark, f"{self._editions}/{versions[-1]}")
            if versions
            else None
        )

    def catch_up(
        self,
        dump_root: str,
        allowlist_path: str,
        rules: selection.SelectionRules = selection.DEFAULT_RULES,
    ) -> CorpusVersion:
        """Ingest new dumps from `dump_root/KIND` and return the corpus version that includes them.

        A new version is published only if there are new records or the allowlist or rules changed.
        """
        spark = self.spark
        allowlist = read_allowlist(self.spark, allowlist_path)
        streams_by_job = {
            job: stream_dump_files(spark, f"{dump_root}/{job.kind.name}")
            for job in (self.comments, self.posts)
        }
        await_queries(*(job.start(files) for job, files in streams_by_job.items()))
        await_queries(self._repeated.start(self.comments.stream()))

        comments, posts = (job.result().drop("file_name") for job in streams_by_job)
        # The typed tables are append-only, so their file counts are enough to detect new data.
        fingerprint = json.dumps(
            {
                "files": [len(table.inputFiles()) for table in (comments, posts)],
                "allowlist": allowlist.distinct()
                .selectExpr("bit_xor(xxhash64(*))")
                .first()[0],
                "rules": dataclasses.asdict(rules),
            }
        )
        latest = self.current()
        if (
            latest
            and storage.read_text_file(spark, f"{latest.folder}/{_INPUTS_FILE}")
            == fingerprint
        ):
            return latest

        def write_version(path: str) -> None:
            duplicate_ids = storage.materialize(self._repeated.result())
            post_ids = selection.select_clean_post_ids(posts, allowlist, rules)
            eligible = selection.select_eligible_comments(
                comments, duplicate_ids, post_ids, allowlist, rules
            )
            CorpusVersion(spark, path).write(
                comments, duplicate_ids, storage.materialize(eligible)
            )
            storage.write_text_file(spark, f"{path}/{_INPUTS_FILE}", fingerprint)

        next_version = int(latest.folder.rpartition("/")[2]) + 1 if latest else 1
        with storage.scratch_scope(spark):
            return CorpusVersion(
                spark,
                storage.write_atomically(
                    spark, f"{self._editions}/{next_version:06}", write_version
                ),
            )
