"""Collection job: builds statistics and positive/negative exports from raw dumps."""

import logging
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotveil import schemas
from plotveil.functions.spoilers import unescape_brackets
from plotveil.functions.times import month_start
from plotveil.operators import sampling, selection
from plotveil.operators.exact_duplicates import expand_duplicate_ids, find_duplicate_ids
from plotveil.operators.joins import drop_matching, union_all
from plotveil.operators.labels import with_label
from plotveil.plans import statistics
from plotveil.plans.ingest import ingest
from plotveil.plans.run import Run
from plotveil.reports.activity import TOP_COMMUNITIES, community_activity, leader_names
from plotveil.session import run_concurrently
from plotveil.sources import sinks
from plotveil.sources.allowlist import read_allowlist
from plotveil.sources.exports import read_exports
from plotveil.sources.records import COMMENTS, POSTS, RecordKind
from plotveil.sources.typed import read_typed_records
from plotveil.storage import expand_glob, materialize, scratch_scope

_log = logging.getLogger(__name__)

DUPLICATE_IDS = "duplicate-ids"
STATISTICS = "statistics"
POSITIVES = "positives"
NEGATIVES = "negatives"
OUTPUTS = (STATISTICS, POSITIVES, NEGATIVES)


@dataclass(frozen=True)
class CollectOptions:
    """Collection job options. `posts` and `allowlist` are required only for exports."""

    comments: str
    posts: str | None = None
    allowlist: str | None = None
    outputs: tuple[str, ...] = OUTPUTS
    # Whether `comments` and `posts` point to already ingested Parquet tables instead of raw dumps.
    parsed: bool = False
    # Restricts only the community ranking to one YYYY-MM month.
    month: str | None = None
    # Restricts the exports to one YYYY-MM month. Deduplication and post lookups use all months.
    export_month: str | None = None
    # Number of top communities per month that get a column in the wide report.
    top_communities: int = TOP_COMMUNITIES
    # Unescape `&gt;` and `&lt;` in comment text, for dumps in which inline spans are HTML-escaped.
    unescape: bool = False
    exact_balance: bool = False
    seed: int = sampling.SAMPLE_SEED
    rules: selection.SelectionRules = selection.DEFAULT_RULES

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.outputs) - set(OUTPUTS)):
            raise ValueError(f"unknown outputs {unknown}; choose from {OUTPUTS}")
        for month in {self.month, self.export_month} - {None}:
            month_start(month)
        if self.has_exports and not (self.posts and self.allowlist):
            raise ValueError("positives and negatives need posts and an allowlist")

    @property
    def has_exports(self) -> bool:
        """Whether the outputs include positives or negatives."""
        return POSITIVES in self.outputs or NEGATIVES in self.outputs


class Collection:
    """A collection run. Tables are computed lazily, when a pending output first needs them."""

    def __init__(self, run: Run, options: CollectOptions):
        self.run = run
        self.options = options
        self._allowlist = options.allowlist and read_allowlist(
            run.spark, options.allowlist
        )
        # Expand globs once so that all stages read the same files, even if the table is growing.
        self._inputs = {COMMENTS: expand_glob(run.spark, options.comments)}
        if options.has_exports:
            self._inputs[POSTS] = expand_glob(run.spark, options.posts)

    def write(self) -> None:
        """Write the duplicate ids, then each requested output."""
        spark, options = self.run.spark, self.options
        self.run.pin_options("collect", options, list(chain(*self._inputs.values())))
        upstream_tasks = [self._write_duplicate_ids]
        output_tasks = []
        if STATISTICS in options.outputs:
            output_tasks.append(self._write_statistics)
        if options.has_exports:
            upstream_tasks.append(lambda: self._records(POSTS))
            output_tasks.append(self._write_exports)
        with scratch_scope(spark):
            run_concurrently(spark, *upstream_tasks)
            run_concurrently(spark, *output_tasks)

    def duplicate_ids(self) -> DataFrame:
        """Read the saved `id` of every comment with duplicate text."""
        return self.run.spark.read.json(
            self.run.path(DUPLICATE_IDS), schema=schemas.IDS
        )

    def exported(self, output: str) -> DataFrame:
        """Read the exported positives or negatives."""
        return read_exports(self.run.spark, [self.run.path(output)])

    def statistics(self) -> DataFrame:
        """Read the monthly reports as a single long-format table."""
        return statistics.read_statistics(self.run, self._leaders)

    def summary(self) -> DataFrame:
        """Return a single row of summary counts for the requested outputs."""
        run, outputs = self.run, self.options.outputs
        counts = [self.duplicate_ids().selectExpr("count(1) AS n_duplicate_ids")]
        if STATISTICS in outputs:
            monthly_comments = statistics.read_series(run, statistics.MONTHLY_COMMENTS)
            monthly_positives = statistics.read_series(
                run, statistics.MONTHLY_POSITIVES
            )
            counts += [
                monthly_comments.selectExpr(
                    "count(1) AS n_months", "sum(n) AS n_comments"
                ),
                monthly_positives.selectExpr("sum(n) AS n_marked"),
                statistics.read_wide_report(run).selectExpr(
                    "max(size(counts)) - 1 AS n_leaders"
                ),
            ]
        for output in (POSITIVES, NEGATIVES):
            if output in outputs:
                counts.append(
                    self.exported(output).selectExpr(f"count(1) AS n_{output}")
                )
        combined = union_all(counts, allow_missing=True)
        return combined.agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in combined.columns)
        )

    def _records(self, kind: RecordKind, month: str | None = None) -> DataFrame:
        if self.options.parsed:
            return read_typed_records(self.run.spark, kind, self._inputs[kind], month)
        return ingest(self.run, kind, self._inputs[kind], month).records

    def _comments(self, month: str | None = None) -> DataFrame:
        comments = self._records(COMMENTS, month)
        if self.options.unescape:
            return with_label(comments.withColumn("text", unescape_brackets("text")))
        return comments

    @cached_property
    def _repeated_ids(self) -> DataFrame:
        path = self.run.save(
            "repeated-ids", lambda: sinks.parquet(find_duplicate_ids(self._comments()))
        )
        return self.run.spark.read.schema("id bigint, n_rows bigint").parquet(path)

    def _unique_comments(self) -> DataFrame:
        return drop_matching(
            self._comments(), self._repeated_ids, "id", are_distinct=True
        )

    @cached_property
    def _activity(self) -> DataFrame:
        path = self.run.save(
            "activity",
            lambda: sinks.parquet(community_activity(self._unique_comments())),
        )
        return self.run.spark.read.schema(schemas.ACTIVITY).parquet(path)

    @cached_property
    def _leaders(self) -> list[str]:
        return leader_names(self._activity, self.options.top_communities)

    @cached_property
    def _eligible(self) -> DataFrame:
        rules = self.options.rules
        allowlist = self._allowlist
        post_ids = selection.select_clean_post_ids(
            self._records(POSTS), allowlist, rules
        )
        comments = self._comments(self.options.export_month)
        duplicate_ids = self._repeated_ids
        eligible = selection.select_eligible_comments(
            comments, duplicate_ids, post_ids, allowlist, rules
        )
        # Materialize because negative sampling scans these rows twice.
        return materialize(eligible) if NEGATIVES in self.options.outputs else eligible

    def _write_duplicate_ids(self) -> None:
        self.run.save(
            DUPLICATE_IDS,
            lambda: sinks.json_lines_writer(expand_duplicate_ids(self._repeated_ids)),
        )

    def _write_statistics(self) -> None:
        run, activity = self.run, self._activity
        spoiler_activity = activity.filter("n_positives > 0")
        if self.options.month is not None:
            spoiler_activity = spoiler_activity.filter(
                F.col("month") == self.options.month
            )
        counts = spoiler_activity.groupBy("subreddit").agg(
            F.sum("n_positives").alias("n")
        )
        run_concurrently(
            run.spark,
            lambda: statistics.write_monthly_totals(run, activity),
            lambda: statistics.write_wide_report(run, activity, self._leaders),
            lambda: statistics.write_ranking(run, counts),
        )

    def _write_exports(self) -> None:
        if POSITIVES in self.options.outputs:
            self.run.save(
                POSITIVES,
                lambda: sinks.json_lines_writer(selection.positives(self._eligible)),
            )
        if NEGATIVES in self.options.outputs:
            self.run.save(
                NEGATIVES, lambda: sinks.json_lines_writer(self._sample_negatives())
            )

    def _sample_negatives(self) -> DataFrame:
        plan = materialize(sampling.build_sampling_plan(self._eligible))
        # Logs at most one warning per allowlist entry.
        for row in plan.filter("shortfall").toLocalIterator():
            _log.warning(
                "%s has %d positives but only %d eligible negatives",
                row.subreddit,
                row.n_pos,
                row.n_neg,
            )
        exact = self.options.exact_balance
        sample_fn = (
            sampling.sample_negatives_exactly if exact else sampling.sample_negatives
        )
        return sample_fn(self._eligible, plan, self.options.seed)


def collect(run: Run, options: CollectOptions) -> Collection:
    """Run or resume the collection job. Dumps are parsed once, regardless of the outputs."""
    collection = Collection(run, options)
    collection.write()
    return collection
