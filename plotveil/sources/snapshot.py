"""Reads snapshots: folders that hold the forum's data as Parquet tables named `NAME.parquet`."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotveil import schemas, storage
from plotveil.operators.joins import union_all
from plotveil.operators.labels import with_label
from plotveil.session import run_concurrently
from plotveil.sources.allowlist import parse_allowlist, require_non_empty
from plotveil.sources.exports import parse_created_timestamp
from plotveil.sources.records import COMMENTS, RECORD_KINDS, POSTS, RecordKind

_LINE_TABLES = {COMMENTS.name: "comment_lines", POSTS.name: "post_lines"}


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a Parquet table across all cores if it has too few row groups to use them.

    The shuffle is worthwhile before parsing or rendering. Large tables are never shuffled.
    """
    spark, files = df.sparkSession, df.inputFiles()
    num_row_groups = (
        len(files) * storage.count_row_groups(spark, unquote(files[0])) if files else 0
    )
    num_cores = spark.sparkContext.defaultParallelism
    return df.repartition(num_cores) if 2 * num_row_groups < num_cores else df


@dataclass(frozen=True)
class Snapshot:
    """Reads the tables of `schemas.SNAPSHOT_TABLES` from `folder`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str, spread: bool = False) -> DataFrame:
        """Read a table, applying `repartition_for_parallelism` if `spread` is true."""
        df = self.spark.read.schema(schemas.SNAPSHOT_TABLES[name]).parquet(
            self.path(name)
        )
        return repartition_for_parallelism(df) if spread else df

    def dump_lines(self, kind: RecordKind, spread: bool = True) -> DataFrame:
        """Read the raw dump lines for one record kind."""
        return self.table(_LINE_TABLES[kind.name], spread)

    def for_both_kinds(
        self, build_table: Callable[[RecordKind], DataFrame]
    ) -> DataFrame:
        """Union the results of `build_table` for comments and posts, adding a `kind` column."""
        tables = run_concurrently(
            self.spark, *(partial(build_table, kind) for kind in RECORD_KINDS)
        )
        return union_all(
            df.select(F.lit(kind.name).alias("kind"), "*")
            for kind, df in zip(RECORD_KINDS, tables, strict=True)
        )

    def comments(self, spread: bool = False) -> DataFrame:
        """Read the stored comments, which are unlabelled."""
        return self.table("forum_comments", spread)

    def labelled_comments(self) -> DataFrame:
        """Read the stored comments and add the `contains_spoiler` label."""
        return with_label(self.comments())

    def posts(self) -> DataFrame:
        """Read the stored posts."""
        return self.table("forum_posts")

    def exports(self, spread: bool = False) -> DataFrame:
        """Read the comments exported by earlier runs, parsing `created` as a timestamp."""
        return parse_created_timestamp(self.table("exported_comments", spread))

    def allowlist(self) -> DataFrame:
        """Read the allowlisted subreddits; raise ValueError if there are none."""
        return require_non_empty(parse_allowlist(self.table("allowlist")))
