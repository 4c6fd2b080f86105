"""Generates candidate pairs from sets that share a bucket, spreading skewed buckets across tasks.

A *posting* assigns one set to one bucket. Besides the set's `set_id`, `size` and sketch, it has:

    bucket    hash of the key shared by all sets in the bucket
    depth     number of tokens in that key, in an exact search
    parent    the bucket that this one was split from, if any
    skipped   number of the set's tokens that any match from this bucket is known to lack
    indexed   whether the set can be the smaller side of a pair here; it can always be the larger
    previous  a token of the set with an earlier bucket; sets sharing it were already compared there
    fan_out   number of postings that this one expands to if its bucket is split
    family    group of sets that need not be compared with each other; null if there is none

The comparisons in a bucket form a matrix, with the indexed postings as rows and all postings as
columns. The matrix of a skewed bucket is split into tiles, which are joined in separate tasks.
Comparisons within the bucket's largest family, its *main* family, are skipped.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotveil.operators.joins import keep_matching, lookup_join
from plotveil.operators.similarity.threshold import JaccardThreshold
from plotveil.operators.similarity.token_sets import SKETCH_COLUMNS
from plotveil.storage import materialize_with_metrics

SET_COLUMNS = ("set_id", "size", "family", *SKETCH_COLUMNS)

# A bucket with more postings than this is skewed ("crowded") and gets split, pruned or tiled.
CROWDED_ABOVE = 32

TILE_SIDE = 1024

# A bucket with more comparisons per token than this is dense, and worth joining the tokens to.
DENSE_ABOVE = 2

# Up to this many comparisons are cheaper to run than to optimize away.
SMALL_WORK = 1_000_000

_GRID_COLUMNS = ("main_rows", "other_rows", "main_columns", "other_columns")


@dataclass(frozen=True)
class Buckets:
    """Postings, with load statistics for their skewed buckets unless the load is negligible.

    `loads` has one row per `bucket`, with its `main_family`, the number of matrix rows and columns
    inside and outside that family, and `work`, the number of comparisons required.
    """

    postings: DataFrame
    threshold: JaccardThreshold
    loads: DataFrame | None = None
    # Totals over the skewed buckets; `n_outsiders` counts the postings outside the main families.
    work: float = 0
    n_postings: int = 0
    n_outsiders: int = 0

    @classmethod
    def measure(cls, postings: DataFrame, threshold: JaccardThreshold) -> "Buckets":
        """Detect the skewed buckets and compute their loads."""
        sizes = postings.groupBy("bucket").agg(
            F.expr("count(1) AS n"),
            F.expr("double(count(1)) * count_if(indexed) AS work"),
            F.expr("min(size) AS min_size"),
        )
        crowded, work = materialize_with_metrics(
            sizes.filter(f"n > {CROWDED_ABOVE}"), "sum(work)"
        )
        buckets = cls(postings, threshold)
        return buckets if work <= SMALL_WORK else buckets._weighed(crowded)

    def with_new_families(self, postings: DataFrame) -> "Buckets":
        """Return the same buckets with loads recomputed for postings whose families changed."""
        return Buckets(postings, self.threshold)._weighed(self.loads)

    def with_parents(self, parents: DataFrame) -> "Buckets":
        """Return only the buckets that were split from one of `parents`."""
        loads = (
            None if self.loads is None else keep_matching(self.loads, parents, "parent")
        )
        return replace(
            self, postings=keep_matching(self.postings, parents, "parent"), loads=loads
        )

    def is_heavy(self) -> bool:
        """Return whether the comparisons would cost more than another pass over the postings."""
        return self.work > SMALL_WORK + self.n_postings

    def placed(self) -> DataFrame:
        """Return the postings that can still match, with their load, `in_main` and `dense`."""
        if self.loads is None:
            null_load_exprs = (f"NULL AS {name}" for name in ("work", *_GRID_COLUMNS))
            return self.postings.selectExpr(
                "*", *null_load_exprs, "false AS in_main", "false AS dense"
            )
        loads = self.loads.select(
            "bucket", "min_size", "main_family", "work", *_GRID_COLUMNS
        )
        n_tokens = "min_size * (main_columns + other_columns)"
        dense_expr = f"(work > {DENSE_ABOVE} * {n_tokens}) IS TRUE AS dense"
        return (
            lookup_join(self.postings, loads, "bucket", "left")
            .filter(f"work IS NULL OR work > 0 AND {self._has_a_chance()}")
            .selectExpr(
                "*", "coalesce(family = main_family, false) AS in_main", dense_expr
            )
            .drop("min_size", "main_family")
        )

    def _has_a_chance(self) -> str:
        """Return a SQL predicate: enough tokens remain to match the bucket's smallest set."""
        return f"size - skipped >= {self.threshold.min_overlap('size', 'min_size')}"

    def _weighed(self, crowded: DataFrame) -> "Buckets":
        skewed_postings = lookup_join(
            self.postings, crowded.select("bucket", "min_size"), "bucket"
        )
        family_stats = skewed_postings.groupBy("bucket", "min_size", "family").agg(
            F.expr("min(parent) AS parent"),
            F.expr("sum(fan_out) AS fan_out"),
            F.expr(f"count_if({self._has_a_chance()} AND indexed) AS n_rows"),
            F.expr(f"count_if({self._has_a_chance()}) AS n_columns"),
        )
        loads, *totals = materialize_with_metrics(
            _compute_bucket_loads(family_stats),
            "sum(work)",
            "sum(main_columns + other_columns)",
            "sum(other_columns)",
        )
        return Buckets(self.postings, self.threshold, loads, *totals)


def _compute_bucket_loads(family_stats: DataFrame) -> DataFrame:
    n_comparisons = "double(n_rows) * n_columns"
    largest_family = f"max(struct({n_comparisons} AS area, family, n_rows, n_columns))"
    bucket_stats = family_stats.groupBy("bucket", "min_size").agg(
        F.expr("min(parent) AS parent"),
        *(F.sum(name).alias(name) for name in ("fan_out", "n_rows", "n_columns")),
        F.expr(f"{largest_family} FILTER (WHERE family IS NOT NULL) AS main"),
    )
    return bucket_stats.selectExpr(
        "bucket",
        "min_size",
        "parent",
        "fan_out",
        "main.family AS main_family",
        "zeroifnull(main.n_rows) AS main_rows",
        "zeroifnull(main.n_columns) AS main_columns",
        "n_rows - main_rows AS other_rows",
        "n_columns - main_columns AS other_columns",
        f"{n_comparisons} - zeroifnull(main.area) AS work",
    )


def _replicate_to_tiles(postings: DataFrame, axis: str, cross_axis: str) -> DataFrame:
    """Hash each posting to one tile index on `axis` and replicate it along `cross_axis`.

    The main family gets separate tiles, which have negative indices.
    """

    def tile_count_expr(postings: str) -> str:
        return f"int(ceil(zeroifnull({postings}) / {TILE_SIDE}))"

    main_index = f"-1 - pmod(hash(set_id), {tile_count_expr(f'main_{axis}s')})"
    other_index = (
        f"pmod(hash(set_id), greatest(1, {tile_count_expr(f'other_{axis}s')}))"
    )
    first_index = f"if(in_main, 0, -{tile_count_expr(f'main_{cross_axis}s')})"
    last_index = f"greatest(0, {tile_count_expr(f'other_{cross_axis}s')} - 1)"
    return postings.selectExpr(
        "*",
        f"if(in_main, {main_index}, {other_index}) AS tile_{axis}",
        f"explode(sequence({first_index}, {last_index})) AS tile_{cross_axis}",
    )


def candidate_predicate(threshold: JaccardThreshold) -> str:
    """Return a SQL predicate applying the family, size and sketch filters to sets `a` and `b`."""
    min_overlap = threshold.min_overlap("a.size", "b.size")
    hamming_distance = " + ".join(
        f"bit_count(a.{column} ^ b.{column})" for column in SKETCH_COLUMNS
    )
    return f"""
        {hamming_distance} <= a.size + b.size - 2 * {min_overlap}
        AND least(a.size, b.size) >= {min_overlap}
        AND coalesce(a.family != b.family, a.set_id != b.set_id)
    """


def join_postings(postings: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Self-join postings by bucket as `a` and `b`, applying positional, size and sketch filters."""
    min_overlap = threshold.min_overlap("a.size", "b.size")
    condition = f"""
        a.bucket = b.bucket AND a.tile_row = b.tile_row AND a.tile_column = b.tile_column
        AND coalesce(a.previous != b.previous, true)
        AND least(a.size - a.skipped, b.size - b.skipped) >= {min_overlap}
        AND {candidate_predicate(threshold)}
        AND (a.size < b.size OR a.size = b.size AND a.set_id < b.set_id)
    """
    smaller = _replicate_to_tiles(postings.filter("indexed"), "row", "column").alias(
        "a"
    )
    larger = _replicate_to_tiles(postings, "column", "row").alias("b")
    # Force a sort-merge join: the planner ignores explode fan-out and might broadcast the postings.
    return smaller.hint("merge").join(larger, F.expr(condition))


def find_candidate_pairs(postings: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return the distinct (`set_a`, `set_b`) pairs produced by `join_postings`."""
    pairs = join_postings(postings, threshold)
    return pairs.selectExpr("a.set_id AS set_a", "b.set_id AS set_b").distinct()
