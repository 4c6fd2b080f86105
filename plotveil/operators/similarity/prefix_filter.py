"""Prefix filtering for exact similarity joins.

With tokens in a global order, rarest first, the first token that two similar sets share falls in a
short prefix of both, and in an even shorter prefix of the smaller set (Xiao, Wang, Lin and Yu,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). Bucketing by prefix token and
size band therefore has no false negatives, and distances are still computed on all tokens.

In a large corpus even rare tokens occur in many sets. The second shared token falls in a prefix
one token longer, so a skewed bucket can be split on that token, and then recursively on later ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotveil.operators.joins import (
    drop_matching,
    keep_matching,
    lookup_join,
    union_all,
)
from plotveil.operators.similarity.buckets import SET_COLUMNS, Buckets
from plotveil.operators.similarity.threshold import JaccardThreshold
from plotveil.storage import materialize, materialize_with_metrics

_MAX_TOKENS_PER_BUCKET = 4

# Approximate cost of storing and shuffling one extra posting, measured in sketch comparisons.
POSTING_COST = 256


def sort_tokens_by_rarity(sets: DataFrame) -> DataFrame:
    """Sort each set's `tokens` rarest first and add `n_private`, the number unique to that set.

    The top byte of each token hash is replaced by its frequency class, so a numeric sort suffices.
    """
    keys = [name for name in sets.columns if name != "tokens"]
    occurrences = sets.selectExpr(*keys, "explode_outer(tokens) AS token")
    frequencies = occurrences.groupBy("token").count().filter("count > 1")
    sort_key = "shiftleft(bigint(2 * log2(coalesce(count, 1))), 56) | shiftrightunsigned(token, 8)"
    return (
        lookup_join(occurrences, frequencies, "token", "left")
        .groupBy(*keys)
        .agg(
            F.expr(f"sort_array(collect_list({sort_key})) AS tokens"),
            F.expr("int(count_if(count IS NULL)) AS n_private"),
        )
    )


def _max_missing_as_larger(threshold: JaccardThreshold) -> str:
    """Return SQL for how many of a set's tokens can be missing from any similar set."""
    return f"int(size - {threshold.min_partner_size('size')})"


def _max_missing_as_smaller(threshold: JaccardThreshold) -> str:
    """Return SQL for how many of a set's tokens can be missing from a similar set at least as large."""
    return f"int(size - {threshold.min_overlap('size', 'size')})"


def build_prefix_postings(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Index sorted sets by prefix token, in every size band that could contain a smaller match."""
    max_missing = _max_missing_as_larger(threshold)
    own_band = threshold.size_band("size")
    lowest_band = threshold.size_band(threshold.min_partner_size("size"))
    return (
        sets.filter(
            f"n_private <= {max_missing} AND {threshold.admits('size', 'size + 1')}"
        )
        .selectExpr("*", f"explode(sequence({lowest_band}, {own_band})) AS band")
        .selectExpr("*", f"explode(sequence(n_private, {max_missing})) AS skipped")
        .selectExpr(
            *SET_COLUMNS,
            "xxhash64(tokens[skipped], band) AS bucket",
            "1 AS depth",
            "bigint(NULL) AS parent",
            "skipped",
            f"band = {own_band} AND skipped <= {_max_missing_as_smaller(threshold)} AS indexed",
            "get(tokens, skipped - 1) AS previous",
            f"{max_missing} - skipped + 1 AS fan_out",
        )
    )


def _split_by_next_token(
    postings: DataFrame, sets: DataFrame, threshold: JaccardThreshold, depth: int
) -> DataFrame:
    """Split buckets keyed on `depth` shared tokens by each possible next shared token."""
    max_missing = _max_missing_as_larger(threshold)
    inherited_columns = [*SET_COLUMNS, "previous", "bucket AS parent"]
    extended = (
        lookup_join(postings, sets.select("set_id", "tokens"), "set_id")
        .selectExpr("*", f"explode(sequence(skipped, {max_missing})) AS next_skipped")
        .filter(f"next_skipped + {depth} < size")
        .selectExpr(
            *inherited_columns,
            f"xxhash64(bucket, tokens[next_skipped + {depth}]) AS bucket",
            "depth + 1 AS depth",
            "next_skipped AS skipped",
            f"indexed AND next_skipped <= {_max_missing_as_smaller(threshold)} AS indexed",
            f"{max_missing} - next_skipped + 1 AS fan_out",
        )
    )
    # Sets small enough to match without another shared token stay together in one child bucket.
    unsplittable = postings.filter(
        f"{threshold.min_partner_size('size')} <= {depth}"
    ).selectExpr(
        *inherited_columns,
        "xxhash64(bucket) AS bucket",
        *("depth", "skipped", "indexed", "int(NULL) AS fan_out"),
    )
    return extended.unionByName(unsplittable)


def _select_buckets_to_split(loads: DataFrame, children: Buckets) -> DataFrame:
    """Return the buckets where splitting more than halves the work.

    Buckets of mutually similar sets never qualify.
    """
    if children.loads is None:
        return loads.select("bucket")
    child_work = (
        children.loads.groupBy("parent").agg(F.sum("work")).toDF("bucket", "work_left")
    )
    joined = lookup_join(loads, child_work, "bucket", "left")
    return joined.filter("2 * coalesce(work_left, 0) < work").select("bucket")


def split_skewed_buckets(buckets: Buckets, sets: DataFrame) -> DataFrame:
    """Split skewed buckets wherever that reduces work, and return the `Buckets.placed` postings."""
    threshold, final_postings = buckets.threshold, []
    for depth in range(1, _MAX_TOKENS_PER_BUCKET):
        if not buckets.is_heavy():
            break
        skewed_loads = buckets.loads.filter(f"work > {POSTING_COST} * fan_out")
        if skewed_loads.isEmpty():
            break
        skewed_postings = keep_matching(buckets.postings, skewed_loads, "bucket")
        postings = materialize(
            _split_by_next_token(skewed_postings, sets, threshold, depth)
        )
        children = Buckets.measure(postings, threshold)
        to_split, n_to_split = materialize_with_metrics(
            _select_buckets_to_split(skewed_loads, children), "count(1)"
        )
        if not n_to_split:
            break
        final_postings.append(drop_matching(buckets.placed(), to_split, "bucket"))
        buckets = children.with_parents(to_split.toDF("parent"))
    return union_all([*final_postings, buckets.placed()])
