"""Generates heuristic candidate pairs by pairing sets with a few representatives (*leaders*).

Sets are grouped by a blocking key, `class`. When a class is large because its sets are similar,
this links nearly all of them with a constant number of comparisons each. It is only an
optimization: the exact search finds any pairs that it misses.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotveil.operators.joins import lookup_join
from plotveil.operators.ordering import top_n_per_group
from plotveil.operators.similarity.buckets import (
    SET_COLUMNS,
    Buckets,
    candidate_predicate,
)
from plotveil.operators.similarity.threshold import JaccardThreshold

_BUCKETS_PER_FOLLOWER = 3


def _pair_with_leaders(
    keyed_sets: DataFrame, leaders: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    return (
        lookup_join(keyed_sets, leaders, "class")
        .select(F.struct(*SET_COLUMNS).alias("a"), F.explode("leaders").alias("b"))
        .filter(candidate_predicate(threshold))
        .selectExpr("a.set_id AS set_a", "b.set_id AS set_b")
    )


def pair_by_extreme_tokens(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Pair each sorted set with the smallest set that has the same rarest or commonest tokens."""
    min_overlap = f"int({threshold.min_overlap('size', 'size')})"
    rarest = "slice(tokens, n_private + 1, 2)"
    commonest = f"slice(tokens, -{min_overlap}, {min_overlap})"
    keyed_sets = sets.filter("n_private < size").selectExpr(
        "*", f"explode(array(xxhash64({rarest}), xxhash64({commonest}))) AS class"
    )
    smallest_set = F.min_by(F.struct(*SET_COLUMNS), F.struct("size", "set_id"))
    leaders = keyed_sets.groupBy("class").agg(F.array(smallest_set).alias("leaders"))
    return _pair_with_leaders(keyed_sets, leaders, threshold)


def pair_within_buckets(buckets: Buckets, n_leaders: int) -> DataFrame:
    """Within skewed buckets, pair sets outside the main family with random sets of similar size."""
    skewed_postings = buckets.placed().filter("work > 0")
    random_order = F.xxhash64(F.lit(n_leaders), "bucket", "set_id")
    size_class, smaller_size_class = (
        F.expr(f"xxhash64(bucket, int(log2(size)) - {n})") for n in (0, 1)
    )

    keyed_postings = skewed_postings.withColumn("class", size_class)
    leader_postings = top_n_per_group(
        keyed_postings, "class", F.desc("in_main"), random_order, n=n_leaders
    )
    leaders = leader_postings.groupBy("class").agg(
        F.collect_list(F.struct(*SET_COLUMNS)).alias("leaders")
    )

    non_main_postings = skewed_postings.filter("NOT in_main")
    followers = top_n_per_group(
        non_main_postings,
        "set_id",
        F.desc("work"),
        random_order,
        n=_BUCKETS_PER_FOLLOWER,
    )
    followers = followers.withColumn(
        "class", F.explode(F.array(size_class, smaller_size_class))
    )
    return _pair_with_leaders(followers, leaders, buckets.threshold)
