"""Counts neighbours per id without materializing the pairs within near-duplicate clusters.

Most ids have a single token set, so the id counts of similar sets can be summed as pairs are
found. A set is flagged `tangled` if one of its ids also has another set. Such an id could be
double-counted, so only pairs involving these sets are materialized and passed to `neighbours`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotveil.operators.joins import flag_matching, lookup_join, union_all
from plotveil.operators.similarity import neighbours, search
from plotveil.operators.similarity.threshold import JaccardThreshold
from plotveil.storage import materialize


@dataclass(frozen=True)
class NeighbourCounts:
    """Set-level neighbour results.

    `listed` contains the explicit (`set_a`, `set_b`) pairs. `summed` contains, per `set_id`, the
    aggregated member statistics of its remaining similar sets.
    """

    listed: DataFrame
    summed: DataFrame


def aggregate_members(members: DataFrame, is_new_expr: str = "true") -> DataFrame:
    """Aggregate each `set_id` into a `holders` struct of `n_ids`, `n_new`, `first_id` and `tangled`."""
    multi_set_ids = members.groupBy("id").count().filter("count > 1")
    fields = f"count(1) n_ids, count_if({is_new_expr}) n_new, min(id) first_id, any(edited) tangled"
    flagged = flag_matching(members, multi_set_ids, "id", "edited", are_distinct=True)
    return flagged.groupBy("set_id").agg(F.expr(f"struct({fields}) AS holders"))


def count_set_neighbours(
    sets: DataFrame, threshold: JaccardThreshold, level: str = "0"
) -> NeighbourCounts:
    """Count the neighbours of sets that have a `holders` column.

    `level` is a SQL expression over each pair's `shared` and `total`, used as a grouping key.
    """
    both_directions = "stack(2, set_a, set_b, holders_b, set_b, set_a, holders_a)"
    is_listed = "holders_a.tangled OR holders_b.tangled AS is_listed"
    counts = materialize(
        search.find_pairs_for_aggregation(sets, threshold, carry="holders")
        .selectExpr(
            f"{level} AS level",
            is_listed,
            f"{both_directions} AS (set_id, other, near)",
        )
        .filter("NOT is_listed OR set_id < other")
        .groupBy("set_id", F.expr("if(is_listed, other, NULL) AS set_b"), "level")
        .agg(
            F.sum("near.n_ids").alias("n_ids"),
            F.sum("near.n_new").alias("n_new"),
            F.min("near.first_id").alias("first_id"),
        )
    )
    pairs = counts.filter("set_b IS NOT NULL").selectExpr(
        "set_id AS set_a", "set_b", "level"
    )
    return NeighbourCounts(pairs, counts.filter("set_b IS NULL").drop("set_b"))


def _neighbour_deltas_from_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return each `id`'s neighbour count over all members and its negated count without new ones.

    Both are computed in one pass over two copies of the ids and sets, distinguished by a sign.
    """

    def append_sign(column: str) -> str:
        return f"{column} || binary(string(sign)) AS {column}"

    members = members.selectExpr(
        "*", "explode(if(is_new, array(1), array(1, -1))) AS sign"
    )
    members = members.selectExpr("struct(id, sign) AS id", append_sign("set_id"))
    pairs = pairs.selectExpr("*", "explode(array(1, -1)) AS sign")
    links = neighbours.with_self_pairs(
        pairs.selectExpr(append_sign("set_a"), append_sign("set_b")), members
    )
    counts = neighbours.count_neighbours(links, members)
    return counts.selectExpr("id.id", "id.sign * n_neighbours AS n_neighbours")


def count_new_neighbours(
    sets: DataFrame, members: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the `n_neighbours` each `id` gains from members flagged `is_new`, omitting zero counts.

    `first_neighbour` is a neighbour id no greater than any of the new neighbours. `members` must
    include every set of every id reachable from a new member, and `sets` must include those that
    may be similar to another set.
    """
    family = F.expr("if(holders.n_new = 0 AND NOT holders.tangled, 'unchanged', NULL)")
    sets = lookup_join(sets, aggregate_members(members, "is_new"), "set_id").withColumn(
        "family", family
    )
    counts = count_set_neighbours(sets, threshold)
    partial_results = [
        lookup_join(members, counts.summed, "set_id").selectExpr(
            "id",
            "if(is_new, n_ids, n_new) AS n_neighbours",
            "first_id AS first_neighbour",
        ),
        _neighbour_deltas_from_pairs(counts.listed, members),
        neighbours.find_min_neighbour_ids(
            neighbours.with_self_pairs(counts.listed, members), members
        ),
    ]
    return sum_neighbour_counts(union_all(partial_results, allow_missing=True))


def sum_neighbour_counts(deltas: DataFrame) -> DataFrame:
    """Aggregate `count_new_neighbours` rows by `id`, keeping only positive totals."""
    totals = deltas.groupBy("id").agg(
        F.sum("n_neighbours").alias("n_neighbours"),
        F.min("first_neighbour").alias("first_neighbour"),
    )
    return totals.filter("n_neighbours > 0")
