"""Derives id-level neighbour results from pairs of similar token sets.

`members` is always a many-to-many mapping of distinct (`id`, `set_id`) rows: a set can have a very
large number of ids, and an id can have several sets. Two different ids are neighbours if they have
identical or similar sets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotveil.operators.joins import drop_matching, keep_matching, lookup_join
from plotveil.operators.ordering import top_n_per_group
from plotveil.session import shuffle_partitions
from plotveil.storage import materialize

IDS_PER_CHUNK = 1000


def symmetrize_pairs(pairs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each pair in both directions as (`set_id`, `near_set`)."""
    both_directions = "stack(2, set_a, set_b, set_b, set_a) AS (set_id, near_set)"
    return pairs.selectExpr(both_directions, *extra_columns)


def with_self_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Append a self-pair for each set with multiple ids, leaving its other columns null."""
    shared_sets = members.groupBy("set_id").count().filter("count > 1")
    self_pairs = shared_sets.selectExpr("set_id AS set_a", "set_id AS set_b")
    return pairs.unionByName(self_pairs, allowMissingColumns=True)


def expand_to_id_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return every pair of neighbours `id_a` < `id_b` with their minimum `distance`.

    Each set's ids are chunked to spread the pairs of a heavily duplicated text across many tasks.
    """
    n_chunks = F.expr(f"int(ceil(count(1) / {IDS_PER_CHUNK})) AS n_chunks")
    chunked = lookup_join(members, members.groupBy("set_id").agg(n_chunks), "set_id")
    chunk = F.expr("pmod(hash(id), n_chunks) AS chunk")
    chunks = materialize(
        chunked.groupBy("set_id", chunk).agg(F.collect_list("id").alias("ids"))
    )

    shared_sets = (
        chunks.filter("size(ids) > 1 OR chunk > 0").select("set_id").distinct()
    )
    links = pairs.selectExpr("set_a", "set_b", "1 - shared / total AS distance").union(
        shared_sets.selectExpr("set_id", "set_id", "0D")
    )
    for side in "ab":
        side_chunks = chunks.toDF(f"set_{side}", f"chunk_{side}", f"ids_{side}")
        links = links.join(side_chunks, f"set_{side}")
    # One row can explode into a million, so AQE must not coalesce these partitions by size.
    n_partitions = shuffle_partitions(pairs.sparkSession)
    return (
        links.filter("set_a != set_b OR chunk_a <= chunk_b")
        .repartition(n_partitions, "set_a", "set_b", "chunk_a", "chunk_b")
        .selectExpr("explode(ids_a) AS a", "ids_b", "distance")
        .selectExpr("a", "explode(ids_b) AS b", "distance")
        .filter("a != b")
        .groupBy(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"))
        .agg(F.min("distance").alias("distance"))
    )


def count_neighbours(
    links: DataFrame, members: DataFrame, *group_columns: str
) -> DataFrame:
    """Return `n_neighbours` per `id` and `group_columns`, omitting ids without neighbours.

    `links` must come from `with_self_pairs`. Id pairs are never enumerated. Instead, ids with the
    same linked sets share a `profile` and are counted together. Among a profile's adjacent sets,
    the one with the most ids is counted in full, so only the others need deduplicating.
    """
    adjacency = symmetrize_pairs(links, *group_columns)
    adjacency = materialize(
        adjacency.union(
            adjacency.selectExpr("set_id", "set_id", *group_columns)
        ).distinct()
    )
    linked = keep_matching(members, adjacency, "set_id")
    profile = F.expr(
        "bit_xor(xxhash64(0, set_id)) || ':' || bit_xor(xxhash64(1, set_id))"
    )
    linked = materialize(
        lookup_join(linked, linked.groupBy("id").agg(profile.alias("profile")), "id")
    )
    set_profiles = linked.groupBy("set_id", "profile").agg(F.count("*").alias("n_ids"))
    set_sizes = linked.groupBy("set_id").count().toDF("near_set", "n_ids")

    keys = ["profile", *group_columns]
    adjacent_sets = lookup_join(
        set_profiles.join(adjacency, "set_id").select(*keys, "near_set"),
        set_sizes,
        "near_set",
    )
    largest = adjacent_sets.groupBy(*keys).agg(
        F.max(F.struct("n_ids", "near_set")).alias("top")
    )
    largest = materialize(
        largest.selectExpr(*keys, "top.near_set AS top_set", "top.n_ids")
    )
    other_profiles = (
        lookup_join(adjacent_sets.drop("n_ids"), largest.drop("n_ids"), keys)
        .filter("near_set != top_set")
        .join(set_profiles.toDF("near_set", "other", "n_ids"), "near_set")
        .select(*keys, "top_set", "other", "n_ids")
        .distinct()
    )
    counted = set_profiles.selectExpr("set_id AS top_set", "profile AS other")
    uncounted = drop_matching(other_profiles, counted, counted.columns)
    counts = (
        largest.unionByName(uncounted.drop("other"))
        .groupBy(*keys)
        .agg(F.expr("sum(n_ids) - 1 AS n_neighbours"))
        .filter("n_neighbours > 0")
        .groupBy("profile")
        .agg(F.collect_list(F.struct(*group_columns, "n_neighbours")).alias("counts"))
    )
    id_profiles = linked.select("id", "profile").distinct()
    return lookup_join(id_profiles, counts, "profile").selectExpr(
        "id", "inline(counts)"
    )


def find_min_neighbour_ids(links: DataFrame, members: DataFrame) -> DataFrame:
    """Return the smallest neighbour id for each `id`; `links` must come from `with_self_pairs`."""

    def collect_two_smallest_ids(df: DataFrame) -> DataFrame:
        # Two are enough, because at most one of them is excluded as the id itself.
        smallest = top_n_per_group(df, "set_id", "id", n=2)
        return smallest.groupBy("set_id").agg(F.collect_list("id").alias("ids"))

    min_ids = collect_two_smallest_ids(members).withColumnRenamed("set_id", "near_set")
    candidates = lookup_join(symmetrize_pairs(links), min_ids, "near_set").selectExpr(
        "set_id", "explode(ids) AS id"
    )
    return (
        lookup_join(members, collect_two_smallest_ids(candidates.distinct()), "set_id")
        .groupBy("id")
        .agg(F.expr("min(array_min(array_remove(ids, id))) AS first_neighbour"))
        .filter("first_neighbour IS NOT NULL")
    )
