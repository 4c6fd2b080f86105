"""Forest roots and connected components, computed in a logarithmic number of passes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotveil.operators.joins import lookup_join
from plotveil.storage import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
    drop_scratch_tables,
)

# Each pass divides the remaining tree depth by this value plus one.
_JUMPS_PER_PASS = 4


def _follow_pointers(df: DataFrame, pointers: DataFrame) -> DataFrame:
    """Advance each row's `root` by one pointer, setting `arrived` if there is none to follow."""
    next_pointers = pointers.selectExpr(
        "id AS root", "root AS next", "hops AS next_hops"
    )
    return lookup_join(df, next_pointers, "root", "left").selectExpr(
        "id",
        "coalesce(next, root) AS root",
        "hops + zeroifnull(next_hops) AS hops",
        "next IS NULL AS arrived",
    )


def _resolve_pointers(pointers: DataFrame) -> DataFrame:
    advanced = pointers
    for _ in range(_JUMPS_PER_PASS):
        advanced = _follow_pointers(advanced, pointers)
    advanced, n_unresolved = materialize_with_metrics(advanced, "count_if(NOT arrived)")
    if not n_unresolved:
        return advanced
    # Unresolved ids form a smaller, shallower forest whose roots are true roots or resolved ids.
    resolved = advanced.filter("arrived")
    return resolved.union(
        _follow_pointers(_resolve_pointers(advanced.filter("NOT arrived")), resolved)
    )


def find_roots(parent_edges: DataFrame) -> DataFrame:
    """Return the `root` and the number of `hops` to it for each `id` that has a `parent`.

    `parent_edges` must be acyclic, with one row per non-root id and none for roots. Uses pointer
    jumping: each id adopts the pointer of its target, so a chain of length n needs O(log n) passes.
    Each pass processes only the ids that the previous pass left unresolved.
    """
    pointers = materialize(parent_edges.selectExpr("id", "parent AS root", "1 AS hops"))
    resolved = _resolve_pointers(pointers)
    drop_scratch_tables(pointers)
    return resolved.drop("arrived")


def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each value of `column` that matches an `id` in `roots` with its `root`."""
    joined = lookup_join(
        df, roots.select(F.col("id").alias(column), "root"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")


def _find_merged_ids(edges: DataFrame) -> DataFrame:
    """Return the `component` of every `id` except the smallest id in each component."""
    labels = edges.selectExpr("a AS id", "b AS component").limit(0)
    scratch_tables = ()
    while True:
        edges = edges.filter("a != b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
        edges, n_edges = materialize_with_metrics(edges.distinct(), "count(1)")
        drop_scratch_tables(*scratch_tables)
        scratch_tables = (edges,)
        if not n_edges:
            return labels
        roots = find_roots(edges.groupBy("a").agg(F.min("b")).toDF("id", "parent"))
        merged = roots.selectExpr("id", "root AS component")
        labels = relabel(labels, "component", roots).unionByName(merged)
        edges = relabel(relabel(edges, "a", roots), "b", roots)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected `id` in a two-column edge list with the smallest id in its `component`.

    Each iteration attaches every id to its smallest neighbour and contracts the resulting trees
    into their roots. Two iterations at least halve the number of ids that still have an edge.
    """
    labels = materialize_with_cleanup(
        edges.sparkSession, lambda: _find_merged_ids(edges.toDF("a", "b"))
    )
    return labels.unionByName(
        labels.selectExpr("component AS id", "component").distinct()
    )
