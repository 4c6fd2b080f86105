"""Reconstructs comment reply trees.

An id's parent is the smallest `parent_comment_id` among its rows. The edge is used only if the
parent exists in the data and has a smaller id, which rules out cycles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotveil.operators.graphs import find_roots
from plotveil.operators.joins import keep_matching, lookup_join
from plotveil.storage import materialize


def _build_nodes(comments: DataFrame, *aggregates: Column) -> DataFrame:
    parent = F.min("parent_comment_id").alias("parent")
    return materialize(comments.groupBy("id").agg(parent, *aggregates))


def thread_depths(comments: DataFrame) -> DataFrame:
    """Return each id's topmost known ancestor `root_id` and its `depth` below that root.

    `complete` is false if the ancestor chain is broken, meaning the root itself references a parent.
    """
    nodes = _build_nodes(comments)
    edges = keep_matching(
        nodes.filter("parent < id"), nodes.selectExpr("id AS parent"), "parent"
    )
    depths = lookup_join(nodes, find_roots(edges), "id", "left").selectExpr(
        "id", "coalesce(root, id) AS root_id", "coalesce(hops, 0) AS depth"
    )
    roots = nodes.selectExpr("id AS root_id", "parent IS NULL AS complete")
    return lookup_join(depths, roots, "root_id")


def replies_to_spoilers(comments: DataFrame) -> DataFrame:
    """Return each non-spoiler `id` below a spoiler, with the nearest `spoiler_id` and `hops` to it.

    Replies often discuss a spoiler without marking it, which makes them unreliable negatives.
    """
    nodes = _build_nodes(comments, F.bool_or("contains_spoiler").alias("positive"))
    # Dropping their parent edges makes spoilers roots. Unknown parents are roots too, and are
    # filtered out below.
    node_roots = find_roots(nodes.filter("parent < id AND NOT positive"))
    spoilers = nodes.filter("positive").selectExpr("id AS root")
    return keep_matching(node_roots, spoilers, "root").withColumnRenamed(
        "root", "spoiler_id"
    )
