"""Tests for reply trees and connected components."""

import itertools
import random

from plotveil.operators import threads
from plotveil.operators.graphs import connected_components
from tests.support import brute_force
from tests.support.forum import make_comment, comments, table, to_sorted_tuples


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(0)
    edges = [*itertools.pairwise(rng.sample(range(100), 100)), (500, 500)]
    edges += [(399, leaf) for leaf in range(300, 350)]
    edges += [tuple(rng.choices(range(-200, 0), k=2)) for _ in range(120)]
    actual = to_sorted_tuples(
        connected_components(table(spark, edges, "a long, b long"))
    )
    assert actual == sorted(brute_force.components(edges).items())


def test_thread_depths_handles_deep_chains_missing_parents_and_cycles(spark):
    parents = {n: n - 1 or None for n in range(1, 601)} | {
        700: 699,
        701: 702,
        702: 701,
        703: 703,
    }
    rows = [
        make_comment(comment_id, parent_comment_id=parent_id)
        for comment_id, parent_id in parents.items()
    ]
    depths_df = threads.thread_depths(
        comments(spark, [*rows, make_comment(600), rows[5]])
    )
    assert to_sorted_tuples(depths_df) == [
        *((comment_id, 1, comment_id - 1, True) for comment_id in range(1, 601)),
        (700, 700, 0, False),
        (701, 701, 0, False),
        (702, 701, 1, False),
        (703, 703, 0, False),
    ]


def test_reply_maps_to_nearest_spoiler_ancestor(spark):
    rows = (
        make_comment(n, parent_comment_id=n - 1, contains_spoiler=n in (2, 5))
        for n in range(1, 7)
    )
    replies_df = threads.replies_to_spoilers(comments(spark, rows))
    assert to_sorted_tuples(replies_df, "id", "spoiler_id", "hops") == [
        (3, 2, 1),
        (4, 2, 2),
        (6, 5, 1),
    ]
