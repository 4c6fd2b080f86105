"""Similarity self-joins over distinct token sets, given as `set_id` and `tokens`.

If the sets have a `family` column, pairs within the same family are excluded. Every result has
`set_a`, `set_b`, their intersection size `shared` and their union size `total`.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotveil.operators.joins import (
    keep_matching,
    keep_duplicate_keys,
    lookup_join,
    union_all,
)
from plotveil.operators.similarity import blocks, leaders
from plotveil.operators.similarity.buckets import (
    Buckets,
    find_candidate_pairs,
    join_postings,
)
from plotveil.operators.similarity.minhash import Banding, build_band_postings
from plotveil.operators.similarity.prefix_filter import (
    build_prefix_postings,
    sort_tokens_by_rarity,
    split_skewed_buckets,
)
from plotveil.operators.similarity.threshold import JaccardThreshold
from plotveil.operators.similarity.token_sets import (
    filter_similar_pairs,
    verify,
    with_size_and_sketch,
)
from plotveil.storage import materialize, materialize_with_metrics, drop_scratch_tables

# Above this distance, texts can match on their most common words alone.
_LOOSE_DISTANCE_CUTOFF = 0.8

# Minimum factor by which the pivot count grows between heuristic passes, up to `_VERIFY_COST`.
_PIVOT_GROWTH_FACTOR = 16

# Approximate cost of verifying one pair, measured in sketch comparisons. The heuristic passes stop
# once fewer than one in this many candidates match, since matches then add little to the cost of
# the exact search.
_VERIFY_COST = 1000


def _stored(sets: DataFrame) -> DataFrame:
    if "family" not in sets.columns:
        sets = sets.selectExpr("*", "string(NULL) AS family")
    return materialize(with_size_and_sketch(sets))


def _exact_pairs(buckets: Buckets, sets: DataFrame) -> DataFrame:
    candidates = find_candidate_pairs(
        split_skewed_buckets(buckets, sets), buckets.threshold
    )
    return verify(candidates, sets, buckets.threshold)


def find_all_pairs(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return every pair of similar sets."""
    sets = _stored(sort_tokens_by_rarity(sets))
    return _exact_pairs(
        Buckets.measure(build_prefix_postings(sets, threshold), threshold), sets
    )


def find_pairs_for_aggregation(
    sets: DataFrame, threshold: JaccardThreshold, carry: str
) -> DataFrame:
    """Like `find_all_pairs`, but optimized for a downstream aggregation.

    The `carry` column of the sets is passed through as `{carry}_a` and `{carry}_b`.

    A pair is emitted only from the bucket of its first shared tokens, so no deduplication is
    needed. In dense buckets it is verified within its tile, so the pairs of a near-duplicate
    cluster are never shuffled.
    """
    sets = _stored(sort_tokens_by_rarity(sets))
    buckets = Buckets.measure(build_prefix_postings(sets, threshold), threshold)
    postings = split_skewed_buckets(buckets, sets)
    payloads = sets.select("set_id", "tokens", carry)
    pair_columns = ["a.depth"]
    for side in "ab":
        # An unsplittable bucket only covers pairs that share no other token, so check the whole set.
        prefix_length = (
            f"if({side}.fan_out IS NULL, {side}.size, {side}.skipped + {side}.depth)"
        )
        pair_columns += [
            f"{side}.set_id AS set_{side}",
            f"{prefix_length} AS through_{side}",
        ]

    pairs = join_postings(postings.filter("NOT dense"), threshold).selectExpr(
        *pair_columns
    )
    for side in "ab":
        side_payloads = payloads.toDF(
            f"set_{side}", f"tokens_{side}", f"{carry}_{side}"
        )
        pairs = lookup_join(pairs, side_payloads, f"set_{side}")
    payload_columns = (
        f"{side}.{name} AS {name}_{side}" for side in "ab" for name in ("tokens", carry)
    )
    dense_pairs = join_postings(
        lookup_join(postings.filter("dense"), payloads, "set_id"), threshold
    )
    prefixes = ", ".join(f"slice(tokens_{side}, 1, through_{side})" for side in "ab")
    pairs = pairs.unionByName(dense_pairs.selectExpr(*pair_columns, *payload_columns))
    unique_pairs = pairs.filter(f"size(array_intersect({prefixes})) = depth")
    return filter_similar_pairs(unique_pairs, threshold, f"{carry}_a", f"{carry}_b")


def _build_postings(
    sets: DataFrame, threshold: JaccardThreshold, settled: str | None
) -> DataFrame:
    """Build prefix postings, excluding buckets that contain only the `settled` family."""
    postings = build_prefix_postings(sets, threshold)
    if settled is None:
        return postings
    active_buckets = materialize(
        postings.filter(F.col("family") != settled).select("bucket").distinct()
    )
    return keep_matching(postings, active_buckets, "bucket", are_distinct=True)


def _find_heuristic_pairs(
    buckets: Buckets,
    sets: DataFrame,
    update_families: Callable[[DataFrame, DataFrame], DataFrame],
    settled: str | None,
) -> list[DataFrame]:
    """Return the similar pairs from each heuristic pass. Only sets in skewed buckets are shuffled."""
    threshold = buckets.threshold
    results = []
    n_pivots = 0
    skewed_sets = materialize(
        keep_matching(sets, buckets.placed().filter("work > 0"), "set_id")
    )
    buckets = replace(
        buckets, postings=_build_postings(skewed_sets, threshold, settled)
    )
    scratch_tables = [skewed_sets]
    while buckets.is_heavy() and n_pivots < _VERIFY_COST:
        if results:
            pivot_budget = buckets.n_postings // buckets.n_outsiders
            n_pivots = min(
                max(pivot_budget, n_pivots * _PIVOT_GROWTH_FACTOR), _VERIFY_COST
            )
            candidates = leaders.pair_within_buckets(buckets, n_pivots)
        else:
            candidates = leaders.pair_by_extreme_tokens(skewed_sets, threshold)
        pairs, n_pairs = materialize_with_metrics(
            verify(candidates, skewed_sets, threshold), "count(1)"
        )
        results.append(pairs)
        if n_pairs * _VERIFY_COST < n_pivots * buckets.n_outsiders:
            break
        skewed_sets = materialize(update_families(skewed_sets, pairs))
        buckets = buckets.with_new_families(
            _build_postings(skewed_sets, threshold, settled)
        )
        drop_scratch_tables(*scratch_tables)
        scratch_tables = [skewed_sets, buckets.loads]
    drop_scratch_tables(*scratch_tables)
    return results


def find_sufficient_pairs(
    sets: DataFrame,
    threshold: JaccardThreshold,
    update_families: Callable[[DataFrame, DataFrame], DataFrame],
    settled: str | None = None,
) -> DataFrame:
    """Return enough similar pairs to answer a query exactly, without enumerating all of them.

    A million templated texts produce half a trillion pairs, but about a million of those are
    enough to determine the connected components or which sets have a neighbour.
    `update_families(sets, new_pairs)` must reassign families so that no further pair within a
    family could change the result.

    While the buckets are expensive to join, heuristic passes reduce the work, each trying more
    candidates for fewer sets. An exact search across families then finds the remaining pairs.

    If all matched sets join a single family, pass its name as `settled`. At a loose threshold,
    `blocks` then looks for one match per set. Buckets are built only if a very large number of
    sets remain unmatched, and only for those sets.
    """
    results = []
    if settled and threshold.max_distance > _LOOSE_DISTANCE_CUTOFF:
        results, is_complete = blocks.partners(sets, threshold, settled)
        if is_complete:
            return union_all(results)
        sets = update_families(sets, union_all(results))
    else:
        settled = None
    sets = _stored(sort_tokens_by_rarity(sets))
    buckets = Buckets.measure(_build_postings(sets, threshold, settled), threshold)
    if buckets.is_heavy():
        results.append(
            union_all(_find_heuristic_pairs(buckets, sets, update_families, settled))
        )
        sets, stale_sets = materialize(update_families(sets, results[-1])), sets
        drop_scratch_tables(stale_sets)
        buckets = buckets.with_new_families(_build_postings(sets, threshold, settled))
    return union_all([*results, _exact_pairs(buckets, sets)])


def find_minhash_pairs(
    sets: DataFrame, threshold: JaccardThreshold, banding: Banding
) -> DataFrame:
    """Return the similar pairs whose MinHash signatures match in at least one band."""
    sets = _stored(sets.withColumn("bands", banding.hashes("tokens")))
    # Most band hashes are unique to one set, so drop singleton buckets early.
    postings = materialize(keep_duplicate_keys(build_band_postings(sets), "bucket"))
    placed_postings = Buckets.measure(postings, threshold).placed()
    return verify(find_candidate_pairs(placed_postings, threshold), sets, threshold)
