"""Finds, removes and clusters rows with near-duplicate texts.

Texts are compared by the Jaccard distance of their token sets, 1 - intersection / union, so case,
token order and repeated tokens are ignored. Two different ids are *neighbours* if they have rows
at a distance strictly below `max_distance`. A text without tokens matches nothing. All tokens of a
text are used, and every function is exact unless its name says otherwise.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotveil.operators.graphs import connected_components, relabel
from plotveil.operators.joins import (
    drop_matching,
    flag_matching,
    keep_matching,
    lookup_join,
)
from plotveil.operators.similarity import neighbours, screen, search, tallies
from plotveil.operators.similarity.minhash import BAND_WIDTH, MINHASH_SEED, Banding
from plotveil.operators.similarity.threshold import JaccardThreshold
from plotveil.operators.similarity.token_sets import Corpus
from plotveil.storage import materialize

MAX_DISTANCE = 0.1


def _find_all_pairs(corpus: Corpus, threshold: JaccardThreshold) -> DataFrame:
    return search.find_all_pairs(
        screen.filter_candidates(corpus, threshold).sets(), threshold
    )


def find_similar_pairs(corpus: Corpus, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Return all neighbour pairs `id_a` < `id_b`, with the minimum `distance` between their rows.

    A text with n copies yields n (n - 1) / 2 rows. To remove or cluster near duplicates, use
    `drop_near_duplicates` or `cluster_near_duplicates`, which never enumerate these pairs.
    """
    return neighbours.expand_to_id_pairs(
        _find_all_pairs(corpus, JaccardThreshold(max_distance)), corpus.members()
    )


def find_approximate_similar_pairs(
    corpus: Corpus,
    max_distance: float = 0.3,
    miss_rate: float = 0.01,
    seed: int = MINHASH_SEED,
    band_width: int = BAND_WIDTH,
) -> DataFrame:
    """Approximate `find_similar_pairs` with MinHash LSH, whose cost doesn't depend on rare tokens.

    A pair at the threshold is missed with probability `miss_rate`, a closer pair far less often,
    and a pair at distance 0 never. Reported pairs and distances are exact, and whether a pair is
    found depends only on its texts. Wider bands produce fewer false candidates but need more
    hashes per text.
    """
    threshold = JaccardThreshold(max_distance)
    members = corpus.members()
    banding = Banding.of(band_width, max_distance, miss_rate, seed)
    set_pairs = materialize(
        search.find_minhash_pairs(corpus.sets(), threshold, banding)
    )

    # An id with several texts may have matched on one that is not its closest, so recheck exactly.
    multi_text_members = keep_matching(
        members, members.groupBy("id").count().filter("count > 1"), "id"
    )
    matches = keep_matching(
        neighbours.symmetrize_pairs(set_pairs), multi_text_members, "set_id"
    )
    recheck_set_ids = multi_text_members.select("set_id").union(
        matches.select("near_set")
    )
    recheck_corpus = Corpus(
        materialize(keep_matching(corpus.rows, recheck_set_ids, "set_id"))
    )
    exact_pairs = neighbours.expand_to_id_pairs(
        _find_all_pairs(recheck_corpus, threshold), recheck_corpus.members()
    )
    exact_pairs = exact_pairs.withColumnRenamed("distance", "closest")
    pairs = neighbours.expand_to_id_pairs(set_pairs, members).join(
        exact_pairs, ["id_a", "id_b"], "left"
    )
    return pairs.select(
        "id_a", "id_b", F.least("distance", "closest").alias("distance")
    )


def find_near_duplicate_ids(
    corpus: Corpus, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Return the distinct `id`s that have at least one neighbour."""
    threshold = JaccardThreshold(max_distance)
    candidates = screen.filter_candidates(corpus, threshold)
    # Skip comparisons between sets that already have a neighbour, and between sets of the same id.
    family_expr = "if(copied, 'settled', 'id ' || first_id) AS family"
    sets = candidates.owners("tokens").selectExpr("set_id", "tokens", family_expr)

    def mark_matched(sets: DataFrame, pairs: DataFrame) -> DataFrame:
        flagged = flag_matching(
            sets, neighbours.symmetrize_pairs(pairs), "set_id", "paired"
        )
        return flagged.withColumn(
            "family", F.expr("if(paired, 'settled', family)")
        ).drop("paired")

    pairs = search.find_sufficient_pairs(
        sets, threshold, mark_matched, settled="settled"
    )
    duplicate_set_ids = corpus.owners().filter("copied").select("set_id")
    matched_set_ids = duplicate_set_ids.union(
        neighbours.symmetrize_pairs(pairs).select("set_id")
    )
    return keep_matching(corpus.rows, matched_set_ids, "set_id").select("id").distinct()


def drop_near_duplicates(
    df: DataFrame,
    max_distance: float = MAX_DISTANCE,
    id_column: str = "id",
    text: str = "text",
) -> DataFrame:
    """Remove all rows of every id that has a neighbour, without keeping a representative."""
    ids = find_near_duplicate_ids(Corpus.of(df, id_column, text), max_distance)
    return drop_matching(df, ids.toDF(id_column), id_column, are_distinct=True)


def keep_near_duplicates(
    df: DataFrame,
    max_distance: float = MAX_DISTANCE,
    id_column: str = "id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that `drop_near_duplicates` removes."""
    ids = find_near_duplicate_ids(Corpus.of(df, id_column, text), max_distance)
    return keep_matching(df, ids.toDF(id_column), id_column, are_distinct=True)


def _pairs_to_edges(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Map each pair of sets to an edge (`a`, `b`) between their values of `column`."""
    for side in "ab":
        endpoints = sets.selectExpr(f"set_id AS set_{side}", f"{column} AS {side}")
        pairs = lookup_join(pairs, endpoints, f"set_{side}")
    return pairs.select("a", "b")


def cluster_near_duplicates(
    corpus: Corpus, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Cluster ids into the connected components of the neighbour graph.

    Returns one row per `id` that has a neighbour. `cluster_id` is the smallest id in the cluster
    and `cluster_size` is the number of ids in it.
    """
    threshold = JaccardThreshold(max_distance)
    candidates = screen.filter_candidates(corpus, threshold)
    sets = candidates.owners("tokens").selectExpr(
        "set_id", "tokens", "first_id AS family"
    )

    def merge_families(sets: DataFrame, pairs: DataFrame) -> DataFrame:
        components = connected_components(_pairs_to_edges(pairs, sets, "family"))
        return relabel(sets, "family", components.toDF("id", "root"))

    pairs = search.find_sufficient_pairs(sets, threshold, merge_families)
    duplicate_edges = lookup_join(
        corpus.rows, corpus.owners().filter("copied"), "set_id"
    ).select("id", "first_id")
    edges = _pairs_to_edges(pairs, candidates.owners(), "first_id").union(
        duplicate_edges
    )
    clustered = connected_components(edges).toDF("id", "cluster_id")
    sizes = clustered.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return lookup_join(clustered, sizes, "cluster_id")


def count_neighbours_by_threshold(corpus: Corpus, percents: Sequence[int]) -> DataFrame:
    """Compute `n_neighbours` per `id` and `threshold_pct` in one search, omitting zero counts."""
    thresholds = {
        percent: JaccardThreshold(Fraction(percent, 100)) for percent in percents
    }
    loosest = thresholds[max(percents)]
    members = corpus.members()
    level_exprs = (
        f"if({t.admits('shared', 'total')}, {pct}, NULL)"
        for pct, t in thresholds.items()
    )
    sets = lookup_join(
        screen.filter_candidates(corpus, loosest).sets(),
        tallies.aggregate_members(members),
        "set_id",
    )
    set_counts = tallies.count_set_neighbours(
        sets, loosest, level=f"array_min(array({', '.join(level_exprs)}))"
    )

    # A pair that passes a threshold passes all looser ones, and identical sets pass all thresholds.
    passed_percents = F.filter(
        F.lit(list(percents)), lambda pct: pct >= F.zeroifnull("level")
    )
    pairs, set_totals = (
        df.withColumn("threshold_pct", F.explode(passed_percents))
        for df in (
            neighbours.with_self_pairs(set_counts.listed, members),
            set_counts.summed,
        )
    )
    id_totals = members.join(set_totals, "set_id").select(
        "id", "threshold_pct", "n_ids"
    )
    counts = neighbours.count_neighbours(pairs, members, "threshold_pct").union(
        id_totals
    )
    return counts.groupBy("id", "threshold_pct").agg(
        F.sum("n_neighbours").alias("n_neighbours")
    )
