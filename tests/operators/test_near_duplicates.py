"""Tests for near-duplicate detection, checked against brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import pytest

from plotveil.operators import near_duplicates
from plotveil.operators.similarity import (
    blocks,
    buckets,
    minhash,
    neighbours,
    prefix_filter,
    screen,
)
from plotveil.operators.similarity.threshold import JaccardThreshold
from plotveil.operators.similarity.token_sets import Corpus
from tests.support import brute_force
from tests.support.forum import evaluate_expression, ids, table, to_sorted_tuples


def _generate_words(prefix, count, start=0):
    return " ".join(f"{prefix}{i}" for i in range(start, start + count))


def _generate_edge_case_rows():
    """Generate duplicates, templated texts, an edit chain, small-vocabulary texts, and reused ids."""
    rng = random.Random(0)
    texts = ["", " ", None, "lonely", *["Same same TEXT", "text same"] * 6]
    texts += [
        f"{_generate_words('form', 40)} {_generate_words(f'fill{n}-', n % 5)}"
        for n in range(60)
    ]
    texts += [_generate_words("chain", 30, start) for start in range(25)]
    texts += [_generate_words("limit", size) for size in (20, 19, 18, 14, 13, 1)]
    texts += [" ".join(rng.sample("abcdefghijklmnop", 1 + n % 13)) for n in range(250)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    rows += [(doc_id, rng.choice(texts)) for doc_id, _ in rng.sample(rows, 30)]
    return rows + [(2000, f"{_generate_words('own', 30)} edit{n}") for n in range(10)]


ROWS = _generate_edge_case_rows()


def _create_corpus(spark, rows):
    return Corpus.of(table(spark, rows, "id long, text string"))


@pytest.fixture(scope="module")
def corpus(spark):
    return _create_corpus(spark, ROWS)


@pytest.fixture(autouse=True)
def treat_as_large(monkeypatch):
    """Override thresholds so a few hundred rows trigger large-corpus splitting, pruning and tiling."""
    monkeypatch.setattr(buckets, "CROWDED_ABOVE", 4)
    monkeypatch.setattr(buckets, "TILE_SIDE", 7)
    monkeypatch.setattr(buckets, "SMALL_WORK", 0)
    monkeypatch.setattr(buckets, "DENSE_ABOVE", 0.5)
    monkeypatch.setattr(prefix_filter, "POSTING_COST", 1)
    monkeypatch.setattr(neighbours, "IDS_PER_CHUNK", 5)


@pytest.mark.parametrize("max_distance", [0.1, 0.3])
def test_finds_all_similar_pairs_with_min_distance(corpus, max_distance):
    actual = to_sorted_tuples(near_duplicates.find_similar_pairs(corpus, max_distance))
    expected = brute_force.find_neighbour_pairs(ROWS, max_distance)
    assert actual == sorted((*pair, distance) for pair, distance in expected.items())


@pytest.mark.parametrize("max_distance", [0.1, 0.95])
def test_near_duplicate_ids_match_brute_force(corpus, max_distance):
    expected = set(
        itertools.chain(*brute_force.find_neighbour_pairs(ROWS, max_distance))
    )
    assert ids(near_duplicates.find_near_duplicate_ids(corpus, max_distance)) == sorted(
        expected
    )


@pytest.mark.parametrize(("n_pairs", "blocks_suffice"), [(3, True), (150, False)])
def test_high_max_distance_finds_single_match_across_blocks(
    spark, monkeypatch, n_pairs, blocks_suffice
):
    results, original_partners = [], blocks.partners

    def partners_spy(*args):
        results.append(original_partners(*args))
        return results[-1]

    monkeypatch.setattr(blocks, "partners", partners_spy)
    monkeypatch.setattr(blocks, "TOKENS_PER_BLOCK", 500)
    # Every second pair lies exactly on the distance threshold.
    rare_token_texts = [
        f"link{n // 2} {_generate_words(f'rare{n}-', 9 + (n % 4 == 0))}"
        for n in range(2 * n_pairs)
    ]
    rows = [*ROWS, *enumerate(rare_token_texts, 3000)]
    expected = set(itertools.chain(*brute_force.find_neighbour_pairs(rows, 0.95)))
    assert ids(
        near_duplicates.find_near_duplicate_ids(_create_corpus(spark, rows), 0.95)
    ) == sorted(expected)
    assert [is_complete for _, is_complete in results] == [blocks_suffice]


def test_clusters_match_connected_components_of_similar_pairs(corpus):
    clusters = brute_force.components(brute_force.find_neighbour_pairs(ROWS, 0.1))
    sizes = Counter(clusters.values())
    assert to_sorted_tuples(near_duplicates.cluster_near_duplicates(corpus)) == sorted(
        (doc_id, cluster, sizes[cluster]) for doc_id, cluster in clusters.items()
    )


@pytest.mark.parametrize("percents", [(5, 10), (10, 30, 60)])
def test_neighbours_are_counted_once_per_threshold(corpus, percents):
    expected = Counter(
        (doc_id, percent)
        for percent in percents
        for pair in brute_force.find_neighbour_pairs(ROWS, percent / 100)
        for doc_id in pair
    )
    actual = to_sorted_tuples(
        near_duplicates.count_neighbours_by_threshold(corpus, percents)
    )
    assert actual == sorted((*key, count) for key, count in expected.items())


def test_approximate_search_has_high_recall_and_no_false_positives(corpus):
    expected = {
        (*pair, distance)
        for pair, distance in brute_force.find_neighbour_pairs(ROWS, 0.3).items()
    }
    actual = to_sorted_tuples(
        near_duplicates.find_approximate_similar_pairs(corpus, 0.3)
    )
    false_negatives = expected - set(actual)
    assert len(actual) + len(false_negatives) == len(expected)
    assert len(false_negatives) <= 0.02 * len(expected)
    assert all(distance > 0 for *_, distance in false_negatives)


def test_approximate_search_is_unaffected_by_unrelated_rows(spark, corpus):
    larger_corpus = _create_corpus(
        spark, ROWS + [(-n, _generate_words(f"other{n}-", 5)) for n in range(1, 20_000)]
    )
    baseline_pairs, larger_corpus_pairs = (
        to_sorted_tuples(
            near_duplicates.find_approximate_similar_pairs(
                input_corpus, 0.3, miss_rate=0.6
            )
        )
        for input_corpus in (corpus, larger_corpus)
    )
    assert baseline_pairs == larger_corpus_pairs and len(baseline_pairs) < len(
        brute_force.find_neighbour_pairs(ROWS, 0.3)
    )


@pytest.mark.parametrize("max_distance", [0.05, 0.1])
def test_candidate_filter_keeps_boundary_pairs_with_few_false_positives(
    spark, max_distance
):
    sizes = [*range(21, 200), 1000, 5000]
    rows = [(-size, _generate_words(f"other{size}-", size)) for size in sizes]
    for size in sizes:
        min_match_size = size * (100 - round(100 * max_distance)) // 100 + 1
        rows += [
            (size, _generate_words(f"pair{size}-", count))
            for count in (size, min_match_size)
        ]
    candidate_ids = ids(
        screen.filter_candidates(
            _create_corpus(spark, rows), JaccardThreshold(max_distance)
        ).rows
    )
    assert [doc_id for doc_id in candidate_ids if doc_id > 0] == sorted(sizes * 2)
    assert sum(doc_id < 0 for doc_id in candidate_ids) <= 5


def test_drop_and_keep_near_duplicates_are_complementary(spark):
    rows = [
        (1, "a b c"),
        (1, "unrelated"),
        (2, "a b d"),
        (3, "C b a a"),
        (4, ""),
        (5, ""),
    ]
    df = table(spark, rows, "key long, body string")
    kwargs = {"max_distance": 0.5, "id_column": "key", "text": "body"}
    assert to_sorted_tuples(near_duplicates.drop_near_duplicates(df, **kwargs)) == [
        rows[2],
        *rows[4:],
    ]
    assert to_sorted_tuples(near_duplicates.keep_near_duplicates(df, **kwargs)) == [
        *rows[:2],
        rows[3],
    ]


def test_minhash_signatures_estimate_jaccard_similarity(spark):
    pairs = [
        (_generate_words(f"t{n}-", 20), _generate_words(f"T{n}-", 16))
        for n in range(300)
    ]
    signatures = evaluate_expression(
        spark, minhash.minhash_signature("text"), list(itertools.chain(*pairs))
    )
    hash_pairs = [
        hash_pair
        for a, b in pairs
        for hash_pair in zip(signatures[a], signatures[b], strict=True)
    ]
    assert len(hash_pairs) == 3000
    assert all(
        superset_hash <= subset_hash for superset_hash, subset_hash in hash_pairs
    )
    assert sum(a == b for a, b in hash_pairs) / len(hash_pairs) == pytest.approx(
        0.8, abs=0.03
    )
    assert len({superset_hash for superset_hash, _ in hash_pairs}) == len(hash_pairs)


@pytest.mark.parametrize("max_distance", [0, 1, -0.1])
def test_rejects_threshold_outside_open_unit_interval(max_distance):
    with pytest.raises(ValueError, match="between 0 and 1"):
        JaccardThreshold(max_distance)
