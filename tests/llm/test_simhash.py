"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random

import pytest

from plotveil.llm import simhash
from plotveil.llm.frames import create_local_df
from plotveil.llm.simhash import (
    SimHash,
    deduplicate_by_simhash,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    conflicting_columns_preserved,
    generate_text,
    add_conflicting_columns,
)


def generate_edit_chains(n_chains, chain_length):
    """Generate chains of near duplicates by replacing one word per step, then shuffle the texts."""
    rng, texts = random.Random(0), []
    for _ in range(n_chains):
        words = generate_text(rng, rng.choice([150, 600])).split()
        for _ in range(chain_length):
            words[rng.randrange(len(words))] = generate_text(rng, 1)
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings",
    [
        SimHash(),
        SimHash(2, radius=5, tile_rows=2, cell_rows=16),
        SimHash(radius=0, cell_rows=5),
    ],
)
def test_groups_match_brute_force(spark, settings):
    texts = generate_edit_chains(12, 8) + [
        None,
        "",
        " \t",
        "One",
        "one\vTWO",
        "ONE two",
        "É a\u00a0b c d",
    ]
    fingerprints = [brute_force.simhash(text, settings.shingle_words) for text in texts]
    groups = brute_force.cluster_fingerprints(fingerprints, settings.radius)
    rows = sorted(
        find_near_duplicate_groups(
            documents(spark, texts).repartition(3), settings
        ).collect()
    )
    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    assert [row.component_id for row in rows] == groups
    assert settings.radius == 0 or len(set(groups)) < len(set(fingerprints))


def test_fingerprint_uses_all_shingles_of_long_text(spark):
    text = generate_text(random.Random(1), 70_000) + " same" * 300
    actual = documents(spark, [text]).select(simhash.fingerprint("text")).first()[0]
    assert actual % 2**64 == brute_force.simhash(text)


def test_skewed_cell_is_split_and_distant_tile_pairs_are_pruned(spark):
    rng = random.Random(2)
    settings = SimHash(tile_rows=20)
    same_prefix_fingerprints = {rng.getrandbits(21) for _ in range(2000)}
    fingerprints_df = create_local_df(
        spark, zip(same_prefix_fingerprints), "fingerprint long"
    )
    pairs = simhash._build_tile_pairs(
        simhash._build_tiles(fingerprints_df, 2000, settings), settings.radius
    ).collect()
    assert max(len(pair.left) for pair in pairs) <= 2 * settings.tile_rows
    assert {pair.right[0].bit_count() - pair.left[0].bit_count() for pair in pairs} == {
        0,
        1,
        2,
    }


def test_grouping_handles_null_and_duplicate_ids(spark):
    pairs = [
        (None, "a b c"),
        (7, "a b c"),
        (7, "a b c"),
        (7, "x y z"),
        (3, "x y z"),
        (None, "q"),
    ]
    rows = find_near_duplicate_groups(
        add_conflicting_columns(documents(spark, pairs), "fingerprint")
    ).collect()
    assert sorted(((row.doc_id, row.component_id) for row in rows), key=str) == sorted(
        [(None, 7), (7, 7), (7, 7), (7, 3), (3, 3), (None, None)], key=str
    )


def test_deduplication_keeps_one_row_per_group(spark):
    pairs = [
        (None, "a b c"),
        *[(7, "A b  c")] * 40,
        (8, None),
        (9, ""),
        (None, "q"),
        (7, "other"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, pairs), "fingerprint"
    ).repartition(4)
    deduplicated_df = deduplicate_by_simhash(docs_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns and conflicting_columns_preserved(
        rows
    )
    assert sorted((row[:2] for row in rows), key=str) == sorted(
        [(7, "A b  c"), (8, None), (None, "q"), (7, "other")], key=str
    )


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
    assert deduplicate_by_simhash(documents(spark, [])).count() == 0
