"""Test suffix arrays, maximal repeats and substring deduplication against brute force."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plotveil.llm.arrays import counts_to_parent_indices, unpack_bytes
from plotveil.llm.repeats import removal
from plotveil.llm.repeats.candidates import RepeatSearch
from plotveil.llm.repeats.fragments import MAX_WINDOWS, split_into_fragments
from plotveil.llm.repeats.groups import find_repeat_groups
from plotveil.llm.repeats.removal import split_out_repeats, remove_repeats
from plotveil.llm.repeats.suffix_array import (
    MIXED_LEFT_BYTES,
    find_maximal_intervals,
    sort_suffixes,
)
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    conflicting_columns_preserved,
    generate_text,
    add_conflicting_columns,
)


def generate_repetitive_texts():
    """Generate exact and near duplicates with shared and periodic spans around the default min_length."""
    rng = random.Random(0)
    passages = [
        generate_text(rng, 80)[:length] for length in (60, 99, 100, 101, 170, 400)
    ]
    texts = [None, "", "short", "\0" * 101, "ab" * 700, "é" * 50, "é" * 51]
    for _ in range(60):
        pattern = generate_text(rng, 9)[: rng.randint(1, 40)]
        periodic = (pattern * 200)[: rng.randint(90, 180)]
        parts = [
            generate_text(rng, rng.randint(0, 30)),
            *rng.sample(passages, 2),
            periodic,
        ]
        texts.append("".join(rng.sample(parts, rng.randint(1, 4))))
    for text in rng.sample(texts[7:], 20):
        position = rng.randint(0, len(text))
        texts += [text, f"{text[:position]}#{text[position:]}"]
    return texts


@pytest.mark.parametrize("seed", range(25))
def test_lcp_intervals_match_brute_force_maximal_repeats(seed):
    rng = random.Random(seed)
    alphabet = rng.choice([b"a", b"\0a", b"\0\1\xff"])
    min_length = rng.choice([1, 3, 8])
    texts = [bytes(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(4)]
    texts.append(texts[0])
    data, offsets = unpack_bytes(pa.array(texts))
    doc_indices = counts_to_parent_indices(np.diff(offsets))
    starts = np.arange(len(data))
    order, lcp = sort_suffixes(
        data, starts, offsets[doc_indices + 1], np.zeros(len(data))
    )

    positions = [(doc_indices[s], s - offsets[doc_indices[s]]) for s in order]
    suffixes = [texts[i][start:] for i, start in positions]
    assert suffixes == sorted(suffixes)
    assert lcp[1:].tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]

    left_bytes = np.array(
        [texts[i][start - 1] if start else MIXED_LEFT_BYTES for i, start in positions]
    )
    intervals = zip(*find_maximal_intervals(lcp, left_bytes, min_length))
    actual = {
        suffixes[first][:length]: set(positions[first:end])
        for first, end, length in intervals
    }
    assert actual == brute_force.find_maximal_repeats(texts, min_length)


@pytest.mark.parametrize(
    "min_length, level", [(1, 0), (7, 0), (100, 0), (100, 1), (100, 4)]
)
def test_fragments_cover_each_window_once_and_equal_windows_share_anchor(
    min_length, level
):
    texts = [(text or "").encode() for text in generate_repetitive_texts() * 2]
    anchors_by_window = defaultdict(set)
    positions = []
    fragments = split_into_fragments(*unpack_bytes(pa.array(texts)), min_length, level)
    for i, start, n_windows, anchor, may_repeat in zip(*fragments):
        windows = {
            texts[i][s : s + min_length] for s in range(start, start + n_windows)
        }
        assert n_windows <= MAX_WINDOWS and (may_repeat or len(windows) == n_windows)
        positions += [(i, s) for s in range(start, start + n_windows)]
        for window in windows:
            anchors_by_window[window].add(anchor)
    assert positions == [
        (i, s) for i, t in enumerate(texts) for s in range(len(t) - min_length + 1)
    ]
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


@pytest.mark.parametrize(
    "search", [RepeatSearch(), RepeatSearch(100, 3), RepeatSearch(12, 40)]
)
def test_removal_matches_brute_force(spark, search):
    texts = generate_repetitive_texts()
    rows = sorted(
        split_out_repeats(documents(spark, texts).repartition(5), search).collect()
    )
    actual = [(row.kept, [tuple(span) for span in row.removed]) for row in rows]
    assert actual == brute_force.remove_repeated_substrings(texts, search.min_length)


def test_boilerplate_is_scanned_in_shards_of_bounded_size(spark, monkeypatch):
    def scan_spy(fragments, search, level):
        max_shard_size = (
            fragments.groupBy("anchor").count().agg(F.max("count")).first()[0]
        )
        scan_stats.append(
            (max_shard_size, fragments.agg(F.sum(F.length("bytes"))).first()[0])
        )
        return original_scan(fragments, search, level)

    rng = random.Random(8)
    original_scan = removal.scan_shards
    scan_stats = []
    monkeypatch.setattr(removal, "scan_shards", scan_spy)
    passage = generate_text(rng, 30)
    texts = [
        f"{generate_text(rng, 20)}{passage}{generate_text(rng, 20)}"
        for _ in range(1500)
    ]
    rows = sorted(
        split_out_repeats(
            documents(spark, texts), RepeatSearch(shard_fragments=400)
        ).collect()
    )
    assert [row.kept for row in rows] == [
        deduplicated
        for deduplicated, _ in brute_force.remove_repeated_substrings(texts, 100)
    ]
    assert len(scan_stats) > 1 and max(size for size, _ in scan_stats) < 500
    assert sum(n_bytes for _, n_bytes in scan_stats) < 8 * sum(map(len, texts))


def test_very_long_texts_are_deduplicated_without_truncation(spark):
    long_text = generate_text(random.Random(1), 60_000)
    texts = [long_text, f"{long_text[:200_000]}|{long_text[200_000:]}", "z" * 1_000_000]
    rows = sorted(
        split_out_repeats(documents(spark, texts)).select("doc_id", "kept").collect()
    )
    assert [row.kept for row in rows] == [long_text.encode(), b"|", b"z"]


def collect_groups(df):
    groups = defaultdict(list)
    for row in df.collect():
        groups[row.group_id].append((row.doc_id, row.start, row.length, row.is_first))
    return sorted(map(sorted, groups.values()))


@pytest.mark.parametrize("search", [RepeatSearch(), RepeatSearch(shard_fragments=2)])
def test_all_occurrences_of_shared_passage_form_one_group(spark, search):
    rng = random.Random(2)
    common = generate_text(rng, 200)
    rare = generate_text(rng, 40)
    texts = [f"1{common}2", f"33{common}4{rare}", f"{common}5", f"6{rare}7"]
    common_len = len(common.encode())
    rare_len = len(rare.encode())
    assert collect_groups(find_repeat_groups(documents(spark, texts), search)) == [
        [
            (0, 1, common_len, True),
            (1, 2, common_len, False),
            (2, 0, common_len, False),
        ],
        [(1, common_len + 3, rare_len, True), (3, 1, rare_len, False)],
    ]


def test_repeat_containing_more_frequent_repeat_is_reported_in_full(spark):
    rng = random.Random(6)
    prefix = generate_text(rng, 30)
    passage = generate_text(rng, 400)
    suffix = generate_text(rng, 2)
    texts = [f"{prefix}<{passage}>{suffix}"] * 2 + [f"({passage})"]
    passage_start, passage_len, total_len = (
        len(text.encode()) for text in (f"{prefix}<", passage, texts[0])
    )
    assert collect_groups(find_repeat_groups(documents(spark, texts))) == [
        [(0, 0, total_len, True), (1, 0, total_len, False)],
        [
            (0, passage_start, passage_len, True),
            (1, passage_start, passage_len, False),
            (2, 1, passage_len, False),
        ],
    ]


@pytest.mark.parametrize(
    "search", [RepeatSearch(), RepeatSearch(12, shard_fragments=2)]
)
def test_groups_match_brute_force_maximal_repeats(spark, search):
    rng = random.Random(3)
    shared = generate_text(rng, 150)[:600]
    source = generate_text(rng, 150)
    texts = [f"1{shared}2", f"3{shared}4", shared[:400], shared[200:]]
    texts += [source[rng.randint(0, 300) : rng.randint(450, 700)] for _ in range(8)]
    texts += [
        "ab" * 200,
        f"x{'ab' * 70}y",
        "\0" * 130,
        "",
        *generate_repetitive_texts()[7:17],
    ]
    encoded_texts = [text.encode() for text in texts]
    groups = collect_groups(
        find_repeat_groups(documents(spark, texts).repartition(3), search)
    )
    assert groups == sorted(
        [
            (*position, len(substring), position == min(positions))
            for position in sorted(positions)
        ]
        for substring, positions in brute_force.find_maximal_repeats(
            encoded_texts, search.min_length
        ).items()
    )


def test_removal_preserves_columns_and_utf8_boundaries_on_edge_case_rows(spark):
    passage = generate_text(random.Random(4), 40)
    pairs = [(5, f"é{passage}ä"), (5, f"é{passage}ä"), (6, f"©{passage}ö")]
    pairs += [(None, passage), (7, None)]
    docs_df = add_conflicting_columns(documents(spark, pairs))
    deduplicated_df = remove_repeats(docs_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns and conflicting_columns_preserved(
        rows
    )
    assert sorted((row[:2] for row in rows), key=str) == sorted(
        [*pairs[:2], (6, "©ö"), (None, ""), (7, None)], key=str
    )


def test_duplicate_rows_are_treated_as_one_document(spark):
    passage = generate_text(random.Random(7), 400)
    duplicates_df = spark.range(6000).selectExpr(
        "2L AS doc_id", f"'<{passage}>' AS text"
    )
    deduplicated_df = remove_repeats(
        documents(spark, [(1, passage)]).union(duplicates_df)
    )
    assert sorted(
        deduplicated_df.groupBy(deduplicated_df.columns).count().collect()
    ) == [(1, passage, 1), (2, "<>", 6000)]


def test_shared_passage_is_kept_once_across_texts_with_same_id(spark):
    passage = generate_text(random.Random(5), 40)
    deduplicated_df = remove_repeats(
        documents(spark, [(1, f"1{passage}"), (1, f"2{passage}")])
    )
    assert sorted(len(row.text) for row in deduplicated_df.collect()) == [
        1,
        len(passage) + 1,
    ]


@pytest.mark.parametrize("texts", [[], ["too short", None]])
def test_empty_corpus_and_texts_below_min_length_are_unchanged(spark, texts):
    docs_df = documents(spark, texts)
    assert sorted(remove_repeats(docs_df).collect()) == docs_df.collect()
    assert find_repeat_groups(docs_df).count() == 0
