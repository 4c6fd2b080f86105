"""Tests for block-max WAND against exhaustive scoring, and leak detection on synthetic documents."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from plotveil.llm.decontamination import (
    K1,
    B,
    LeakCriteria,
    drop_leaks,
    find_leaks,
    index_benchmark,
)
from plotveil.llm.frames import create_local_df
from plotveil.llm.wand import InvertedIndex
from tests.llm import brute_force
from tests.llm.support import (
    WORDS,
    documents,
    conflicting_columns_preserved,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)

BENCHMARK_ITEMS = [
    generate_text(random.Random(seed), n)
    for seed, n in enumerate([8, 20, 40, 64, 65, 300, 30, 30])
]


def create_benchmark_df(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


def build_qa_index(spark, items, criteria=LeakCriteria()):
    rows = [(item_id, *item) for item_id, item in enumerate(items)]
    benchmark_df = create_local_df(spark, rows, "item_id long, q string, a string")
    return index_benchmark(
        benchmark_df, criteria, question_column="q", answer_column="a"
    )


def get_leaked_item_ids(df, index):
    rows = sorted(find_leaks(df, index).select("doc_id", "leaks").collect())
    return [[leak.item_id for leak in row.leaks] for row in rows]


@pytest.fixture(scope="module")
def index(spark):
    return index_benchmark(create_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)))


@pytest.mark.parametrize("threshold", [1, 300, 700, 1200, 10**6])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(threshold)
    posting_mask = rng.random((40, 500)) < rng.random((40, 1)) ** 3
    posting_mask[:, 0] = True
    impacts = posting_mask * (1 + 400 * rng.random(posting_mask.shape) ** 8).astype(int)
    query_mask = rng.random((60, 40)) < 0.4
    terms, entries = np.nonzero(impacts)
    index = InvertedIndex(terms.astype(np.uint64), entries, impacts[terms, entries])
    scores = query_mask @ impacts
    expected = [[q, e, scores[q, e]] for q, e in np.argwhere(scores >= threshold)]
    assert sorted(index.search(*np.nonzero(query_mask), threshold).tolist()) == expected


def test_wand_skips_blocks_below_threshold(monkeypatch):
    impacts = np.ones(3200, int)
    impacts[2000] = 100
    index = InvertedIndex(np.zeros(3200, np.uint64), np.arange(3200), impacts)
    scored_entries = []
    impacts_at = index._impacts_at
    monkeypatch.setattr(
        index, "_impacts_at", lambda t, e: scored_entries.extend(e) or impacts_at(t, e)
    )
    assert index.search(np.array([0]), np.array([0]), 50).tolist() == [[0, 2000, 100]]
    assert len(scored_entries) == 16


def test_detects_leaks_at_any_offset_without_false_positives(spark, index):
    rng = random.Random(100)
    injected_ids = [i % len(BENCHMARK_ITEMS) for i in range(140)]
    texts = [
        f"{generate_text(rng, n)} {BENCHMARK_ITEMS[i]} {generate_text(rng, n % 3)}"
        for n, i in enumerate(injected_ids)
    ]
    texts += [generate_text(rng, 2000) for _ in range(20)]
    texts += [
        " ".join(rng.sample(item.split(), len(item.split())))
        for item in BENCHMARK_ITEMS[1:]
    ]
    df = documents(spark, texts)
    assert get_leaked_item_ids(df, index) == [[i] for i in injected_ids] + [[]] * (
        len(texts) - 140
    )
    assert "Exchange" not in get_physical_plan(drop_leaks(df, index))


def test_detection_is_robust_to_case_punctuation_and_small_edits(spark, index):
    words = BENCHMARK_ITEMS[2].split()
    edited = ["other" if i % 9 == 4 else word for i, word in enumerate(words)]
    long_text = f"{generate_text(random.Random(101), 300_000)} {BENCHMARK_ITEMS[6]}. {BENCHMARK_ITEMS[1]}"
    texts = [
        ",\n".join(words).upper(),
        " ".join(edited),
        long_text,
        " ".join(words[:8]),
    ]
    fragments = [" ".join(words[:14]), " ".join(words[14:27])]
    assert get_leaked_item_ids(documents(spark, texts + fragments), index) == [
        [2],
        [2],
        [1, 6],
        [],
        [],
        [],
    ]


def test_score_is_bm25_normalised_by_item_self_score(spark):
    items = ["a b c d e f a b", "a b x y z w", "c d e q r s t u v"]
    term_freqs = [Counter(zip(words := item.split(), words[1:])) for item in items]
    avg_length = sum(counts.total() for counts in term_freqs) / len(term_freqs)

    def bm25(query):
        doc_freqs = {
            term: sum(term in counts for counts in term_freqs) for term in query
        }
        length_norm = K1 * (1 - B + B * term_freqs[0].total() / avg_length)
        idf = {
            term: math.log(1 + (3 - n + 0.5) / (n + 0.5))
            for term, n in doc_freqs.items()
        }
        return sum(
            idf[t] * term_freqs[0][t] * (K1 + 1) / (term_freqs[0][t] + length_norm)
            for t in query
        )

    index = build_qa_index(spark, [(item, None) for item in items])
    (leak,) = find_leaks(documents(spark, ["a b c d e"]), index).first().leaks
    assert leak.score == pytest.approx(
        bm25(list(zip("abcd", "bcde"))) / bm25(term_freqs[0]), abs=1e-5
    )
    assert (leak.item_id, leak.question_overlap, leak.answer_overlap) == (
        0,
        5 / 8,
        5 / 8,
    )


def test_short_items_require_full_match(spark):
    index = index_benchmark(
        create_benchmark_df(spark, enumerate(["Who wrote Finnegans Wake?", "Quark"]))
    )
    texts = [
        "Who wrote Finnegans Wake?",
        "Joyce wrote Finnegans Wake",
        "three quarks",
        "a quark",
    ]
    assert get_leaked_item_ids(documents(spark, texts), index) == [[0], [], [], [1]]


@pytest.mark.parametrize("min_overlap", [0.25, 0.6, 1])
def test_indexed_retrieval_matches_brute_force(spark, min_overlap):
    rng = random.Random(7)

    def generate_words(n):
        """Generate n words, with runs drawn from three common words so some bigrams have very low IDF."""
        runs = (rng.choices(rng.choice([WORDS, WORDS, "xyz"]), k=4) for _ in range(n))
        return [word for run in runs for word in run][:n]

    def corrupt(words):
        noise_rate = rng.choice([0, 0.1, 0.25])
        end = rng.randint(0, 2 * len(words))
        return [word if rng.random() >= noise_rate else "other" for word in words[:end]]

    sizes = [
        (q, a) for q in (0, 1, 2, 3, 4, 5, 14, 65, 200) for a in (0, 1, 4, 5, 50, 100)
    ]
    items = [(generate_words(q), generate_words(a)) for q, a in sizes[1:]]
    texts = [question for question, _ in items] + [
        generate_words(rng.randrange(99))
        + corrupt(q)
        + generate_words(rng.choice([0, 70]))
        + corrupt(a)
        for q, a in items * 2
    ]
    criteria = LeakCriteria(min_overlap)
    index = build_qa_index(
        spark, [(" ".join(q), " ".join(a)) for q, a in items], criteria
    )
    leaked_ids = get_leaked_item_ids(documents(spark, map(" ".join, texts)), index)
    assert leaked_ids == [
        [
            n
            for n, item in enumerate(items)
            if brute_force.leaks(text, *item, min_overlap)
        ]
        for text in texts
    ]
    assert all(
        n in leaked_ids[n] for n, (question, _) in enumerate(items) if len(question) > 2
    )


def test_answer_without_question_is_not_a_leak(spark):
    question = BENCHMARK_ITEMS[6]
    answer = BENCHMARK_ITEMS[7]
    index = build_qa_index(spark, [(question, answer)])
    question_suffix = " ".join(question.split()[-12:])
    texts = [
        f"{question} is {answer}",
        question,
        answer,
        f"{question_suffix} {answer}",
        question_suffix,
    ]
    rows = sorted(find_leaks(documents(spark, texts), index).collect())
    overlaps = [
        [(leak.question_overlap, leak.answer_overlap) for leak in row.leaks]
        for row in rows
    ]
    assert overlaps == [[(1, 1)], [(1, 0)], [], [(0.4, 1)], []]


def test_sharded_index_matches_unsharded_index(spark, index):
    df = documents(
        spark,
        [
            *BENCHMARK_ITEMS,
            " ".join(BENCHMARK_ITEMS),
            BENCHMARK_ITEMS[0],
            None,
            BENCHMARK_ITEMS[2][:150],
        ],
    )
    sharded_index = index_benchmark(
        create_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)), shard_words=150
    )
    assert sharded_index.n_shards == 4
    actual, expected = (
        sorted(find_leaks(df, idx).collect()) for idx in (sharded_index, index)
    )
    assert actual == expected


def test_handles_null_empty_and_duplicate_documents_and_items(spark):
    items = [
        (1, BENCHMARK_ITEMS[1]),
        (1, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[2]),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    index = index_benchmark(create_benchmark_df(spark, items))
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, BENCHMARK_ITEMS[1]),
        (4, BENCHMARK_ITEMS[1]),
        (5, BENCHMARK_ITEMS[2]),
    ]
    df = add_conflicting_columns(documents(spark, rows), "leaks")
    assert get_leaked_item_ids(df, index) == [[], [], [5], [1], [1], [None]]
    assert conflicting_columns_preserved(find_leaks(df, index).collect())
    assert drop_leaks(df, index).collect() == df.collect()[:2]


def test_handles_empty_inputs(spark, index):
    assert find_leaks(documents(spark, []), index).count() == 0
    assert get_leaked_item_ids(
        documents(spark, BENCHMARK_ITEMS[:1]),
        index_benchmark(create_benchmark_df(spark, [])),
    ) == [[]]
    with pytest.raises(ValueError):
        LeakCriteria(min_overlap=0)
