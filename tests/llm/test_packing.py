"""Tests for token chunks against the reference tokenizer, and packing against exhaustive search."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from plotveil.llm.frames import create_local_df
from plotveil.llm.packing import (
    assemble_sequences,
    find_best_fill,
    pack_sequences,
    plan_sequences,
)
from plotveil.llm.tokens import TOKEN_ID_DTYPE, CachingEncoder, tokenize_into_pieces
from tests.llm.support import (
    documents,
    conflicting_columns_preserved,
    generate_text,
    add_conflicting_columns,
)


def create_chunks_df(spark, lengths):
    rows = [(i, 0, length) for i, length in enumerate(lengths)]
    return create_local_df(spark, rows, "doc_id long, piece int, length long")


def validate_sequence_lengths(rows):
    """Assert that the sequences have no gaps or overlaps and return their lengths."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in map(sorted, sequences.values()):
        assert [offset for offset, _ in spans] == [
            0,
            *accumulate(n for _, n in spans[:-1]),
        ]
    return [sum(n for _, n in spans) for spans in sequences.values()]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("cache_bytes", [2000, 1 << 24])
def test_caching_encoder_matches_tokenizer(tokenizer_folder, name, cache_bytes):
    fragments = [
        *"ab1 \n\t\r.,!?'\0é×ßя҂语😀\x1c\x85\u00a0\u2003\u2028\u3000",
        "  ",
        "\n\n",
    ]
    fragments += [" the", "'s", "ll", "...", "<|endoftext|>", "Ā", "e\u0301"]
    tokenizer_json = Path(tokenizer_folder, name).read_text()
    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = CachingEncoder(tokenizer_json, cache_bytes)
    for n_texts in (1, 3000, 3000, 40):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 14)))
            for _ in range(n_texts)
        ]
        ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_best_fill_matches_exhaustive_subset_sum():
    rng = random.Random(1)
    for _ in range(300):
        lengths = sorted(rng.choices(range(1, rng.randint(2, 40)), k=9), reverse=True)
        capacity = rng.randint(0, 90)
        fill = find_best_fill(Counter(lengths), capacity)
        subset_sums = (
            sum(subset) for n in range(10) for subset in combinations(lengths, n)
        )
        assert fill <= Counter(lengths)
        assert sum(fill.elements()) == max(
            total for total in subset_sums if total <= capacity
        )


def test_plan_beats_best_fit_and_stays_compact_at_scale():
    # Best-fit packs 5 with 4 and then needs a third sequence.
    assert sum(n for _, n in plan_sequences(Counter([5, 4, 3, 3, 3, 2]), 10)) == 2
    rng = random.Random(2)
    counts = {length: rng.randrange(10**10 // length) for length in range(1, 257)}
    plan = list(plan_sequences(counts, 256))
    packed_counts = Counter()
    for pattern, n in plan:
        packed_counts.update({length: count * n for length, count in pattern.items()})
    assert packed_counts == counts and len(plan) < 3 * 256
    assert sum(n for _, n in plan) < 1.001 * sum(k * n for k, n in counts.items()) / 256


def test_packing_is_non_overlapping_and_independent_of_partitioning(spark, configure):
    rng = random.Random(3)
    lengths = [min(int(rng.expovariate(1 / 40)) + 1, 128) for _ in range(2000)] + [
        7
    ] * 1000
    rows = sorted(pack_sequences(create_chunks_df(spark, lengths), 128).collect())
    sequence_lengths = validate_sequence_lengths(rows)
    assert [row.length for row in rows] == lengths
    assert (
        max(sequence_lengths) <= 128
        and len(sequence_lengths) <= sum(lengths) / 128 * 1.005 + 1
    )
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        sorted(
            pack_sequences(
                create_chunks_df(spark, lengths).repartition(7), 128
            ).collect()
        )
        == rows
    )


def test_documents_round_trip_through_packed_sequences(spark, tokenizer_folder):
    rng = random.Random(4)
    tokenizer_path = f"{tokenizer_folder}/byte_bpe_50k.json"
    texts = [
        None,
        "",
        " a" * 15,
        " a" * 16,
        *(generate_text(rng, n) for n in (1, 3, 9, 50, 5000)),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    packed_df = pack_sequences(
        tokenize_into_pieces(documents(spark, texts), tokenizer_path, 2, 16), 16
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for row in sorted(packed_df.collect()):
        sequence = sequences[row.sequence_id]
        assert row.start == len(restored[row.doc_id]) and (
            row.length == 16 or row.piece == 0
        )
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE)
        restored[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert list(restored.values()) == expected


def test_packs_very_long_text_without_truncation(spark, tokenizer_folder):
    text = generate_text(random.Random(5), 300_000)
    tokenizer_path = f"{tokenizer_folder}/byte_bpe_50k.json"
    rows = sorted(
        pack_sequences(
            tokenize_into_pieces(documents(spark, [text]), tokenizer_path, 2, 1024),
            1024,
        ).collect()
    )
    ids = np.frombuffer(b"".join(row.ids for row in rows), TOKEN_ID_DTYPE).tolist()
    assert ids == [
        *Tokenizer.from_file(tokenizer_path).encode(text, add_special_tokens=False).ids,
        2,
    ]
    assert len(validate_sequence_lengths(rows)) == -(-len(ids) // 1024)


def test_handles_null_ids_duplicates_and_empty_input(spark, tokenizer_folder):
    tokenizer_path = f"{tokenizer_folder}/byte_bpe_50k.json"
    df = add_conflicting_columns(
        documents(spark, [(None, "a"), (1, "a"), (1, "a")]), "ids"
    )
    assert sorted(
        validate_sequence_lengths(
            pack_sequences(tokenize_into_pieces(df, tokenizer_path, 2, 4), 4).collect()
        )
    ) == [2, 4]
    assert (
        pack_sequences(
            tokenize_into_pieces(documents(spark, []), tokenizer_path, 2, 4), 4
        ).count()
        == 0
    )


def test_chunks_with_invalid_lengths_are_unassigned(spark):
    df = add_conflicting_columns(
        create_chunks_df(spark, [None, 0, -1, 11, 10]), "offset"
    )
    rows = sorted(pack_sequences(df, 10).collect())
    assert [(row.sequence_id, row.offset) for row in rows] == [(None, None)] * 4 + [
        (0, 0)
    ]
    assert conflicting_columns_preserved(rows)


def test_chunks_with_skewed_key_are_distributed_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chunks_df = spark.range(6000).selectExpr(
        "if(id < 1000, id, NULL) AS doc_id",
        "0 AS piece",
        "5 AS length",
        "'mine' AS _metadata",
    )
    rows = (
        pack_sequences(chunks_df, 10)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assignments = sorted((row.sequence_id, row.offset) for row in rows)
    assert assignments == [
        (sequence_id, offset) for sequence_id in range(3000) for offset in (0, 5)
    ]
    assert max(Counter(row.task for row in rows).values()) < 2000
