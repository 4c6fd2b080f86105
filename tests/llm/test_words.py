"""Tests for word tokenization and hashing, checked against a reference regex."""

import random

import numpy as np
import pyarrow as pa
import regex

from plotveil.llm.words import Vocabulary, Words, hash_ngrams
from tests.llm.support import generate_text


def tokenize_texts(texts, stem_letters=0):
    return Words.of(
        pa.array([text.encode() for text in texts], pa.binary()), stem_letters
    )


def test_words_and_stems_map_one_to_one_to_hashes():
    rng = random.Random(0)
    alphabet = [
        "a",
        "B",
        "É",
        "ß",
        "7",
        " ",
        "\n",
        "’",
        "—",
        ".",
        "\0",
        "😀",
        "\u00a0",
        "语",
        "я",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(500)]
    texts.append(generate_text(rng, 60_000))
    pattern = regex.compile(r"\p{Han}|(?:(?!\p{Han})[\p{L}\p{N}\p{M}])+")
    expected = [pattern.findall(text.lower()) for text in texts]
    all_words = [word for words in expected for word in words]

    actual = tokenize_texts(texts, stem_letters=3)
    assert actual.counts.tolist() == [len(words) for words in expected]
    for tokens, hashes in (
        (all_words, actual.hashes),
        ([word[:3] for word in all_words], actual.stems),
    ):
        assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_word_longer_than_block_is_not_split():
    actual = tokenize_texts(["x " + "y" * 300_000, "y" * 300_000, "y" * 300_001])
    assert actual.counts.tolist() == [2, 1, 1]
    assert actual.hashes[1] == actual.hashes[2] != actual.hashes[3]


def test_invalid_utf8_bytes_separate_words():
    # Deliberately corrupted for the test.
    assert Words.of(pa.array([b"one\xfftwo"])).counts.tolist() == [2]


def test_ngram_hashes_depend_on_word_order():
    ngram_hashes = hash_ngrams(tokenize_texts(["a b a b"]).hashes, 2)
    assert ngram_hashes[0] == ngram_hashes[2] != ngram_hashes[1]
    assert len(hash_ngrams(tokenize_texts(["a"]).hashes, 3)) == 0


def test_vocabulary_lookup_matches_exactly_the_known_hashes():
    hashes = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    vocabulary = Vocabulary(hashes[::7])
    positions, vocab_indices = vocabulary.find(hashes)
    assert positions.tolist() == list(range(0, 50_000, 7))
    assert (vocabulary.hashes[vocab_indices] == hashes[::7]).all()
    assert len(Vocabulary(hashes[:0]).find(hashes)[0]) == 0
