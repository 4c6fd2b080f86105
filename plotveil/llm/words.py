"""Tokenize batches of texts into 64-bit word hashes without creating a Python object per word.

A word is a lowercased run of letters, digits and combining marks. Each Chinese or Japanese
character is a separate word. Invalid UTF-8 bytes act as word separators.
"""

import functools
import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from plotveil.llm.arrays import counts_to_offsets, splitmix64

_HASH_BASE = 0x9E3779B97F4A7C15
_BLOCK_CHARS = 1 << 16
_LETTER_CODE_POINT_LIMIT = 0x32400
_SEPARATOR_PATTERN = re.compile(r"[\s,.。，]|\Z")


@functools.cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table from code point to lowercase form, with 0 for non-word characters."""
    characters = map(chr, range(_LETTER_CODE_POINT_LIMIT + 1))
    lowercased = (
        ord(c.lower()[0]) * (unicodedata.category(c)[0] in "LNM") for c in characters
    )
    return np.fromiter(lowercased, np.uint32)


@functools.lru_cache(maxsize=1)
def _hash_base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first `n` powers of the hash base and of its inverse, modulo 2**64."""
    return tuple(
        np.full(n, base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )


def _hash_block(
    block: str, stem_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offsets, hashes and stem hashes of the words in a block of text."""
    code_points = np.frombuffer(f" {block} ".encode("utf-32-le"), np.uint32)
    letters = _build_lowercase_table().take(code_points, mode="clip")
    in_word = letters != 0
    is_joinable = in_word & ~(
        (code_points >= 0x2E80) & (code_points < 0xA000) | (code_points >= 0x20000)
    )
    is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
    word_starts = np.flatnonzero(is_boundary & in_word[1:])
    word_ends = np.flatnonzero(is_boundary & in_word[:-1])

    powers, inverses = _hash_base_powers(max(len(code_points), 2 * _BLOCK_CHARS))
    prefix_sums = np.cumsum(letters * powers[: len(code_points)])

    def hash_up_to(ends: np.ndarray) -> np.ndarray:
        return splitmix64(
            (prefix_sums[ends] - prefix_sums[word_starts]) * inverses[word_starts]
        )

    hashes = hash_up_to(word_ends)
    stems = (
        hash_up_to(np.minimum(word_ends, word_starts + stem_length))
        if stem_length
        else hashes[:0]
    )
    return word_starts, hashes, stems


@dataclass(frozen=True)
class Words:
    """Word hashes for a batch of texts, stored as flat arrays with offsets.

    The words of text `i` are `hashes[offsets[i]:offsets[i + 1]]`. `stems` uses the same offsets.
    """

    hashes: np.ndarray
    stems: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, stem_length: int = 0) -> "Words":
        """Tokenize UTF-8 texts, optionally also hashing each word's first `stem_length` letters."""
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        joined = " ".join(decoded) + " "
        blocks, position = [], 0
        while position < len(joined):
            end = _SEPARATOR_PATTERN.search(joined, position + _BLOCK_CHARS).end()
            starts, hashes, stems = _hash_block(joined[position:end], stem_length)
            blocks.append((starts + position, hashes, stems))
            position = end
        starts, hashes, stems = map(np.concatenate, zip(*blocks, strict=True))
        text_starts = counts_to_offsets(
            np.array([len(text) + 1 for text in decoded], np.int64)
        )
        return cls(hashes, stems, np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def hash_ngrams(hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Return a hash for each n-gram of `n_words` consecutive words."""
    n_ngrams = max(len(hashes) - n_words + 1, 0)
    ngram_hashes = hashes[:n_ngrams]
    for shift in range(1, n_words):
        ngram_hashes = (
            ngram_hashes * np.uint64(_HASH_BASE) + hashes[shift : shift + n_ngrams]
        )
    return ngram_hashes


class Vocabulary:
    """Maps hashes to ids in ascending order. Optimized for lookups that mostly miss."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        bits = max(12, (16 * len(self.hashes)).bit_length())
        self._shift = np.uint64(64 - bits)
        self._possible = np.zeros(1 << bits, bool)
        self._possible[self.hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, query_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and vocabulary ids of the known hashes in `query_hashes`."""
        positions = np.flatnonzero(
            self._possible[(query_hashes >> self._shift).view(np.int64)]
        )
        candidates = query_hashes[positions]
        ids = np.minimum(np.searchsorted(self.hashes, candidates), len(self) - 1)
        is_match = self.hashes[ids] == candidates
        return positions[is_match], ids[is_match]
