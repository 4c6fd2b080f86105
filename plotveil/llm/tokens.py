"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import codecs
import functools
import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from plotveil.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    pack_bytes,
    concat_ranges,
    slice_by_bytes,
    unpack_bytes,
)
from plotveil.llm.frames import named, to_utf8_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_FIELDS = "piece int, start long, length long, ids binary"
_IS_ALPHANUMERIC = np.array([bytes([value]).isalnum() for value in range(256)])
_PUNCTUATION = ".,;:!?"
# An optional space followed by UTF-8 Latin or Cyrillic letters, which the pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = re.compile(
    rb" ?(?:[A-Za-z]+|(?!\xc3[\x97\xb7])[\xc3-\xc8\xd0\xd1][\x80-\xbf])++"
)
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _UNPRINTABLE_BYTES.index(value)
        if value in _UNPRINTABLE_BYTES
        else value
    )
    for value in range(256)
)


def _splits_at_words(definition: dict) -> bool:
    """Check for a byte-level BPE whose tokens never cross a `_find_word_starts` boundary."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            char in token["content"]
            for token in added_tokens
            for char in " \n" + _PUNCTUATION
        )
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 byte offsets where the byte-level pre-tokenizer always splits.

    These are a space or line feed after non-whitespace, an ASCII letter or digit after such a line
    feed, and a punctuation mark after an ASCII letter or digit. Non-ASCII whitespace is detected
    by its lead byte: C2, E1, E2 or E3.
    """
    is_start = np.zeros(len(data) + 1, bool)
    previous, current = data[:-1], data[1:]
    is_start[1:-1] = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    is_start[2:-1] &= data[:-2] != 0xC2
    is_start[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    line_feeds = np.flatnonzero(is_start[:-2] & (previous == ord("\n")))
    is_start[line_feeds + 1] = _IS_ALPHANUMERIC[current[line_feeds]]
    punctuation = np.flatnonzero(
        np.logical_or.reduce([current == byte for byte in _PUNCTUATION.encode()])
    )
    is_start[punctuation + 1] = _IS_ALPHANUMERIC[previous[punctuation]]
    return is_start


class CachingEncoder:
    """Tokenizer wrapper that produces identical ids but caches the result for each distinct word.

    Falls back to encoding whole texts unless the tokenizer is known to split at word boundaries.
    """

    def __init__(self, definition: str, cache_bytes: int = 1 << 24):
        self._cache_bytes = cache_bytes
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_word = _splits_at_words(json.loads(definition))
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.large_binary())

    def _ids_of(self, word: bytes) -> list[int]:
        if self._by_word and _PLAIN_WORD_PATTERN.fullmatch(word):
            byte_level_word, _ = codecs.charmap_decode(word, "strict", _BYTE_TO_UNICODE)
            return [token.id for token in self._model.tokenize(byte_level_word)]
        return self._tokenizer.encode(
            word.decode(errors="replace"), add_special_tokens=False
        ).ids

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        ids, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            ids += self._ids_of(word)
            offsets.append(len(ids))
        packed = pack_bytes(
            np.array(ids, TOKEN_ID_DTYPE).view(np.uint8), 4 * np.array(offsets)
        )
        return packed.cast(pa.large_binary())

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return packed ids for distinct `words`, evicting all other words if the cache is full."""
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(word_indices) + np.arange(len(new_words))
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._packed_ids(new_words)]
        )
        ids = self._known_ids.take(cache_indices)
        if self._known_words.nbytes > self._cache_bytes:
            self._known_words, self._known_ids = words, ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts; return the concatenated token ids and each text's offset into them."""
        data, text_starts = unpack_bytes(texts)
        is_start = (
            _find_word_starts(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_start[text_starts] = True
        word_starts = np.flatnonzero(is_start)
        words = pack_bytes(data, word_starts).dictionary_encode()
        ids, id_starts = unpack_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_starts[np.searchsorted(word_starts, text_starts)] // 4,
        )


@functools.lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> CachingEncoder:
    """Return this Python worker's encoder, single-threaded since Spark gives each task one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    max_length: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append `eos_token_id` and split into pieces of up to `max_length`.

    Returns the id, `piece` (zero-based), `start` (token offset within the document), `length` and
    `ids` (packed little-endian uint32). Only a document's first piece may be shorter than
    `max_length`.

    Null or empty text produces only `eos_token_id`. Every row is treated as a document, even if
    its id is null or duplicated, and other columns are not read. `tokenizer_file` is a `tokenizers`
    definition that is read on the driver and broadcast to the executors.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    sc = documents.sparkSession.sparkContext
    definition = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_worker_encoder(definition.value)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], 1 << 23):
                ids, offsets = encoder.encode(batch["text"][chunk])
                ids = np.insert(ids, offsets[1:], eos_token_id)
                n_ids = np.diff(offsets) + 1
                n_pieces = -(-n_ids // max_length)
                doc_indices = counts_to_parent_indices(n_pieces)
                piece_indices = concat_ranges(0, n_pieces)
                ends = (
                    n_ids[doc_indices]
                    - (n_pieces[doc_indices] - 1 - piece_indices) * max_length
                )
                lengths = np.minimum(ends, max_length)
                yield pa.record_batch(
                    {
                        "id": batch["id"][chunk].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": ends - lengths,
                        "length": lengths,
                        "ids": pack_bytes(
                            ids.view(np.uint8), 4 * counts_to_offsets(lengths)
                        ),
                    }
                )
        # Python workers are reused, so release the word tables' unused memory for later stages.
        pa.default_memory_pool().release_unused()

    texts = documents.select(
        named(id_column).alias("id"), to_utf8_bytes(text_column).alias("text")
    )
    schema = StructType([texts.schema["id"], *StructType.fromDDL(_PIECE_FIELDS)])
    return texts.mapInArrow(tokenize_batches, schema.toNullable()).withColumnRenamed(
        "id", id_column
    )
