"""Scores texts with a sharded model whose size grows with its training corpus.

Texts are tokenized and materialized as *segments*. Each segment sends the model's shards one lookup
request per distinct bigram and word, then computes its probabilities from the responses. Shards are
replicated to spread the requests, so that a small model can also score a large corpus.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotveil.llm.arrays import (
    changes,
    distinct,
    build_list_array,
    counts_to_offsets,
    slice_by_bytes,
)
from plotveil.llm.frames import named, materialize_and_cleanup, to_utf8_bytes
from plotveil.llm.language_model.blocks import (
    BLOCK_SCHEMA,
    Shard,
    partition_records,
    map_shards,
)
from plotveil.llm.language_model.text import Tokens
from plotveil.llm.language_model.training import (
    KEY_DTYPE,
    MASS_DTYPE,
    LanguageModel,
    SamplerConfig,
    count_shards,
)
from plotveil.llm.memory import release_unused_memory
from plotveil.operators.joins import union_all
from plotveil.storage import drop_scratch_tables

_TOKEN_DTYPES = Tokens(words=KEY_DTYPE, codes=np.int32, lengths=np.int64)
_SEGMENT_SCHEMA = "ids array<long>, words binary, codes binary, lengths binary"
_SCORE_SCHEMA = "id long, n_tokens long, n_known long, base_score double, score double"


def _build_segments(
    batches: Iterator[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], n_bytes):
            ids, tokens = batch["id"][chunk], Tokens.of(batch["text"][chunk])
            columns = {
                name: [column.tobytes()] for name, column in tokens._asdict().items()
            }
            yield pa.record_batch({"ids": build_list_array([len(ids)], ids), **columns})
    release_unused_memory()


def _decode_tokens(segment: pa.StructScalar) -> Tokens:
    columns = _TOKEN_DTYPES._asdict().items()
    return Tokens(
        *(np.frombuffer(segment[name].as_buffer(), dtype) for name, dtype in columns)
    )


def _questions(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    for segment in (row for batch in batches for row in batch.to_struct_array()):
        tokens = _decode_tokens(segment)
        sender = segment["segment"].as_py()
        pairs = np.sort(tokens.pair_keys())
        for kind, keys in (("pairs", pairs[changes(pairs)]), ("words", tokens.words)):
            yield partition_records(kind, keys, keys, n_shards, sender)


def _places(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return each query key's index in `sorted_keys`, or `len(sorted_keys)` if it is missing."""
    indices = np.searchsorted(sorted_keys, query_keys)
    return np.where(
        np.append(sorted_keys, np.uint64(0))[indices] == query_keys,
        indices,
        len(sorted_keys),
    )


def _answers(
    sampler: SamplerConfig, unseen_word: np.ndarray, shard: Shard
) -> Iterator[pa.RecordBatch]:
    def lookup_values(
        kind: str, query_keys: np.ndarray, default: np.ndarray
    ) -> np.ndarray:
        values = np.append(shard.records(f"{kind}_values", default.dtype), default)
        return values.take(
            _places(shard.records(f"{kind}_keys", KEY_DTYPE), query_keys)
        )

    pairs, words, singletons = (
        shard.records(kind, KEY_DTYPE) for kind in ("pairs", "words", "singles")
    )
    masses = lookup_values("pair", pairs, np.zeros(1, MASS_DTYPE))
    masses[_places(singletons, pairs) < len(singletons)] = 1 - sampler.contexts.discount
    yield shard.answer("pairs", KEY_DTYPE, "masses", masses)
    yield shard.answer(
        "words", KEY_DTYPE, "values", lookup_values("word", words, unseen_word)
    )


def _score_segments(
    sampler: SamplerConfig, smoothed_size: int, segments: pa.Table, blocks: pa.Table
) -> pa.Table:
    (segment,), responses = segments.to_struct_array(), Shard(blocks)
    tokens = _decode_tokens(segment)
    word_values = responses.records("values", sampler.word_layout)
    codes = tokens.codes.astype(np.intp)
    contexts = tokens.contexts.astype(np.intp)
    _, pair_indices = distinct(tokens.pair_keys())
    counts = np.ascontiguousarray(word_values["n"])
    denominators = sampler.contexts.strength + counts
    probs = (
        responses.records("masses", MASS_DTYPE)[pair_indices] / denominators[contexts]
    )
    for backoff, parent_probs in zip(
        word_values["backoff"].T, word_values["in_parent"].T, strict=True
    ):
        probs += (backoff / sampler.n_samples)[contexts] * parent_probs.astype(float)[
            codes
        ]

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, counts_to_offsets(tokens.lengths)[:-1])

    return pa.table(
        {
            "id": segment["ids"].values,
            "n_tokens": tokens.lengths,
            "n_known": sum_per_text(np.minimum(counts, 1)[codes]),
            "base_score": sum_per_text(np.log10((counts + 1) / smoothed_size)[codes]),
            "score": sum_per_text(np.log10(probs)),
        }
    )


def _compute_scores(
    texts: DataFrame, model: LanguageModel, n_replicas: int
) -> DataFrame:
    segment_fn = partial(_build_segments, n_bytes=model.sampler.shard_bytes)
    segments = texts.mapInArrow(segment_fn, _SEGMENT_SCHEMA)
    segments = materialize_and_cleanup(
        segments.withColumn("segment", F.monotonically_increasing_id())
    )
    requests = segments.mapInArrow(
        partial(_questions, n_shards=model.n_shards), BLOCK_SCHEMA
    )
    responses = map_shards(
        partial(_answers, model.sampler, model.unseen_word),
        requests.withColumn("copy", F.pmod(F.hash("sender"), F.lit(n_replicas))),
        model.blocks.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        ),
        apart_by=["copy"],
    )
    score_fn = partial(
        _score_segments, model.sampler, model.n_tokens + model.n_words + 1
    )
    cogrouped = segments.groupBy("segment").cogroup(responses.groupBy("shard"))
    scores = materialize_and_cleanup(
        cogrouped.applyInArrow(
            lambda segment, blocks: score_fn(segment, blocks), _SCORE_SCHEMA
        )
    )
    drop_scratch_tables(segments)
    return scores


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_passes: int = 4,
) -> DataFrame:
    """Return each row's integer id, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity`.

    `score` is the log10 probability of the whole text, with each token's probability averaged over
    the sampled seatings. `base_score` is the same under a unigram model with add-one smoothing, and
    `n_known` counts the in-vocabulary tokens. Texts are scored in up to `max_passes` sequential
    passes, which bounds disk usage and doesn't affect the scores.

    A null or blank text has only the end-of-text token. Null ids and duplicate rows are scored like
    any others. No other column is read or returned, and an empty input gives an empty result.
    """
    texts = documents.select(
        named(id_column).cast("long"), to_utf8_bytes(text_column)
    ).toDF("id", "text")
    n_shards = count_shards(texts, model.sampler.shard_bytes)
    n_passes = min(n_shards, max_passes)
    n_replicas = math.ceil(n_shards / n_passes / model.n_shards)
    pass_index = F.pmod(F.xxhash64("id"), F.lit(n_passes))
    scores = union_all(
        _compute_scores(texts.filter(pass_index == i), model, n_replicas)
        for i in range(n_passes)
    )
    perplexity = F.pow(F.lit(10), -F.col("score") / F.col("n_tokens"))
    return scores.withColumn("perplexity", perplexity).withColumnRenamed(
        "id", id_column
    )
