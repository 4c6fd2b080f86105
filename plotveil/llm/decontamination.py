"""Benchmark decontamination: finds documents that leak benchmark items.

Spark builds a BM25 index over the items, with questions and answers as separate fields and word
bigrams as terms. Every passage of every document is run as a query, retrieving all fields that
score above their threshold. A field's threshold is the minimum score a leaking passage could have,
so retrieval has no false negatives. Each candidate item is then verified by measuring how much of
its question and answer appears in the passage.

The index is broadcast, so the search does not shuffle the corpus. An index too large for a single
broadcast is sharded by item, and the corpus is scanned once per shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotveil.llm.arrays import (
    changes,
    build_list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    build_struct_array,
    slice_by_bytes,
)
from plotveil.llm.frames import named, unnest_row, to_utf8_bytes, nest_row
from plotveil.llm.wand import InvertedIndex
from plotveil.llm.words import Words, hash_ngrams
from plotveil.operators.joins import lookup_join, union_all
from plotveil.storage import materialize, materialize_with_metrics

# Standard BM25 parameters: term frequency saturation (K1) and length normalisation (B).
K1, B = 1.2, 0.75
TERM_WORDS = 2
MATCH_WORDS = 3
SHORT_WORDS = 5
_THRESHOLD = 1 << 24
_MEASURES = ("score", "question_overlap", "answer_overlap")
_LEAK_SCHEMA = "struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>"


@dataclass(frozen=True)
class LeakCriteria:
    """Criteria for deciding whether a passage leaks a benchmark item.

    An item's *stride* is `stride_words`, doubled until it is at least the item's length. Passages
    are sliding windows that are two strides long and start one stride apart, so any copy of the
    item is fully contained in one of them.

    A word in the question or answer is *matched* if it is part of a trigram that also occurs in the
    passage. A question or answer with fewer than five words must match in full. A passage leaks the
    item if it matches at least `min_overlap` of the question's words, or that fraction of the
    answer's words and half that fraction of the question's. For a question of one or two words, the
    answer must also match.
    """

    min_overlap: float = 0.6
    stride_words: int = 64

    def __post_init__(self):
        if not (0 < self.min_overlap <= 1 and self.stride_words > 0):
            raise ValueError(
                f"the overlap must be in (0, 1] and a stride not empty: {self}"
            )

    def holds(
        self, question_overlap: float, answer_overlap: float, question_words: int
    ) -> bool:
        """Return whether the given overlaps meet the leak criteria."""
        if answer_overlap >= self.min_overlap:
            return question_overlap >= self.min_overlap / 2
        return question_overlap >= self.min_overlap and question_words >= MATCH_WORDS


def _items(
    benchmark_df: DataFrame,
    id_column: str,
    question_column: str,
    answer_column: str | None,
) -> DataFrame:
    """Return deduplicated, non-empty items with `question` and `answer` as word hash arrays."""

    @F.arrow_udf("array<long>")
    def tokenize(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        return build_list_array(words.counts, words.hashes.view(np.int64))

    words = tokenize(to_utf8_bytes(question_column))
    if answer_column:
        split_at, words = F.nullifzero(F.size(words)), F.concat(
            words, tokenize(to_utf8_bytes(answer_column))
        )
    else:
        split_at = F.when(
            F.size(words) >= SHORT_WORDS, F.ceil(F.size(words) * 2 / 3).cast("int")
        )
    split_at = F.coalesce(split_at, F.size(words))
    return (
        benchmark_df.select(
            named(id_column).cast("long").alias("item_id"),
            F.slice(words, 1, split_at).alias("question"),
            F.slice(words, split_at + 1, F.size(words)).alias("answer"),
        )
        .distinct()
        .filter("size(question) > 0")
        .withColumn("key", F.md5(F.to_json(F.struct("*"))))
    )


def _fields(items: DataFrame, rule: LeakCriteria) -> DataFrame:
    """Return the fields to index, with their `terms` and minimum match count `n_needed`.

    A leaking passage matches at least `n_needed` terms of at least one field.

    A short answer such as "yes" would match almost everywhere, so only its question is indexed, at
    half the required overlap. Likewise, a question of one or two words is skipped if it has a long
    answer.
    """

    @F.arrow_udf("array<long>")
    def extract_terms(fields: pa.Array) -> pa.Array:
        word_hashes = (field.values.to_numpy().view(np.uint64) for field in fields)
        terms = [
            hash_ngrams(hashes, min(len(hashes), TERM_WORDS)).view(np.int64)
            for hashes in word_hashes
        ]
        return pa.array(terms, pa.list_(pa.int64()))

    n_words = F.size("words")
    has_long_answer = F.size("answer") >= SHORT_WORDS
    should_index = F.when(F.col("field") == 1, has_long_answer).otherwise(
        ~has_long_answer | (n_words >= MATCH_WORDS)
    )
    required_overlap = rule.min_overlap / F.when(
        F.size("answer").between(1, SHORT_WORDS - 1), 2
    ).otherwise(1)
    n_matched = F.greatest(
        F.ceil(required_overlap * n_words - 1e-6), F.lit(MATCH_WORDS)
    )
    # Lower bound: the matched words contain the fewest bigrams when they form disjoint trigrams.
    n_bigrams = F.ceil(n_matched * (MATCH_WORDS - 1) / MATCH_WORDS)
    return (
        items.select(
            "*", F.posexplode(F.array("question", "answer")).alias("field", "words")
        )
        .filter(should_index)
        .withColumn("terms", extract_terms("words"))
        .withColumn(
            "n_needed",
            F.when(n_words < SHORT_WORDS, F.size("terms")).otherwise(n_bigrams),
        )
        .select("key", "field", "terms", "n_needed")
    )


def _add_bm25_postings(fields: DataFrame, n_fields: int, n_terms: int) -> DataFrame:
    """Return each field with its `postings`: the `count` and BM25 `weight` of each term."""
    group_cols = ["key", "field", "n_needed"]
    term_freq_df = (
        fields.select(
            *group_cols,
            F.size("terms").alias("length"),
            F.explode("terms").alias("term"),
        )
        .groupBy(*group_cols, "length", "term")
        .count()
    )
    doc_freq_df = term_freq_df.groupBy("term").agg(F.count("*").alias("holders"))
    idf = F.log1p((n_fields - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length_norm = K1 * (1 - B + B * F.col("length") / (n_terms / n_fields))
    weight = idf * F.col("count") * (K1 + 1) / (F.col("count") + length_norm)
    posting = F.struct("term", "count", weight.alias("weight"))
    postings = F.sort_array(F.collect_list(posting)).alias("postings")
    return (
        lookup_join(term_freq_df, doc_freq_df, "term").groupBy(group_cols).agg(postings)
    )


class _BM25Retriever:
    """BM25 index over the fields of items that share the same stride."""

    def __init__(self, fields: pa.Table, stride: int):
        self._stride = stride
        self._items = fields["item"].to_numpy()
        postings = fields["postings"].combine_chunks()
        n_needed = fields["n_needed"].to_numpy()
        field_ids = counts_to_parent_indices(postings.value_lengths().to_numpy())
        terms, counts, weights = (
            column.to_numpy() for column in postings.flatten().flatten()
        )
        # Unigrams are only needed for single-word fields, which have exactly one term.
        self._term_words = (1, TERM_WORDS) if (n_needed == 1).any() else (TERM_WORDS,)

        # A field's minimum score comes from matching its lowest-weight term occurrences. Each
        # term's weight is split evenly across its occurrences.
        occurrence_fields = field_ids.repeat(counts)
        occurrence_weights = (weights / counts).repeat(counts)
        is_lowest = (
            concat_ranges(0, np.bincount(occurrence_fields))
            < n_needed[occurrence_fields]
        )
        min_scores = np.bincount(
            occurrence_fields,
            occurrence_weights[np.lexsort((occurrence_weights, occurrence_fields))]
            * is_lowest,
        )
        impacts = np.floor(_THRESHOLD * weights / min_scores[field_ids]) + 1
        self._full_scores = np.bincount(field_ids, impacts)
        self._index = InvertedIndex(terms.view(np.uint64), field_ids, impacts)

    def _known_terms(self, words: Words, n_words: int) -> np.ndarray:
        """Return the text index, word position and term id of each indexed `n_words`-gram."""
        positions, term_ids = self._index.vocabulary.find(
            hash_ngrams(words.hashes, n_words)
        )
        text_ids = np.searchsorted(words.offsets, positions, "right") - 1
        is_within_text = positions + n_words <= words.offsets[text_ids + 1]
        return np.array([text_ids, positions - words.offsets[text_ids], term_ids])[
            :, is_within_text
        ]

    def hits(self, words: Words) -> Iterator[tuple[int, np.ndarray, int, float]]:
        """Yield (text index, passage word hashes, item index, score) for each hit.

        The score is a fraction of the field's maximum score.
        """
        text_ids, positions, term_ids = np.hstack(
            [self._known_terms(words, n) for n in self._term_words]
        )
        n_terms = len(self._index.vocabulary)
        stride_ids = positions // self._stride

        # Passages overlap, so a term belongs to the passage starting in its stride and to the
        # previous one.
        passage_offsets = counts_to_offsets(words.counts // self._stride + 1)
        pair_keys = (passage_offsets[text_ids] + stride_ids) * n_terms + term_ids
        pair_keys = np.sort(np.append(pair_keys, pair_keys[stride_ids > 0] - n_terms))
        queries = np.divmod(pair_keys[changes(pair_keys)], n_terms)
        for passage_id, field_id, score in self._index.search(
            *queries, _THRESHOLD
        ).tolist():
            text_id = np.searchsorted(passage_offsets, passage_id, "right") - 1
            start = (
                words.offsets[text_id]
                + (passage_id - passage_offsets[text_id]) * self._stride
            )
            passage = words.hashes[
                start : min(start + 2 * self._stride, words.offsets[text_id + 1])
            ]
            yield text_id, passage, self._items[field_id], score / self._full_scores[
                field_id
            ]


def _overlap_ratio(field: np.ndarray, passage: np.ndarray) -> float:
    """Return the fraction of words in a question or answer that the passage matches."""
    n_words = len(field) if len(field) < SHORT_WORDS else MATCH_WORDS
    ngram_matches = np.isin(hash_ngrams(field, n_words), hash_ngrams(passage, n_words))
    return np.count_nonzero(np.convolve(ngram_matches, np.ones(n_words))) / len(field)


class _IndexShard:
    """One shard of the index and the item data needed to verify hits. Broadcast to executors."""

    def __init__(self, items: pa.Table, fields: pa.Table, rule: LeakCriteria):
        self._rule = rule
        self._ids, self._questions, self._answers = (
            items[name].combine_chunks() for name in ("item_id", "question", "answer")
        )
        fields = fields.append_column("item", pc.index_in(fields["key"], items["key"]))
        n_words = sum(
            col.value_lengths().to_numpy() for col in (self._questions, self._answers)
        )
        stride_shifts = np.frexp((n_words - 1) // rule.stride_words)[1][
            fields["item"].to_numpy()
        ]
        self._retrievers = [
            _BM25Retriever(
                fields.filter(stride_shifts == shift), rule.stride_words << shift
            )
            for shift in np.unique(stride_shifts).tolist()
        ]

    def _verify(self, item: int, passage: np.ndarray) -> tuple[float, float] | None:
        """Return the question and answer overlaps if the passage leaks the item, otherwise None."""
        question, answer = (
            col[item].values.to_numpy().view(np.uint64)
            for col in (self._questions, self._answers)
        )
        question_overlap = _overlap_ratio(question, passage)
        overlaps = question_overlap, (
            _overlap_ratio(answer, passage) if len(answer) else question_overlap
        )
        return overlaps if self._rule.holds(*overlaps, len(question)) else None

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the items leaked by each UTF-8 text, with metrics from the top-scoring passage."""
        words, best_hits = Words.of(texts), {}
        for retriever in self._retrievers:
            for text_id, passage, item, score in retriever.hits(words):
                if overlaps := self._verify(item, passage):
                    best_hits[text_id, item] = max(
                        (score, *overlaps), best_hits.get((text_id, item), ())
                    )
        pairs = sorted(best_hits)
        text_ids, items = np.array(pairs, np.int64).reshape(-1, 2).T
        metrics = (
            np.array([best_hits[pair] for pair in pairs]).reshape(-1, len(_MEASURES)).T
        )
        leak_structs = build_struct_array(
            item_id=self._ids.take(items), **dict(zip(_MEASURES, metrics))
        )
        return build_list_array(
            np.bincount(text_ids, minlength=len(texts)), leak_structs
        )


@dataclass(frozen=True)
class BenchmarkIndex:
    """Materialized tables of benchmark items and their field postings, with the shard count."""

    items: DataFrame
    fields: DataFrame
    n_shards: int
    rule: LeakCriteria

    def searches(self, text: Column) -> Iterator[Column]:
        """Broadcast each non-empty shard and yield a column of its leaks in the UTF-8 `text`."""
        sc = self.items.sparkSession.sparkContext
        for shard_id in range(self.n_shards):
            in_shard = F.pmod(F.xxhash64("key"), F.lit(self.n_shards)) == shard_id
            items = self.items.filter(in_shard).toArrow()
            if len(items):
                shard = _IndexShard(
                    items, self.fields.filter(in_shard).toArrow(), self.rule
                )
                yield _search_shard(sc.broadcast(shard), text)


def _search_shard(shard: Broadcast, text: Column) -> Column:
    @F.arrow_udf(f"array<{_LEAK_SCHEMA}>")
    def detect_leaks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [shard.value.leaks(texts[chunk]) for chunk in slice_by_bytes(texts)]
        )

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for a filter on
    # its result.
    return detect_leaks.asNondeterministic()(text)


def index_benchmark(
    benchmark_df: DataFrame,
    rule: LeakCriteria = LeakCriteria(),
    *,
    id_column: str = "item_id",
    question_column: str = "text",
    answer_column: str | None = None,
    shard_words: int = 1_000_000,
) -> BenchmarkIndex:
    """Index benchmark items in shards of about `shard_words` words, with global term statistics.

    Without an `answer_column`, an item of five or more words is treated as a completion task whose
    last third is the answer. If the question or answer is empty, it takes the overlap of the other.
    Every item with at least one word is indexed, so a trivial item such as "the" flags most texts.
    Rows are deduplicated, and the integer ids may be null or non-unique. An empty benchmark matches
    nothing.
    """
    items = materialize(_items(benchmark_df, id_column, question_column, answer_column))
    fields = _fields(items, rule)
    fields, n_fields, n_terms = materialize_with_metrics(
        fields, "count(1)", "sum(size(terms))"
    )
    fields = materialize(_add_bm25_postings(fields, max(n_fields, 1), max(n_terms, 1)))
    return BenchmarkIndex(items, fields, math.ceil(n_terms / shard_words), rule)


def _with_leaks(
    documents_df: DataFrame, index: BenchmarkIndex, text_column: str
) -> DataFrame:
    """Nest each document row in a struct and add a `leaks` column."""
    text = to_utf8_bytes(text_column)
    no_leaks = F.array().cast(f"array<{_LEAK_SCHEMA}>")
    if index.n_shards <= 1:
        return nest_row(
            documents_df, next(index.searches(text), no_leaks).alias("leaks")
        )
    # Materialize each shard's results before broadcasting the next shard.
    join_key = F.md5(text).alias("key")
    matches_df = union_all(
        materialize(documents_df.select(join_key, F.explode(shard_leaks).alias("leak")))
        for shard_leaks in index.searches(text)
    )
    leaks_df = matches_df.groupBy("key").agg(F.collect_set("leak").alias("leaks"))
    joined_df = lookup_join(nest_row(documents_df, join_key), leaks_df, "key", "left")
    return joined_df.withColumn("leaks", F.coalesce("leaks", no_leaks))


def find_leaks(
    documents_df: DataFrame, index: BenchmarkIndex, *, text_column: str = "text"
) -> DataFrame:
    """Add a `leaks` column listing the benchmark items that each document leaks.

    Each entry has `item_id`, `score`, `question_overlap` and `answer_overlap`, and entries are
    sorted by `item_id`. Matching ignores case and punctuation, and null or empty text has no leaks.
    Rows are evaluated independently, so duplicates are preserved and empty input gives empty
    output. An existing `leaks` column is replaced.
    """
    return unnest_row(
        _with_leaks(documents_df, index, text_column), {"leaks": F.sort_array("leaks")}
    )


def drop_leaks(
    documents_df: DataFrame, index: BenchmarkIndex, *, text_column: str = "text"
) -> DataFrame:
    """Drop the rows that `find_leaks` would flag, leaving the schema unchanged."""
    return unnest_row(
        _with_leaks(documents_df, index, text_column).filter("size(leaks) = 0")
    )
