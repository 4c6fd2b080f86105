"""Trains a Pitman-Yor language model by counting bigrams and Gibbs sampling their seating.

Bigrams and words are both sharded by key, and the shard count grows with the corpus. The dishes of
a frequent word's restaurant are thus spread over all shards, and nothing is pruned or broadcast.
Each sweep has two materialized steps. First, the word shards sum the tables that serve each word
and those in its own restaurant, resample the parent, and respond with weights and auxiliary
variables (pulls). Then the bigram shards resample their dishes. A singleton bigram has only one
possible seating, so the sweeps skip it.

The driver only samples the parent's auxiliary variable, from the previous sweep's table count, and
selects the learned prior from the evidence summed across shards.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.random import Generator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotveil.llm.arrays import changes, distinct, find_runs, slice_by_bytes
from plotveil.llm.frames import materialize_splits_and_cleanup, to_utf8_bytes
from plotveil.llm.language_model import priors
from plotveil.llm.language_model.blocks import (
    BLOCK_SCHEMA,
    Shard,
    sum_reports,
    partition_records,
    map_shards,
    build_records,
    sum_by_index,
)
from plotveil.llm.language_model.seating import (
    PitmanYorPrior,
    sample_table_counts,
    sample_unseated_weights,
    resample_parent,
)
from plotveil.llm.language_model.text import Tokens, pair_keys
from plotveil.llm.memory import release_unused_memory
from plotveil.operators.joins import union_all
from plotveil.storage import drop_scratch_tables

KEY_DTYPE = np.dtype("u8")
MASS_DTYPE = np.dtype("f4")
_COUNT_DTYPE = np.dtype([("context", KEY_DTYPE), ("word", KEY_DTYPE), ("n", "i4")])
_DISH_DTYPE = np.dtype(
    [("context", KEY_DTYPE), ("word", KEY_DTYPE), ("n", "i8"), ("sampled_tables", "i8")]
)
# `serve` counts the tables serving a word in all restaurants; `laid` counts all tables in its own.
_TALLY_DTYPE = np.dtype([("word", KEY_DTYPE), ("serve", "i8"), ("laid", "i8")])
_WORD_DTYPE = np.dtype(
    [("word", KEY_DTYPE), ("n", "i8"), ("serve", "i8"), ("laid", "i8")]
)
_PARENT_PARAMS_DTYPE = np.dtype([("weight", "f4"), ("pull", "f4")])
_SAMPLE_DTYPE = np.dtype([("serve", "i8"), ("laid", "i8"), ("parent_tables", "i8")])
# Bigram counts are by far the largest shuffle, so split it into passes to limit disk usage.
_COUNTING_PASSES = 2


@dataclass(frozen=True)
class SamplerConfig:
    """Priors for the context restaurants and their parent, and the length of the Markov chain.

    After `burn_in` sweeps, the seatings of the next `n_samples` sweeps are averaged. Each shard
    covers about `shard_bytes` of text. The same texts and settings always give the same model.

    If `learns_contexts` is set, `contexts` is only the initial prior. Every burn-in sweep except
    the last replaces it with the maximum-likelihood prior for the current seating (stochastic EM),
    and the model stores the final one in its `sampler`.
    """

    contexts: PitmanYorPrior = PitmanYorPrior(discount=0.85, strength=5.0)
    parent: PitmanYorPrior = PitmanYorPrior(discount=0.7, strength=5.0)
    burn_in: int = 3
    n_samples: int = 4
    seed: int = 0
    shard_bytes: int = 1 << 22
    learns_contexts: bool = False

    def __post_init__(self):
        if self.burn_in < 0 or min(self.n_samples, self.shard_bytes) < 1:
            raise ValueError(f"there must be samples, and shards of some size: {self}")

    @property
    def learning_sweeps(self) -> range:
        """The 1-based sweeps whose seatings are used to estimate the `contexts` prior."""
        return range(1, self.burn_in if self.learns_contexts else 1)

    @property
    def sampled_sweeps(self) -> range:
        """The 1-based sweeps whose seatings are kept as samples."""
        return range(self.burn_in + 1, self.burn_in + 1 + self.n_samples)

    @property
    def word_layout(self) -> np.dtype:
        """The dtype of a word's count and its per-sample backoff weight and parent probability."""
        per_sample = MASS_DTYPE, (self.n_samples,)
        return np.dtype(
            [("n", "i8"), ("backoff", *per_sample), ("in_parent", *per_sample)]
        )

    def chance(self, *stream_key: int) -> Generator:
        """Return a deterministically seeded RNG, so that a retried task draws the same values."""
        return np.random.default_rng([self.seed, *stream_key])


@dataclass(frozen=True)
class LanguageModel:
    """A bigram model whose keys and values are materialized as `blocks` in `n_shards` shards.

    A bigram's value is its count minus the discount times its table count, averaged over the
    samples; singletons (`singles`) need no value. A word's value has the sampler's `word_layout`
    dtype, and `unseen_word` is the value for any out-of-vocabulary word.
    """

    blocks: DataFrame
    n_shards: int
    n_tokens: int
    n_words: int
    unseen_word: np.ndarray
    sampler: SamplerConfig


def count_shards(texts: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards needed for the `text` column."""
    n_bytes = texts.agg(F.sum(F.length("text") + 1)).first()[0]
    return math.ceil((n_bytes or 1) / shard_bytes)


def _sum_pair_counts(partial_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct bigrams, sorted by key, and their total counts."""
    keys = pair_keys(partial_counts["context"], partial_counts["word"])
    order = np.argsort(keys)
    starts, _ = find_runs(changes(keys[order]))
    return partial_counts.take(order[starts]), np.add.reduceat(
        partial_counts["n"][order], starts, dtype=np.int64
    )


class _PairIndex:
    """The sorted distinct `words` of some bigrams, with each one's `context` and `word` index."""

    def __init__(self, pairs: np.ndarray):
        self.words, inverse = distinct(np.append(pairs["context"], pairs["word"]))
        self.context, self.word = np.split(inverse, 2)

    def by_context(self, values: np.ndarray) -> np.ndarray:
        return sum_by_index(self.context, values, len(self.words))

    def by_word(self, values: np.ndarray) -> np.ndarray:
        return sum_by_index(self.word, values, len(self.words))


@dataclass(frozen=True)
class _TrainingSteps:
    """The executor-side logic of each training step."""

    sampler: SamplerConfig
    n_shards: int

    def count_pairs(
        self, pass_index: int, n_passes: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the bigrams in each chunk, emitting blocks only for the shards in this pass."""
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], self.sampler.shard_bytes):
                tokens = Tokens.of(batch["text"][chunk])
                pairs = np.sort(tokens.contexts.astype(np.int64) << 32 | tokens.codes)
                starts, counts = find_runs(changes(pairs))
                contexts, words = (
                    tokens.words[codes] for codes in np.divmod(pairs[starts], 1 << 32)
                )
                partial_counts = build_records(_COUNT_DTYPE, contexts, words, counts)
                blocks = partition_records(
                    "counts", partial_counts, pair_keys(contexts, words), self.n_shards
                )
                yield blocks.filter(blocks["shard"].to_numpy() % n_passes == pass_index)
        release_unused_memory()

    def seat_pairs(self, shard: Shard) -> Iterator[pa.RecordBatch]:
        """Aggregate bigram counts and initialize each dish's table count from its size."""
        pairs, counts = _sum_pair_counts(shard.records("counts", _COUNT_DTYPE))
        is_singleton = counts == 1
        yield shard.keep(
            "singles", pair_keys(pairs["context"], pairs["word"])[is_singleton]
        )

        index = _PairIndex(pairs)
        word_stats = (
            index.by_word(counts),
            index.by_word(is_singleton),
            index.by_context(is_singleton),
        )
        yield partition_records(
            "words",
            build_records(_WORD_DTYPE, index.words, *word_stats),
            index.words,
            self.n_shards,
        )

        dishes = build_records(_DISH_DTYPE, pairs["context"], pairs["word"], counts, 0)[
            ~is_singleton
        ]
        tables = np.rint(dishes["n"] ** self.sampler.contexts.discount)
        yield from self._report(shard, dishes, _PairIndex(dishes), tables)

    def _report(
        self, shard: Shard, dishes: np.ndarray, index: _PairIndex, tables: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        tallies = build_records(
            _TALLY_DTYPE, index.words, index.by_word(tables), index.by_context(tables)
        )
        yield partition_records(
            "tallies", tallies, index.words, self.n_shards, shard.number
        )
        yield shard.keep("dishes", dishes)

    def gather_words(self, shard: Shard) -> Iterator[pa.RecordBatch]:
        """Aggregate each word's count and the table counts from its singleton bigrams."""
        partial_counts = shard.records("words", _WORD_DTYPE)
        words, inverse = np.unique(partial_counts["word"], return_inverse=True)
        sums = [
            sum_by_index(inverse, partial_counts[name], len(words))
            for name in _WORD_DTYPE.names[1:]
        ]
        yield shard.keep("words", build_records(_WORD_DTYPE, words, *sums))
        yield shard.report("totals", partial_counts["n"].sum(), len(words))

    def reseat_words(
        self, sweep: int, rate: float, shard: Shard
    ) -> Iterator[pa.RecordBatch]:
        words = shard.records("words", _WORD_DTYPE)
        tallies = shard.records("tallies", _TALLY_DTYPE)
        indices = np.searchsorted(np.ascontiguousarray(words["word"]), tallies["word"])
        parent_customers, context_tables = (
            words[name] + sum_by_index(indices, tallies[name], len(words))
            for name in ("serve", "laid")
        )
        rng = self.sampler.chance(1, sweep, shard.number)
        parent_tables, weights = resample_parent(
            parent_customers, rate, self.sampler.parent.discount, rng
        )
        params = build_records(
            _PARENT_PARAMS_DTYPE,
            weights,
            self.sampler.contexts.draw_pull(context_tables, rng),
        )
        yield shard.answer("tallies", _TALLY_DTYPE, "advice", params.take(indices))
        yield shard.report(
            "totals", parent_customers.sum(), parent_tables.sum(), weights.sum()
        )
        if sweep in self.sampler.learning_sweeps:
            yield shard.report(
                "evidence",
                *priors.restaurant_log_evidence(words["n"], context_tables).flat,
            )
        if sweep in self.sampler.sampled_sweeps:
            yield shard.keep(
                f"sample_{sweep}",
                build_records(
                    _SAMPLE_DTYPE, parent_customers, context_tables, parent_tables
                ),
            )

    def reseat_pairs(
        self, sweep: int, total_weight: float, shard: Shard
    ) -> Iterator[pa.RecordBatch]:
        dishes = shard.records("dishes", _DISH_DTYPE).copy()
        params = shard.records("advice", _PARENT_PARAMS_DTYPE)
        index = _PairIndex(dishes)
        rng = self.sampler.chance(2, sweep, shard.number)
        parent_probs = params["weight"].astype(float) / total_weight
        rates = params["pull"][index.context] * parent_probs[index.word]
        tables = sample_table_counts(
            dishes["n"], rates, self.sampler.contexts.discount, rng
        )
        if sweep in self.sampler.learning_sweeps:
            yield shard.report(
                "evidence", *priors.dish_log_evidence(dishes["n"], tables).flat
            )
        if sweep in self.sampler.sampled_sweeps:
            dishes["sampled_tables"] += tables
        yield from self._report(shard, dishes, index, tables)

    def predict(
        self, parent_sizes: list[float], unseen_probs: np.ndarray, shard: Shard
    ) -> Iterator[pa.RecordBatch]:
        """Compute the terms of the predictive probabilities from the samples."""
        sampler = self.sampler
        dishes = shard.records("dishes", _DISH_DTYPE)
        words = shard.records("words", _WORD_DTYPE)
        discounts = (
            sampler.contexts.discount * dishes["sampled_tables"] / sampler.n_samples
        )
        yield shard.keep("pair_keys", pair_keys(dishes["context"], dishes["word"]))
        yield shard.keep("pair_values", (dishes["n"] - discounts).astype(MASS_DTYPE))

        values = build_records(sampler.word_layout, words["n"], 0, unseen_probs)
        for sample_index, sweep in enumerate(sampler.sampled_sweeps):
            sample = shard.records(f"sample_{sweep}", _SAMPLE_DTYPE)
            discounted_counts = (
                sample["serve"] - sampler.parent.discount * sample["parent_tables"]
            )
            denominator = sampler.parent.strength + parent_sizes[sample_index]
            values["in_parent"][:, sample_index] += discounted_counts / denominator
            values["backoff"][:, sample_index] = sampler.contexts.backoff(
                words["n"], sample["laid"]
            )
        yield shard.keep("word_keys", words["word"])
        yield shard.keep("word_values", values)


def _stored(step: Callable, *inputs: DataFrame) -> dict[str, DataFrame]:
    """Run a step on every shard and materialize its output blocks, split by kind."""
    return materialize_splits_and_cleanup(map_shards(step, *inputs), "kind")


def _totals(outputs: dict[str, DataFrame], n: int) -> list[float]:
    """Sum the `n` totals reported by each shard, then drop their scratch table."""
    totals = sum_reports(outputs["totals"], n)
    drop_scratch_tables(outputs["totals"])
    return totals


def _update_context_prior(steps: _TrainingSteps, *reports: DataFrame) -> _TrainingSteps:
    evidence = sum_reports(
        union_all(reports), len(priors.DISCOUNTS) * len(priors.STRENGTHS)
    )
    drop_scratch_tables(*reports)
    context_prior = (
        priors.select_best_prior(evidence) if any(evidence) else steps.sampler.contexts
    )
    return replace(steps, sampler=replace(steps.sampler, contexts=context_prior))


def _initialize_seating(
    texts: DataFrame, steps: _TrainingSteps
) -> list[list[DataFrame]]:
    """Return the per-pass DataFrames of singletons, word counts, dishes and table tallies."""
    n_passes = min(steps.n_shards, _COUNTING_PASSES)
    count_fns = (
        partial(steps.count_pairs, pass_index, n_passes)
        for pass_index in range(n_passes)
    )
    outputs = [
        _stored(steps.seat_pairs, texts.mapInArrow(count_fn, BLOCK_SCHEMA))
        for count_fn in count_fns
    ]
    return [
        [output[kind] for output in outputs]
        for kind in ("singles", "words", "dishes", "tallies")
    ]


def fit_language_model(
    documents: DataFrame,
    sampler: SamplerConfig = SamplerConfig(),
    *,
    text_column: str = "text",
) -> LanguageModel:
    """Fit a bigram language model on every token of every text.

    The parent's base distribution is uniform over the vocabulary plus one out-of-vocabulary (OOV)
    word. A null or blank text has only the end-of-text token, and duplicate rows count each time.
    Other columns are not read. An empty input gives an empty vocabulary, so the OOV word has
    probability 1. If no word repeats, there is no evidence for the prior and it is left unchanged.
    """
    texts = documents.select(to_utf8_bytes(text_column).alias("text"))
    steps = _TrainingSteps(sampler, count_shards(texts, sampler.shard_bytes))
    singletons, word_counts, dishes, tallies = _initialize_seating(texts, steps)
    vocabulary = _stored(steps.gather_words, *word_counts)
    n_tokens, n_words = map(int, _totals(vocabulary, 2))
    drop_scratch_tables(*word_counts)

    parent = sampler.parent
    rng = sampler.chance(0)
    n_tables = n_words
    samples = []
    parent_sizes = []
    unseen_probs = []
    pair_outputs = {}
    for sweep in range(sampler.sampled_sweeps.stop):
        rate = parent.draw_pull(n_tables, rng) / (n_words + 1)
        word_outputs = _stored(
            partial(steps.reseat_words, sweep, rate), vocabulary["words"], *tallies
        )
        n_customers, n_tables, total_weight = _totals(word_outputs, 3)
        drop_scratch_tables(*tallies)
        if sweep in sampler.learning_sweeps:
            steps = _update_context_prior(
                steps, word_outputs["evidence"], pair_outputs["evidence"]
            )
        if sweep in sampler.sampled_sweeps:
            samples.append(word_outputs[f"sample_{sweep}"])
            parent_sizes.append(n_customers)
            unseen_probs.append(parent.backoff(n_customers, n_tables) / (n_words + 1))
        if sweep + 1 < sampler.sampled_sweeps.stop:
            total_weight += sample_unseated_weights(1, rate, parent.discount, rng)[0]
            step = partial(steps.reseat_pairs, sweep + 1, total_weight)
            pair_outputs = _stored(step, word_outputs["advice"], *dishes)
            drop_scratch_tables(*dishes)
            dishes = [pair_outputs["dishes"]]
            tallies = [pair_outputs["tallies"]]
        drop_scratch_tables(word_outputs["advice"])

    predict_inputs = [vocabulary["words"], *dishes, *samples]
    predictions = _stored(
        partial(steps.predict, parent_sizes, np.array(unseen_probs)), *predict_inputs
    )
    drop_scratch_tables(*predict_inputs)
    blocks = union_all([*singletons, *predictions.values()])
    unseen_word = build_records(sampler.word_layout, [0], 1, unseen_probs)
    return LanguageModel(
        blocks, steps.n_shards, n_tokens, n_words, unseen_word, steps.sampler
    )
