"""Tests for the parallel Gibbs sampler against exact distributions and a sequential sampler."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plotveil.llm.language_model import priors
from plotveil.llm.language_model.blocks import Shard, sum_reports
from plotveil.llm.language_model.scoring import score_texts
from plotveil.llm.language_model.seating import (
    MAX_TABULATED_CUSTOMERS,
    PitmanYorPrior,
    sample_table_counts,
    sample_unseated_weights,
    resample_parent,
)
from plotveil.llm.language_model.text import pair_keys
from plotveil.llm.language_model.training import (
    KEY_DTYPE,
    MASS_DTYPE,
    SamplerConfig,
    fit_language_model,
)
from tests.llm import brute_force
from tests.llm.support import WORDS, documents, add_conflicting_columns
from tests.support.forum import to_sorted_tuples

SAMPLER = SamplerConfig(shard_bytes=10_000)
VOCABULARY = WORDS[:60]


def generate_markov_texts(seed, n):
    """Generate texts where each word is usually followed by one of the next three in the vocabulary."""
    rng, texts = random.Random(seed), []
    for _ in range(n):
        steps = [rng.randint(1, 3 if rng.random() < 0.8 else 60) for _ in range(30)]
        texts.append(
            " ".join(VOCABULARY[position % 60] for position in np.cumsum(steps))
        )
    return texts


TRAINING_TEXTS = [*generate_markov_texts(0, 150), "again " * 2000, None]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, TRAINING_TEXTS), SAMPLER)


def collect_scores(spark, texts, model, **options):
    options.setdefault("max_passes", 1)
    return sorted(score_texts(documents(spark, texts), model, **options).collect())


def table_count_distribution(n, rate, discount):
    """Return the exact probabilities of 1 to n CRP tables, adding one customer at a time."""
    log_weights = np.zeros(1)
    for n_seated in range(1, n):
        log_existing = log_weights + np.log(
            n_seated - discount * np.arange(1, n_seated + 1)
        )
        log_weights = np.logaddexp(
            [*log_existing, -np.inf],
            [-np.inf, *(log_weights + math.log(discount * rate))],
        )
    return np.exp(log_weights - np.logaddexp.reduce(log_weights))


@pytest.mark.parametrize(
    "n", [2, 9, MAX_TABULATED_CUSTOMERS, MAX_TABULATED_CUSTOMERS + 1, 600]
)
@pytest.mark.parametrize("discount", [0.3, 0.85])
def test_sampled_table_counts_follow_conditional_distribution(n, discount):
    rng = np.random.default_rng(0)
    for rate in (1e-9, 1, 30, 300, 1e4, 1e12):
        samples = sample_table_counts(np.full(10_000, n), rate, discount, rng)
        frequencies = np.bincount(samples - 1, minlength=n) / len(samples)
        assert (
            np.abs(
                np.cumsum(frequencies - table_count_distribution(n, rate, discount))
            ).max()
            < 0.03
        )


@pytest.mark.parametrize("rate", [0.2, 3.5])
def test_unseated_weights_match_tilted_stable_moments(rate):
    weights = sample_unseated_weights(200_000, rate, 0.7, np.random.default_rng(0))
    assert (weights.mean(), weights.var()) == pytest.approx(
        (0.7 * rate, 0.21 * rate), rel=0.05
    )


def test_long_parallel_chain_matches_sequential_predictions():
    sampler = SamplerConfig(PitmanYorPrior(0.6, 0.5), PitmanYorPrior(0.4, 2.0))
    text = "a a a a a a b a b a b a c a a b"
    bigrams = Counter(brute_force.word_pairs(text))
    vocabulary = ["", "a", "b", "c"]
    contexts, words = np.array(
        [[vocabulary.index(word) for word in bigram] for bigram in bigrams]
    ).T
    counts = np.array(list(bigrams.values()))
    rng = np.random.default_rng(0)
    tables = counts
    parent_tables = np.ones(4)
    probs = []
    for _ in range(4000):
        parent_counts = np.bincount(words, tables).astype(int)
        context_tables = np.bincount(contexts, tables)
        rate = sampler.parent.draw_pull(parent_tables.sum(), rng) / 5
        parent_tables, weights = resample_parent(parent_counts, rate, 0.4, rng)
        parent_probs = (parent_counts - 0.4 * parent_tables) / (2 + parent_counts.sum())
        parent_probs += (
            sampler.parent.backoff(parent_counts.sum(), parent_tables.sum()) / 5
        )
        context_counts = np.bincount(contexts, counts)[contexts]
        backoff = sampler.contexts.backoff(context_counts, context_tables[contexts])
        probs.append(
            (counts - 0.6 * tables) / (0.5 + context_counts)
            + backoff * parent_probs[words]
        )
        weights /= weights.sum() + sample_unseated_weights(1, rate, 0.4, rng)
        context_rates = sampler.contexts.draw_pull(context_tables, rng)
        tables = sample_table_counts(
            counts, context_rates[contexts] * weights[words], 0.6, rng
        )
    expected = brute_force.pitman_yor_probabilities([text], bigrams, sampler, 4000)
    assert np.mean(probs, axis=0) == pytest.approx(list(expected.values()), rel=0.02)


def test_scores_match_sequential_sampler_and_beat_unigram_baseline(spark, model):
    texts = [
        *generate_markov_texts(1, 40),
        "Again\tAGAIN\vagain\f\r\nnever seen É",
        "",
        None,
    ]
    rows = collect_scores(spark, texts, model)
    bigrams = list(map(brute_force.word_pairs, texts))
    probs = brute_force.pitman_yor_probabilities(
        TRAINING_TEXTS, set().union(*bigrams), SAMPLER, 20
    )
    expected = [
        sum(math.log10(probs[bigram]) for bigram in doc_bigrams)
        for doc_bigrams in bigrams
    ]
    assert model.n_shards > 3
    assert [row.score for row in rows] == pytest.approx(expected, rel=0.02, abs=0.1)
    assert np.allclose(
        [row[1:4] for row in rows],
        brute_force.compute_unigram_statistics(TRAINING_TEXTS, texts),
    )
    assert sum(row.score for row in rows) > 0.65 * sum(row.base_score for row in rows)
    assert [row.perplexity**-row.n_tokens for row in rows] == pytest.approx(
        [10**row.score for row in rows], rel=1e-9, abs=0
    )


def simulate_crp_seating(n, n_dishes, prior, rng):
    """Return per-dish customer and table counts from a CRP with a uniform base distribution."""
    table_sizes = []
    for _ in range(n):
        new_table_weight = prior.strength + prior.discount * len(table_sizes)
        weights = [*(size - prior.discount for size in table_sizes), new_table_weight]
        (table,) = rng.choices(range(len(weights)), weights)
        table_sizes[table : table + 1] = [sum(table_sizes[table : table + 1]) + 1]
    dishes = rng.choices(range(n_dishes), k=len(table_sizes))
    customers = np.bincount(dishes, table_sizes).astype(int)
    tables = np.bincount(dishes)
    return np.array([customers, tables])[:, tables > 0]


@pytest.mark.parametrize("n", [1, 7, MAX_TABULATED_CUSTOMERS])
def test_evidence_is_normalised_over_table_counts_for_every_prior(n):
    seatings = [(np.array([n]), np.array([tables])) for tables in range(1, n + 1)]
    log_probs = [
        priors.restaurant_log_evidence(*s) + priors.dish_log_evidence(*s)
        for s in seatings
    ]
    assert np.abs(np.logaddexp.reduce(log_probs)).max() < 1e-6


def test_evidence_for_large_counts_approximates_generalised_stirling_numbers():
    n, discounts = 900, priors.DISCOUNTS[:, None]
    log_stirling = np.zeros_like(discounts)
    log_zero = np.full_like(discounts, -np.inf)
    for n_seated in range(1, n):
        log_existing = log_stirling + np.log(
            n_seated - discounts * np.arange(1, n_seated + 1)
        )
        log_stirling = np.logaddexp(
            np.hstack([log_existing, log_zero]), np.hstack([log_zero, log_stirling])
        )
    for tables in (1, 2, 30, 200, 600, n - 1, n):
        actual = priors.dish_log_evidence(np.array([n]), np.array([tables]))
        assert np.abs(actual - log_stirling[:, [tables - 1]]).max() < 1.5


@pytest.mark.parametrize("prior", [PitmanYorPrior(0.2, 8), PitmanYorPrior(0.7, 2)])
def test_select_best_prior_recovers_generating_prior(prior):
    rng = random.Random(0)
    sizes = [(100, 50)] * 400 + [(1000, 2)] * 10
    seatings = [simulate_crp_seating(*size, prior, rng) for size in sizes]
    restaurants = np.array([seating.sum(axis=1) for seating in seatings]).T
    evidence = priors.restaurant_log_evidence(*restaurants)
    estimated = priors.select_best_prior(
        evidence + priors.dish_log_evidence(*np.hstack(seatings))
    )
    assert (
        estimated.strength == prior.strength
        and abs(estimated.discount - prior.discount) < 0.03
    )


def test_training_improves_poor_prior_and_samples_with_learned_prior(spark):
    initial_config = replace(
        SAMPLER, contexts=PitmanYorPrior(0.5, 200), learns_contexts=True
    )
    fitted_model = fit_language_model(documents(spark, TRAINING_TEXTS), initial_config)
    texts = generate_markov_texts(1, 40)
    bigrams = [bigram for text in texts for bigram in brute_force.word_pairs(text)]

    def compute_sequential_score(sampler):
        probs = brute_force.pitman_yor_probabilities(
            TRAINING_TEXTS, set(bigrams), sampler, 20
        )
        return sum(math.log10(probs[bigram]) for bigram in bigrams)

    score = sum(row.score for row in collect_scores(spark, texts, fitted_model))
    assert score > 0.95 * compute_sequential_score(initial_config)
    assert score == pytest.approx(
        compute_sequential_score(fitted_model.sampler), rel=0.02
    )


@pytest.mark.parametrize("texts", [[], [None], ["no word recurs"]])
def test_prior_is_unchanged_by_uninformative_data(spark, texts):
    initial_config = SamplerConfig(burn_in=2, n_samples=1, learns_contexts=True)
    assert (
        fit_language_model(documents(spark, texts), initial_config).sampler
        == initial_config
    )


def test_conditional_probabilities_sum_to_one(model):
    blocks = model.blocks.orderBy("shard").collect()

    def read_records(kind, dtype):
        return np.frombuffer(
            b"".join(row.records for row in blocks if row.kind == kind), dtype
        )

    keys = read_records("word_keys", KEY_DTYPE)
    words = read_records("word_values", SAMPLER.word_layout)
    masses = dict(
        zip(
            read_records("pair_keys", KEY_DTYPE),
            read_records("pair_values", MASS_DTYPE),
            strict=True,
        )
    )
    masses |= dict.fromkeys(
        read_records("singles", KEY_DTYPE), 1 - SAMPLER.contexts.discount
    )
    parent_probs = np.append(words, model.unseen_word)["in_parent"]
    assert parent_probs.sum(axis=0) == pytest.approx([1] * SAMPLER.n_samples, rel=1e-5)
    assert len(masses) == len(
        {bigram for text in TRAINING_TEXTS for bigram in brute_force.word_pairs(text)}
    )
    for bigram_keys, context in zip(pair_keys(keys[:, None], keys), words, strict=True):
        observed_mass = sum(masses.get(key, 0) for key in bigram_keys) / (
            SAMPLER.contexts.strength + context["n"]
        )
        assert observed_mass + context["backoff"].mean() == pytest.approx(1, rel=1e-5)


def test_scores_are_independent_of_partitioning_and_pass_count(spark, model, configure):
    texts = generate_markov_texts(2, 700)
    expected = collect_scores(spark, texts, model)
    configure({"spark.sql.shuffle.partitions": "3"})
    refitted_model = fit_language_model(
        documents(spark, TRAINING_TEXTS[::-1]).repartition(2), SAMPLER
    )
    assert collect_scores(spark, texts, refitted_model, max_passes=2) == expected


def test_sum_reports_preserves_precision_across_magnitudes(spark):
    shard = Shard(pa.table({"shard": [0]}))
    values = [2.0**52, *[0.25] * 400]
    reports = pa.Table.from_batches(
        [shard.report("totals", 1, value) for value in values]
    )
    reports = spark.createDataFrame(reports.combine_chunks())
    assert (
        sum_reports(reports.coalesce(1), 2)
        == sum_reports(reports.repartition(7), 2)
        == [401, 2**52 + 100]
    )
    assert sum_reports(reports.limit(0), 2) == [0, 0]


def test_scores_every_edge_case_row(spark, model):
    rows = [
        (None, "again"),
        (1, " \n"),
        (1, " \n"),
        (2, "again " * 1_000_000),
        (3, "x" * 10**6),
    ]
    invalid_utf8_df = spark.range(4, 5).select(
        "id", F.lit(b"\xff AGAIN").cast("string")
    )
    df = add_conflicting_columns(
        documents(spark, rows).union(invalid_utf8_df), "segment", "score"
    )
    scores_df = score_texts(
        df, replace(model, sampler=replace(SAMPLER, shard_bytes=1 << 23))
    )
    assert scores_df.filter("score < 0 AND score > -1e9").count() == 6
    assert to_sorted_tuples(scores_df, "doc_id", "n_tokens", "n_known") == [
        (None, 2, 2),
        (1, 1, 1),
        (1, 1, 1),
        (2, 1_000_001, 1_000_001),
        (3, 2, 1),
        (4, 3, 2),
    ]


def test_handles_empty_inputs(spark, model):
    assert collect_scores(spark, [], model) == []
    empty_model = fit_language_model(
        documents(spark, []), SamplerConfig(burn_in=0, n_samples=1)
    )
    assert collect_scores(spark, ["any words"], empty_model) == [(0, 3, 0, 0, 0, 1)]
    with pytest.raises(ValueError):
        PitmanYorPrior(discount=1, strength=1)
