"""Tests for the compression-based quality classifier: accuracy, calibration and edge cases."""

import random

import numpy as np
import pytest

from plotveil.llm.frames import sample_labelled, create_local_df
from plotveil.llm.quality import fit_quality, score_quality
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    conflicting_columns_preserved,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)


def labels(spark, pairs):
    return create_local_df(spark, pairs, "doc_id long, quality int")


def generate_labelled_texts(seed, n):
    """Return n (text, label) pairs: 80% prose (label 1) and 20% synthetic junk (label 0)."""
    rng = random.Random(seed)
    corruptions = (
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
        lambda text: " ".join(str(rng.randrange(10**6)) for _ in text.split()),
    )
    texts = [generate_text(rng, rng.randint(30, 300)) for _ in range(n)]
    return [
        (text, 1) if i % 5 else (rng.choice(corruptions)(text), 0)
        for i, text in enumerate(texts)
    ]


def fit_quality_model(spark, partitions=3):
    texts, targets = zip(*generate_labelled_texts(0, 500))
    docs_df = documents(spark, texts).repartition(partitions)
    return fit_quality(
        docs_df, labels(spark, enumerate(targets)), examples_per_class=150
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(spark)


def test_scores_are_accurate_and_calibrated_on_unseen_texts(spark, model):
    texts, targets = zip(*generate_labelled_texts(1, 300))
    scored_df = score_quality(documents(spark, texts), model)
    scores = np.array([row.score for row in sorted(scored_df.collect())])
    assert ((scores >= 0.5) == targets).mean() > 0.98
    assert ((scores - targets) ** 2).mean() < 0.02
    assert "Exchange" not in get_physical_plan(scored_df)


def test_scores_match_brute_force(spark, model):
    texts = [text for text, _ in generate_labelled_texts(4, 15)]
    texts += [None, "", "é", " ".join(texts)]
    rows = sorted(score_quality(documents(spark, texts), model).collect())
    expected = [brute_force.quality_score(text, model) for text in texts]
    assert [row.score for row in rows] == pytest.approx(expected)


@pytest.mark.parametrize("bytes_per_class", [1 << 24, 200_000])
def test_fit_handles_class_with_only_long_texts(spark, bytes_per_class):
    texts = [generate_text(random.Random(seed), 7000) for seed in range(20)]
    texts += [text for text, is_good in generate_labelled_texts(5, 50) if not is_good]
    targets = labels(spark, [(doc_id, int(doc_id < 20)) for doc_id in range(30)])
    model = fit_quality(
        documents(spark, texts), targets, bytes_per_class=bytes_per_class
    )
    unseen_texts, targets = zip(*generate_labelled_texts(6, 100))
    rows = sorted(score_quality(documents(spark, unseen_texts), model).collect())
    assert (
        np.mean([(row.score >= 0.5) == target for row, target in zip(rows, targets)])
        > 0.9
    )


def test_model_is_independent_of_partitioning(spark, model):
    assert fit_quality_model(spark, partitions=7) == model


def test_long_texts_are_scored_without_truncation(spark, model):
    rng = random.Random(2)
    prefix = generate_text(rng, 10_000)
    suffix = generate_text(rng, 100_000)
    texts = [prefix, f"{prefix} {suffix}", f"{prefix} {suffix.upper()}"]
    assert (
        len(
            {
                row.margin
                for row in score_quality(documents(spark, texts), model).collect()
            }
        )
        == 3
    )


@pytest.mark.parametrize("n_words", [300, 10_000, 500_000])
def test_confidence_does_not_degrade_with_text_length(spark, model, n_words):
    text = generate_text(random.Random(3), n_words)
    texts = [text, text.upper().replace(" ", "!! ")]
    good_row, bad_row = sorted(score_quality(documents(spark, texts), model).collect())
    assert good_row.score > 0.95 and bad_row.score < 0.05


def test_very_short_texts_score_near_class_prior(spark, model):
    rows = sorted(score_quality(documents(spark, [None, "", "x"]), model).collect())
    assert [row.score for row in rows] == pytest.approx([0.8] * 3, abs=0.02)


def test_scoring_handles_edge_case_rows_and_preserves_columns(spark, model):
    docs_df = documents(
        spark, [(1, None), (2, ""), (None, "x"), (3, "same"), (3, "same")]
    )
    rows = score_quality(add_conflicting_columns(docs_df, "Score"), model).collect()
    assert (
        len(rows) == 5
        and conflicting_columns_preserved(rows)
        and "Score" not in rows[0].asDict()
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert [row.margin for row in rows if not row.text] == [0, 0]
    assert score_quality(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([], 0.5),
        ([(0, 1), (1, 1)], 0.75),
        ([(0, 0), (None, 1), (1, None), (1, 7)], 1 / 3),
    ],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, pairs, expected):
    docs_df = documents(spark, ["one text", "another"])
    scored_df = score_quality(docs_df, fit_quality(docs_df, labels(spark, pairs)))
    assert [row.score for row in scored_df.collect()] == pytest.approx([expected] * 2)


def test_fit_succeeds_with_one_example_per_class(spark):
    docs_df = documents(spark, ["one text", None])
    scored_df = score_quality(
        docs_df, fit_quality(docs_df, labels(spark, [(0, 1), (1, 0)]))
    )
    assert all(0 < row.score < 1 for row in scored_df.collect())


def test_sample_size_is_capped_per_class(spark):
    docs_df = documents(spark, [(i % 400, f"text {i}") for i in range(800)])
    labels_df = labels(spark, [(i, int(i >= 10)) for i in range(400)] * 2)
    sample = sample_labelled(docs_df, labels_df, "quality", 25, "doc_id", "text")
    assert sample.class_sizes == {0: 10, 1: 390}
    assert dict(sample.examples.groupBy("label").count().collect()) == {0: 10, 1: 25}
