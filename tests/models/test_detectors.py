"""Tests for the spoiler detectors, evaluated on held-out examples."""

import random
from itertools import groupby

import pytest

from plotveil import schemas
from plotveil.models import evaluation, tagger
from plotveil.queries import detection
from tests.support.brute_force import roc_auc
from tests.support.forum import make_comment, table, to_sorted_tuples


def _create_comments_with_split(spark, rows):
    return table(spark, rows, f"{schemas.COMMENT.toDDL()}, split string")


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (detection.spoiler_classifier, "label", 0.8),
        (detection.classifier_community_transfer, "label", 0.8),
        (detection.unmarked_spoiler_candidates, "contains_spoiler", 0.8),
        (detection.spoiler_token_tagger, "hidden", 0.75),
    ],
)
def test_held_out_predictions_meet_min_auc(spark, sample_snapshot, query, label, least):
    predictions = to_sorted_tuples(query(spark, sample_snapshot), label, "probability")
    assert all(0 <= probability <= 1 for _, probability in predictions)
    assert roc_auc(predictions) >= least


def test_each_held_out_community_fold_meets_min_auc(spark, sample_snapshot):
    predictions_df = detection.classifier_community_transfer(spark, sample_snapshot)
    folds = groupby(
        to_sorted_tuples(predictions_df, "fold", "label", "probability"),
        lambda row: row[0],
    )
    auc_scores = [roc_auc([row[1:] for row in rows]) for _, rows in folds]
    assert len(auc_scores) > 1 and min(auc_scores) >= 0.8


def test_markup_and_test_labels_do_not_leak_into_detector(spark):
    rows = [
        make_comment(
            n, "the hero dies" if n % 2 else "the weather", contains_spoiler=n % 2 == 1
        )
        | {"split": "train"}
        for n in range(100)
    ]
    held_out = [
        (">!hero dies!<", True),
        ("Hero dies", False),
        (">!weather!<", True),
        ("", False),
    ]
    rows += [
        make_comment(n, text, contains_spoiler=label, split="test")
        for n, (text, label) in enumerate([*held_out, ("unlabelled", None)])
    ]
    predictions_df = evaluation.predict_test_split(
        _create_comments_with_split(spark, rows)
    )
    p_marked, p_unmarked, p_non_spoiler, p_empty = (
        p for _, p in to_sorted_tuples(predictions_df, "id", "probability")
    )
    assert p_marked == p_unmarked > 0.9 and p_non_spoiler < 0.1 and p_empty == 0.5
    assert to_sorted_tuples(evaluation.quality(predictions_df)) == [
        (4, 1 / 4, 1 / 3, 1 / 2)
    ]


def test_communities_are_scored_out_of_fold(spark):
    rows = [
        make_comment(n, f"{name}{n % 2}", subreddit=name, contains_spoiler=n % 2 == 1)
        for name, size in {"d": 40, "b": 20, "C": 20, "a": 10}.items()
        for n in range(size)
    ]
    predictions_df = evaluation.predict_unseen_communities(
        _create_comments_with_split(spark, rows)
    )
    assert to_sorted_tuples(
        predictions_df.select("subreddit", "fold", "probability").distinct()
    ) == [
        ("C", 1, 0.5),
        ("a", 0, 0.5),
        ("b", 2, 0.5),
        ("d", 0, 0.5),
    ]


def test_spoiler_word_increases_probability_of_neighbouring_tokens(spark):
    rng = random.Random(0)

    def generate_phrase(*words):
        return " ".join(rng.choices([*words, "the"], k=8))

    train_rows = [
        make_comment(
            n, f"{generate_phrase('nice', 'day')} >!{generate_phrase('dies')}!<"
        )
        for n in range(100)
    ]
    model = tagger.train(_create_comments_with_split(spark, train_rows))
    test_rows = [
        make_comment(1, "nice the day dies the dies"),
        make_comment(2, ""),
        make_comment(3, "dies " * 20_000),
    ]
    tagged = to_sorted_tuples(
        tagger.tag_tokens(_create_comments_with_split(spark, test_rows), model),
        "id",
        "pos",
        "probability",
    )
    probabilities = {
        (comment_id, pos): probability for comment_id, pos, probability in tagged
    }
    assert len(probabilities) == 20_006
    assert (
        probabilities[1, 1] < 0.2
        and probabilities[1, 4] > 0.8
        and 0.9 < probabilities[3, 10_000] <= 1
    )
