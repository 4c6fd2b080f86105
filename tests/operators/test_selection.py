"""Tests for comment eligibility rules and negative sampling."""

from collections import Counter

import pytest

from plotveil import schemas
from plotveil.operators import sampling, selection
from tests.support.forum import (
    make_comment,
    comments,
    ids,
    make_post,
    table,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def allowlist(spark):
    return table(spark, [("books",), ("books",)], "subreddit string")


def test_post_is_selected_if_any_row_passes_filters(spark, allowlist):
    rows = [
        make_post(1),
        make_post(1),
        make_post(1, spoiler=True),
        make_post(2, title="SPOILER"),
        make_post(3, title="Spoiler"),
        make_post(4, title="no spoilers"),
        make_post(5, over_18=True),
        make_post(6, subreddit="Books"),
        make_post(7, subreddit=None),
    ]
    posts_df = table(spark, rows, schemas.POST)
    assert ids(selection.select_clean_post_ids(posts_df, allowlist)) == [1, 2]
    case_insensitive_rules = selection.SelectionRules(title_warning="(?i)spoiler")
    assert ids(
        selection.select_clean_post_ids(posts_df, allowlist, case_insensitive_rules)
    ) == [1]


def test_quality_rules_apply_to_negatives_only(spark, allowlist):
    valid = [
        {},
        {"score": 3},
        {"text": "[deleted]"},
        {"text": "[](/emote)"},
        {"text": "a ()[x]"},
    ]
    low_quality = [{"score": 2}, {"distinguished": ""}, {"text": "()[x\n]"}]
    low_quality += [
        {"text": text, "author": "[deleted]"} for text in ("[deleted]", "[removed]")
    ]
    ineligible = [{"author": "AutoModerator"}, {"subreddit": "films"}, {"post_id": 2}]
    rows = [
        make_comment(comment_id, contains_spoiler=label, **overrides)
        for comment_id, overrides in enumerate(valid + low_quality + ineligible)
        for label in (True, False)
    ]
    post_ids_df = table(spark, [(1,), (1,)], "id long")
    rows = [*rows, make_comment(99)]
    duplicate_ids_df = table(spark, [(99,)], "id long")
    eligible_df = selection.select_eligible_comments(
        comments(spark, rows), duplicate_ids_df, post_ids_df, allowlist
    )
    assert ids(selection.select_negatives(eligible_df)) == list(range(len(valid)))
    assert ids(selection.positives(eligible_df)) == list(
        range(len(valid + low_quality))
    )


_CLASS_SIZES = {"large": (400, 1600), "short": (3, 1), "bare": (3, 0), "quiet": (0, 5)}


@pytest.fixture(scope="module")
def eligible(spark):
    rows = (
        make_comment(comment_id, subreddit=name, contains_spoiler=comment_id >= n_neg)
        for name, (n_pos, n_neg) in _CLASS_SIZES.items()
        for comment_id in range(n_pos + n_neg)
    )
    return comments(spark, rows)


def test_sampling_plan_flags_insufficient_negatives(eligible):
    assert to_sorted_tuples(sampling.build_sampling_plan(eligible)) == [
        ("bare", 3, 0, 1.0, True),
        ("large", 400, 1600, 0.25, False),
        ("short", 3, 1, 1.0, True),
    ]


def test_sampling_is_approximately_balanced_and_deterministic_per_seed(eligible):
    plan_df = sampling.build_sampling_plan(eligible)
    sampled = to_sorted_tuples(
        sampling.sample_negatives(eligible, plan_df), "subreddit", "id"
    )
    assert Counter(name for name, _ in sampled) == {
        "large": pytest.approx(400, abs=60),
        "short": 1,
    }
    repartitioned_sample_df = sampling.sample_negatives(
        eligible.repartition(5), plan_df
    )
    assert to_sorted_tuples(repartitioned_sample_df, "subreddit", "id") == sampled
    assert (
        to_sorted_tuples(
            sampling.sample_negatives(eligible, plan_df, seed=7), "subreddit", "id"
        )
        != sampled
    )


def test_exact_sampling_is_balanced_regardless_of_slice_count(eligible):
    plan_df = sampling.build_sampling_plan(eligible)
    single_slice_sample, multi_slice_sample = (
        to_sorted_tuples(
            sampling.sample_negatives_exactly(eligible, plan_df, slices=n),
            "subreddit",
            "id",
        )
        for n in (1, 50)
    )
    assert multi_slice_sample == single_slice_sample
    assert Counter(name for name, _ in set(multi_slice_sample)) == {
        "large": 400,
        "short": 1,
    }
    assert sum(
        comment_id < 800 for _, comment_id in multi_slice_sample
    ) == pytest.approx(200, abs=35)
