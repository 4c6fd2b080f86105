"""Check the error bounds and invariants of queries that have no SQL equivalent."""

from collections import Counter, defaultdict

import pytest

from plotveil.queries import (
    activity,
    catalogue,
    datasets,
    detection,
    jobs,
    markup,
    similarity,
    steps,
)
from plotveil.queries.shared_sql import EXPORTS, LABELLED_COMMENTS, month
from plotveil.queries.similarity_sql import neighbours
from tests.queries.test_against_sql import SQL_BY_QUERY
from tests.support import brute_force
from tests.support.duck import run_sql
from tests.support.forum import to_sorted_tuples


@pytest.fixture(params=["sample_snapshot", "odd_snapshot", "empty_snapshot"])
def snapshot(request):
    return request.getfixturevalue(request.param)


def _run_reference_sql(sql, snapshot):
    return [tuple(row.values()) for row in run_sql(sql, snapshot).to_pylist()]


def test_every_query_without_reference_sql_is_covered(request):
    source = request.path.read_text()
    queries_without_sql = [
        name for name, query in catalogue().items() if query not in SQL_BY_QUERY
    ]
    assert [name for name in queries_without_sql if f".{name}(" not in source] == []


def test_html_has_one_spoiler_element_per_span(spark, snapshot):
    input_rows = _run_reference_sql("SELECT id, text FROM exported_comments", snapshot)
    expected = sorted(
        (comment_id, len(brute_force.spans(text))) for comment_id, text in input_rows
    )
    renderings = [
        (markup.render_html(spark, snapshot), "html", '<span class="spoiler"'),
        (steps.render_examples(spark, snapshot), "html_token", "<spoiler"),
        (jobs.job_dataset_html(spark, snapshot), "text", "</spoiler>"),
    ]
    for df, column, tag in renderings:
        actual = [
            (comment_id, html.count(tag))
            for comment_id, html in to_sorted_tuples(df, "id", column)
        ]
        assert sorted(actual) == expected


def test_document_level_html_does_not_leak_label(spark, snapshot):
    examples_df = jobs.job_dataset_html(spark, snapshot, label_level="document")
    assert examples_df.filter("text RLIKE '</?(spoiler|span)'").isEmpty()


def test_approx_distinct_counts_are_within_five_percent(spark, snapshot):
    sql = f"""
        SELECT coalesce(month, 'all'), count(*),
            count(DISTINCT author), count(DISTINCT post_id), count(DISTINCT text)
        FROM (SELECT *, {month("created")} AS month FROM forum_comments) GROUP BY ROLLUP (month)
    """
    assert to_sorted_tuples(activity.approx_monthly_distincts(spark, snapshot)) == [
        (period, n_rows, *(pytest.approx(n, rel=0.05) for n in distinct_counts))
        for period, n_rows, *distinct_counts in sorted(
            _run_reference_sql(sql, snapshot)
        )
    ]


def test_approx_score_quantile_rank_error_is_within_one_percent(spark, snapshot):
    scores = defaultdict(list)
    sql = f"SELECT subreddit, contains_spoiler, score FROM {LABELLED_COMMENTS} ORDER BY score"
    for subreddit, label, score in _run_reference_sql(sql, snapshot):
        scores[subreddit, label].append(score)
    actual = to_sorted_tuples(activity.approx_score_quantiles(spark, snapshot))
    assert {(subreddit, label): n for subreddit, label, n, *_ in actual} == {
        group: len(values) for group, values in scores.items()
    }
    for subreddit, label, n, *estimates in actual:
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            ranks = [
                rank
                for rank, score in enumerate(scores[subreddit, label], 1)
                if score == estimate
            ]
            assert any(abs(rank - quantile * n) <= 0.01 * n + 1 for rank in ranks)


def test_approx_frequent_terms_are_complete_with_bounded_count_error(spark, snapshot):
    texts = _run_reference_sql("SELECT text FROM forum_comments", snapshot)
    exact_counts = Counter(
        token for (text,) in texts for token in brute_force.tokenize(text)
    )
    approx_counts = dict(
        to_sorted_tuples(activity.approx_frequent_terms(spark, snapshot))
    )
    tolerance = exact_counts.total() / 2000
    assert {term for term, n in exact_counts.items() if n >= 2 * tolerance} <= set(
        approx_counts
    )
    assert all(
        abs(n - exact_counts[term]) <= tolerance <= exact_counts[term]
        for term, n in approx_counts.items()
    )


def test_approx_split_boundaries_are_within_rank_tolerance(spark, snapshot):
    actual = to_sorted_tuples(
        datasets.approx_temporal_split(spark, snapshot), "created", "split"
    )
    input_rows = _run_reference_sql(
        f"SELECT created FROM {EXPORTS} ORDER BY created NULLS FIRST", snapshot
    )
    assert [(created,) for created, _ in actual] == input_rows
    split_names = [split for _, split in actual]
    assert split_names == sorted(split_names, key=["train", "dev", "test"].index)
    timestamped = [row for row in actual if row[0] is not None]
    for quantile, earlier_splits in (
        [(0.7, ["train"]), (0.8, ["train", "dev"])] if timestamped else []
    ):
        boundary = max(
            created for created, split in timestamped if split in earlier_splits
        )
        ranks = [
            rank
            for rank, (created, _) in enumerate(timestamped, 1)
            if created == boundary
        ]
        assert any(
            abs(rank - quantile * len(timestamped)) <= len(timestamped) / 1000 + 1
            for rank in ranks
        )


def test_shuffled_order_numbers_each_row_exactly_once(spark, snapshot):
    actual = to_sorted_tuples(datasets.order_shuffled(spark, snapshot))
    input_rows = _run_reference_sql(
        "SELECT id, export_name FROM exported_comments", snapshot
    )
    assert [seq for seq, *_ in actual] == list(range(1, len(input_rows) + 1))
    assert sorted(row[1:] for row in actual) == sorted(input_rows)


def test_minhash_signatures_cover_texts_with_tokens_and_depend_only_on_token_set(
    spark, snapshot
):
    actual = to_sorted_tuples(similarity.minhash_signatures(spark, snapshot))
    input_rows = _run_reference_sql(
        "SELECT DISTINCT id, text FROM exported_comments", snapshot
    )
    assert [row[:2] for row in actual] == sorted(
        row for row in input_rows if brute_force.tokenize(row[1])
    )
    signatures = {}
    for _, text, signature in actual:
        assert len(signature) == 10 and None not in signature
        assert (
            signatures.setdefault(frozenset(brute_force.tokenize(text)), signature)
            == signature
        )


def test_approx_similar_pairs_have_high_recall_and_exact_distances(spark, snapshot):
    sql = f"""
        SELECT id, other, min(1 - shared / total)
        FROM {neighbours(30)} WHERE id < other GROUP BY ALL
    """
    exact_pairs = set(_run_reference_sql(sql, snapshot))
    approx_pairs = to_sorted_tuples(similarity.similar_pairs_approx(spark, snapshot))
    missed_pairs = exact_pairs - set(approx_pairs)
    assert len(approx_pairs) + len(missed_pairs) == len(exact_pairs)
    assert len(missed_pairs) <= 0.02 * len(exact_pairs) and all(
        distance > 0 for *_, distance in missed_pairs
    )


@pytest.mark.parametrize("snapshot", ["odd_snapshot", "empty_snapshot"], indirect=True)
def test_detectors_return_valid_probabilities_with_minimal_training_data(
    spark, snapshot
):
    for scored_df in (
        detection.spoiler_classifier(spark, snapshot),
        detection.classifier_community_transfer(spark, snapshot),
        detection.spoiler_token_tagger(spark, snapshot),
        detection.unmarked_spoiler_candidates(spark, snapshot),
    ):
        assert all(
            0 <= probability <= 1
            for (probability,) in to_sorted_tuples(scored_df, "probability")
        )
