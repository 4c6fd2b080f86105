"""Tests for exact text deduplication and upserting refetched comments."""

import pytest

from plotveil import schemas
from plotveil.operators import exact_duplicates
from plotveil.operators.upsert import upsert_comments
from tests.support.forum import make_comment, comments, ids, table, to_sorted_tuples


@pytest.fixture(scope="module")
def rows(spark):
    texts = [
        (1, "a"),
        (2, "a"),
        (2, "own"),
        (3, "A"),
        (3, "a "),
        (4, ""),
        (4, ""),
        (5, "b"),
    ]
    return comments(
        spark, (make_comment(comment_id, text) for comment_id, text in texts)
    )


def test_duplicate_ids_include_every_occurrence(rows):
    assert ids(exact_duplicates.duplicate_ids(rows)) == [1, 2, 4, 4]


def test_drops_all_rows_for_ids_with_duplicate_text(rows):
    deduplicated_df = exact_duplicates.drop_all_duplicate_texts(rows)
    assert deduplicated_df.columns == rows.columns
    assert to_sorted_tuples(deduplicated_df, "id", "text") == [
        (3, "A"),
        (3, "a "),
        (5, "b"),
    ]


def test_supports_custom_column_names(rows):
    renamed_df = rows.selectExpr("id AS key", "text AS body")
    assert to_sorted_tuples(
        exact_duplicates.find_duplicate_ids(renamed_df, "key", "body")
    ) == [(1, 1), (2, 1), (4, 2)]


def test_deduplicate_keep_first_counts_occurrences(rows):
    first_occurrences_df = exact_duplicates.deduplicate_keep_first(rows).filter(
        "n_copies > 1"
    )
    assert to_sorted_tuples(first_occurrences_df, "text", "id", "n_copies") == [
        ("", 4, 2),
        ("a", 1, 2),
    ]


def test_upsert_keeps_latest_record_and_recomputes_label(spark):
    existing_rows = [
        make_comment(1, score=99),
        make_comment(2, "z", score=1),
        make_comment(2, "a"),
        make_comment(2, "b"),
    ]
    incoming_rows = [
        make_comment(1, "z", line_id=1),
        make_comment(1, ">!a!<", line_id=2),
        make_comment(3, line_id=3),
    ]
    merged_df = upsert_comments(
        comments(spark, existing_rows),
        table(spark, incoming_rows, f"{schemas.COMMENT.toDDL()}, line_id long"),
    )
    assert to_sorted_tuples(merged_df, "id", "text", "contains_spoiler", "action") == [
        (1, ">!a!<", True, "updated"),
        (2, "b", False, "kept"),
        (3, "remark3", False, "inserted"),
    ]
