"""Tests for parsing and validating dump lines. The malformed lines are synthetic."""

from plotveil.sources.records import (
    BAD_RECORD,
    COMMENTS,
    INVALID_JSON,
    POSTS,
    select_valid_records,
    parse_lines,
)
from tests.support.forum import (
    MISSING,
    make_comment_line,
    parse_utc_timestamp,
    make_post_line,
    table,
)


def _parse_and_collect(spark, kind, lines):
    parsed_df = parse_lines(
        table(spark, enumerate(lines), "number int, line string"), kind
    )
    assert (
        select_valid_records(parsed_df, kind).dtypes
        == table(spark, [], kind.schema).dtypes
    )
    return sorted(parsed_df.toArrow().to_pylist(), key=lambda row: row["number"])


def _assert_converted(spark, kind, expected):
    for row, (line, fields) in zip(
        _parse_and_collect(spark, kind, expected), expected.items(), strict=True
    ):
        assert (row["reason"], row["line"]) == (None, None), line
        assert {name: row[name] for name in fields} == fields, line


def _assert_rejected(spark, kind, lines, reason):
    actual = [
        (row["line"], row["reason"]) for row in _parse_and_collect(spark, kind, lines)
    ]
    assert actual == [(line, reason) for line in lines]


def test_valid_edge_case_comments_are_normalized(spark):
    expected = {
        make_comment_line(id="666"): {
            "id": 7998,
            "parent_comment_id": None,
            "permalink": None,
        },
        make_comment_line(id=666): {"id": 7998, "contains_spoiler": False},
        make_comment_line(id="t1_A", link_id="t3_98a"): {"id": 10, "post_id": 11962},
        make_comment_line(parent_id="t1_1"): {"parent_comment_id": 1},
        make_comment_line(gilded=True, score="-7"): {"gilded": 1, "score": -7},
        make_comment_line(body='>\0!"x"!<'): {
            "text": '>!"x"!<',
            "contains_spoiler": True,
        },
        make_comment_line(body=r'" \" \\" '): {"text": r'" \" \\" '},
        make_comment_line(author="5", distinguished=""): {
            "author": "5",
            "distinguished": "",
        },
        make_comment_line(created_utc="0"): {
            "created": parse_utc_timestamp("1970-01-01")
        },
        make_comment_line(created_utc=1119552233.9): {
            "created": parse_utc_timestamp("2005-06-23T18:43:53")
        },
        make_comment_line(media={"id": "b", "score": []}): {"id": 1, "score": 5},
        f" {make_comment_line()}\r": {"id": 1},
        **{
            make_comment_line(score=blank): {"score": 0}
            for blank in (MISSING, None, False, "")
        },
    }
    _assert_converted(spark, COMMENTS, expected)


def test_comments_with_invalid_values_are_rejected(spark):
    invalid_values = {
        "id": [MISSING, None, True, 1.5, -1, "", "ab!c", "z" * 13],
        "author": [None, 5, ["reader"]],
        "body": [MISSING, {}],
        "gilded": [MISSING, None, "1", 1.0, 2**31],
        "created_utc": [MISSING, -1, 253402300800, "1.5", "-1", True, 1e300],
        "score": [True, 1.5, "many", 2**31, 2**70, []],
        "parent_id": [MISSING, "t1_", 7],
        "subreddit_id": [MISSING, 7],
        "permalink": [False, 0],
    }
    lines = [
        make_comment_line(**{key: value})
        for key, values in invalid_values.items()
        for value in values
    ]
    _assert_rejected(
        spark, COMMENTS, [*lines, "null", "5", f"[{make_comment_line()}]"], BAD_RECORD
    )


def test_lines_that_are_not_strict_json_are_rejected(spark):
    valid = make_comment_line()
    lines = [
        "",
        " ",
        valid[:-1],
        valid.replace('"', "'"),
        "\0" + valid,
        valid + "x",
        valid + valid,
    ]
    lines += [
        make_comment_line(extra=float("nan")),
        valid.replace("reader", "raw\ttab"),
    ]
    _assert_rejected(spark, COMMENTS, lines, INVALID_JSON)


def test_posts_use_defaults_for_missing_fields(spark):
    expected = {
        make_post_line(title=MISSING): {
            "title": "",
            "selftext": "",
            "gilded": 0,
            "spoiler": False,
        },
        make_post_line(title="a\0", selftext="b\0"): {"title": "a\0", "selftext": "b"},
        make_post_line(id="t3_a", score=2**40): {"id": 10, "score": 2**40},
        make_post_line(subreddit_id="", over_18=None): {
            "subreddit_id": None,
            "over_18": False,
        },
        make_post_line(subreddit_id="t5_a", spoiler=True): {
            "subreddit_id": 10,
            "spoiler": True,
        },
        make_post_line(link_flair_text="News", media={"selftext": None}): {
            "flair_text": "News"
        },
    }
    _assert_converted(spark, POSTS, expected)


def test_posts_with_invalid_values_are_rejected(spark):
    invalid_values = {
        "title": None,
        "selftext": None,
        "url": MISSING,
        "score": "5",
        "over_18": 1,
    }
    lines = [make_post_line(**{key: value}) for key, value in invalid_values.items()]
    _assert_rejected(
        spark, POSTS, [*lines, make_post_line(subreddit_id="t5_!")], BAD_RECORD
    )
