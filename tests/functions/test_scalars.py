"""Tests for ID decoding, timestamp parsing, tokenization and hashing."""

import pytest
from pyspark.sql import functions as F

from plotveil.functions import text, times
from plotveil.functions.ids import content_hash, decode_id, deterministic_uniform
from tests.support import brute_force
from tests.support.forum import evaluate_expression, parse_utc_timestamp


def test_decode_id_parses_base36_after_last_underscore(spark):
    expected = {
        "666": 7998,
        "t3_98a": 11962,
        "a_b_ZZ": 1295,
        "z" * 12: 36**12 - 1,
        "z" * 13: None,
        "ab!c": None,
        "-1": None,
        "t1_": None,
        "1\n": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(spark, decode_id("text"), list(expected)) == expected


def test_samples_are_uniform_and_uncorrelated_across_seeds(spark):
    samples_df = (
        spark.range(20_000)
        .select(deterministic_uniform(1, "id"), deterministic_uniform(2, "id"))
        .toDF("a", "b")
    )
    low, high, mean, correlation = samples_df.selectExpr(
        "min(a)", "max(a)", "avg(a)", "corr(a, b)"
    ).first()
    assert 0 <= low < 0.001 and 0.999 < high < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert correlation == pytest.approx(0, abs=0.03)


def test_parses_only_valid_iso_timestamps(spark):
    expected = {
        "2018-03-04T01:16:03Z": parse_utc_timestamp("2018-03-04T01:16:03"),
        "2018-03-04T01:16:03.123456+05:30": parse_utc_timestamp(
            "2018-03-03T19:46:03.123456"
        ),
        "2018-03-04T01:16:03.5-00:45": parse_utc_timestamp("2018-03-04T02:01:03.5"),
        "2016-02-29T00:00:00+23:59": parse_utc_timestamp("2016-02-28T00:01:00"),
        "2018-02-29T00:00:00Z": None,
        "2018-03-04T24:00:00Z": None,
        "2018-03-04T01:16:60Z": None,
        "2018-03-04T01:16:03": None,
        "2018-03-04 01:16:03Z": None,
        "2018-03-04T01:16:03.1234567Z": None,
        "2018-03-04T01:16:03+0530": None,
        "2018-03-04T01:16:03Z\n": None,
        "0000-01-01T00:00:00Z": None,
        "": None,
    }
    assert (
        evaluate_expression(spark, times.from_iso_timestamp("text"), list(expected))
        == expected
    )


def test_month_boundaries_are_at_utc_midnight(spark):
    timestamp = times.from_iso_timestamp("text")
    month = F.struct(
        times.utc_month(timestamp).alias("name"),
        times.in_month(timestamp, "2018-12").alias("chosen"),
    )
    expected = {
        "2018-11-30T23:59:59.999999Z": {"name": "2018-11", "chosen": False},
        "2018-12-01T00:00:00Z": {"name": "2018-12", "chosen": True},
        "2019-01-01T00:59:59+01:00": {"name": "2018-12", "chosen": True},
        "2019-01-01T00:00:00Z": {"name": "2019-01", "chosen": False},
    }
    assert evaluate_expression(spark, month, list(expected)) == expected


@pytest.mark.parametrize(
    "month", ["2018-13", "2018-6", "2018-06-01", "0000-01", "2018-06\n", ""]
)
def test_month_start_rejects_malformed_month(month):
    with pytest.raises(ValueError, match="YYYY-MM"):
        times.month_start(month)


def test_tokenize_splits_on_ascii_whitespace_only(spark):
    fragments = [
        "a",
        "B,",
        "É",
        "ΟΔΟΣ",
        "İ",
        "😀",
        *" \t\n\v\f\r",
        "\u00a0",
        "\u2028",
        "\x1f",
        "\x85",
    ]
    texts = brute_force.generate_fuzz_strings(fragments, 2000, max_pieces=8)
    expression = F.struct(
        text.tokenize_text("text").alias("tokens"), text.has_tokens("text").alias("any")
    )
    for input_text, result in evaluate_expression(spark, expression, texts).items():
        tokens = brute_force.tokenize(input_text)
        assert result == {"tokens": tokens, "any": bool(tokens)}, input_text


def test_term_frequencies_counts_tokens_per_document(spark):
    assert evaluate_expression(
        spark, text.term_frequencies("text"), ["b A a c a", " ", None]
    ) == {
        "b A a c a": [
            {"term": "a", "n": 3},
            {"term": "b", "n": 1},
            {"term": "c", "n": 1},
        ],
        " ": [],
        None: None,
    }


def test_content_hash_distinguishes_visually_similar_strings(spark):
    texts = ["é", "e\u0301", "É", "é ", ""]
    digests = evaluate_expression(spark, content_hash("text"), texts).values()
    assert all(len(digest) == 16 for digest in digests)
    assert len(
        {half for digest in digests for half in (digest[:8], digest[8:])}
    ) == 2 * len(texts)
