"""Tests for spoiler spans and plain-text rendering.

Covers explicit cases and compares fuzzed markup against brute-force reference implementations.
"""

import time

import pytest

from plotveil.functions import plain_text, spoilers
from plotveil.functions.example_text import from_markdown
from tests.support import brute_force
from tests.support.forum import evaluate_expression

MARKUP_FRAGMENTS = [
    *[
        ">!",
        "!<",
        ">!hid den!<",
        "[",
        "]",
        "(",
        ")",
        "](/spoiler)",
        "](#s ",
        '](/s "',
        '")',
    ],
    *[
        "[t](#spoiler",
        "[a](b)",
        "`",
        "*",
        "**",
        "^",
        "^(",
        "> ",
        "- ",
        "## ",
        "&",
        "&gt;",
        "<",
    ],
    *[
        "a",
        "Word",
        "é",
        '"',
        " ",
        " ",
        "\t",
        "\r\n",
        "\n",
        "\n\n",
        "\n \r\n",
        "\v",
        "$1",
        "\\",
    ],
    *["\ufdd0\ufdd2", "\ufffe0", "\ufffe1"],
]


@pytest.fixture(scope="module")
def texts():
    return brute_force.generate_fuzz_strings(MARKUP_FRAGMENTS, 6000)


def test_extracts_spans_for_all_spoiler_syntaxes_and_markers(spark):
    expected = {
        "Odd (br)ackets (like)[this] then>!the ship sinks!<": [
            ("the ship sinks", None)
        ],
        "If a<b then >!one!< and later >!two more!<": [
            ("one", None),
            ("two more", None),
        ],
        'Well, it [Sea Story](/s "sinks (slowly)")': [("sinks (slowly)", "Sea Story")],
        ">!!<!< [](/spoiler) [](/s )": [("!<", None), ("", None), ("", "")],
    }
    for marker in ("/spoiler", "#spoiler"):
        text = f"First [one]({marker})an(d)# so\n    then [two more]({marker}) ['site'](page)"
        expected[text] = [("one", None), ("two more", None)]
    for marker in ("/s", "#s", "/spoiler", "#spoiler"):
        expected[f"About [Film]({marker} sinks) as if /s."] = [("sinks", "Film")]
        text = f'About [Film]({marker} "sinks") and [Book2](/s it floats) /s.'
        expected[text] = [("sinks", "Film"), ("it floats", "Book2")]
    for text, spans in evaluate_expression(
        spark, spoilers.spans("text"), list(expected)
    ).items():
        assert [(span["hidden"], span["topic"]) for span in spans] == expected[text]


def test_has_span_ignores_non_spoiler_markup(spark):
    texts = [
        "&gt;!a!&lt;",
        "[a](/s)",
        "/s",
        ">!a",
        ">!a\n\nb!<",
        "`>!a!<`",
        "[a](/Spoiler)",
        "",
    ]
    assert evaluate_expression(
        spark, spoilers.has_span("text"), texts
    ) == dict.fromkeys(texts, False)


@pytest.mark.parametrize(
    ("function", "rule"),
    [
        (spoilers.spans, brute_force.spans),
        (spoilers.has_span, lambda text: bool(brute_force.spans(text))),
        (plain_text.plain_text, brute_force.plain_text),
        (plain_text.tagged_text, brute_force.tagged_text),
        (plain_text.labelled_tokens, brute_force.labelled_tokens),
    ],
    ids=lambda function: function.__name__,
)
def test_fuzzed_and_long_markup_matches_reference(spark, texts, function, rule):
    long_texts = [
        "a! b\n" * 40_000 + ">!last!<",
        ">!" + "a! b\n" * 40_000 + "!<",
        ">!a!< " * 9000,
    ]
    long_texts.append(">!" * 3000 + "[a](/spoiler)")
    for text, result in evaluate_expression(
        spark, function("text"), texts + long_texts
    ).items():
        assert result == rule(text), text[:200]


@pytest.mark.parametrize(
    ("piece", "n_spans"),
    [
        *((piece, 0) for piece in (">!a\n", "[a](/s ", '[a](/s "', "\n" * 8)),
        *((piece, 1) for piece in (">![a](/spoiler)", "[a](/s >!b!<")),
    ],
)
def test_unclosed_markup_parses_in_linear_time(spark, piece, n_spans):
    text = ">!\n\n" + piece * 50_000
    start = time.monotonic()
    assert evaluate_expression(spark, spoilers.has_span("text"), [text])[text] == bool(
        n_spans
    )
    assert (
        len(evaluate_expression(spark, spoilers.extract_spans("text"), [text])[text])
        == 50_000 * n_spans
    )
    assert evaluate_expression(spark, plain_text.plain_text("text"), [text])[text]
    assert time.monotonic() - start < 10


@pytest.mark.parametrize(
    ("text_mode", "label_level", "expected"),
    [
        ("plain", "document", "So it ends"),
        ("plain", "token", "So <spoiler>it ends</spoiler>"),
        ("html", "document", "<p><strong>So</strong> it ends</p>"),
        ("html", "token", "<p><strong>So</strong> <spoiler>it ends</spoiler></p>"),
    ],
)
def test_from_markdown_supports_each_text_mode_and_label_level(
    spark, text_mode, label_level, expected
):
    text = "**So** >!it ends!<"
    assert (
        evaluate_expression(
            spark, from_markdown("text", text_mode, label_level), [text]
        )[text]
        == expected
    )
