"""Renders Markdown as plain text, with or without tags around spoilers."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from plotveil.functions.html import SPOILER_TAG, escape_text, format_topic_attribute
from plotveil.functions.rewriting import Rewrite, apply_rewrites
from plotveil.functions.spoilers import build_reveal_rewrites, extract_spans, span_topic
from plotveil.functions.text import replace, trim_white_space, words

# During rewriting, spoiler tags are represented by markers made of Unicode noncharacters.
# Every marker starts with _SENTINEL, and any _SENTINEL in the input becomes _ESCAPED_SENTINEL.
_SENTINEL = "\ufdd0"
_ESCAPED_SENTINEL = _SENTINEL + "\ufdd1"
_SPAN_START = _SENTINEL + "\ufdd2"
_SPAN_END = _SENTINEL + "\ufdd3"
_SPOILER_WORD_MARKER = _SENTINEL + "\ufdd4"


def _build_unwrap_rewrite(opening: str, closing: str) -> Rewrite:
    """Build a rewrite that unwraps single-line markup like `**X**`, where X has no space at either end."""
    start = re.escape(opening)
    end = re.escape(closing)
    content = rf"(?! )[^{end}\n]++"
    # The second alternative skips unclosed markup, since no opener inside it can be closed either.
    return Rewrite(
        [opening], rf"{start}({content})(?<! ){end}|({start}{content})", "$1$2"
    )


def _build_formatting_rewrites(link_target: str) -> list[Rewrite]:
    return [
        Rewrite(["> ", "* ", "- ", "# "], r"(?md)^(?:[>*-]|#{1,6}) ", ""),
        # The second alternative skips the rest of the text once no closing parenthesis remains.
        Rewrite(["]("], rf"\[([^\[\]]*+)\]\({link_target}\)|(\]\([^)]*+\z)", "$1$2"),
        _build_unwrap_rewrite("**", "**"),
        _build_unwrap_rewrite("*", "*"),
        _build_unwrap_rewrite("`", "`"),
        _build_unwrap_rewrite("^(", ")"),
        Rewrite(["^"], r"\^(?=[A-Za-z0-9])", ""),
        Rewrite(["\n"], r"(?<!\s)[^\S\n]*+\n\s*+", "\n"),
    ]


def _render_plain_text(
    markdown: Column | str, span_rewrites: list[Rewrite], link_target: str
) -> Column:
    stripped = apply_rewrites(
        markdown, [*span_rewrites, *_build_formatting_rewrites(link_target)]
    )
    return escape_text(trim_white_space(stripped))


def _render_with_span_markers(markdown: Column | str) -> Column:
    target_without_markers = rf"(?:[^){_SENTINEL}]++|{_ESCAPED_SENTINEL})*+"
    escaped = replace(markdown, _SENTINEL, _ESCAPED_SENTINEL)
    return _render_plain_text(
        escaped,
        build_reveal_rewrites(_SPAN_START, _SPAN_END),
        link_target=target_without_markers,
    )


def plain_text(markdown: Column | str) -> Column:
    """Return a comment's text, including spoiler text, without markup that would leak the label.

    Strips quote, list, heading, link, emphasis, code and superscript syntax, removes blank
    lines, and HTML-escapes `&`, `<` and `>`.
    """
    return _render_plain_text(markdown, build_reveal_rewrites(), link_target=r"[^)]*+")


def tagged_text(markdown: Column | str) -> Column:
    """Return `plain_text` with each span wrapped in `<spoiler>` tags and its topic as an attribute."""
    start_tags = F.transform(
        extract_spans(markdown),
        lambda markup: F.concat(
            F.lit(f"<{SPOILER_TAG}"),
            format_topic_attribute(span_topic(markup)),
            F.lit(">"),
        ),
    )
    pieces = F.split(_render_with_span_markers(markdown), _SPAN_START)
    with_start_tags = F.zip_with(
        pieces, start_tags, lambda piece, tag: F.concat_ws("", piece, tag)
    )
    tagged = replace(F.array_join(with_start_tags, ""), _SPAN_END, f"</{SPOILER_TAG}>")
    return replace(tagged, _ESCAPED_SENTINEL, _SENTINEL)


def labelled_tokens(markdown: Column | str) -> Column:
    """Return the tokens of `tagged_text`, without the tags, as structs of `token` and `hidden`.

    A token is hidden if any of its characters is inside a spoiler span.
    """
    # Spans never nest, so the odd-indexed pieces are the spoiler text.
    pieces = F.split(
        replace(_render_with_span_markers(markdown), _SPAN_END, _SPAN_START),
        _SPAN_START,
    )
    flagged = F.transform(
        pieces,
        lambda piece, idx: F.when(idx % 2 == 0, piece).otherwise(
            F.regexp_replace(piece, r"\S+", f"{_SPOILER_WORD_MARKER}$0")
        ),
    )
    return F.transform(
        words(F.array_join(flagged, "")),
        lambda word: F.struct(
            F.lower(
                replace(
                    replace(word, _SPOILER_WORD_MARKER, ""),
                    _ESCAPED_SENTINEL,
                    _SENTINEL,
                )
            ).alias("token"),
            word.contains(_SPOILER_WORD_MARKER).alias("hidden"),
        ),
    )
