"""Parses the forum's spoiler markup.

Three notations mark a hidden text H, optionally with a topic T. Each occurrence is a *span*.

    inline   >!H!<
    link     [H](/spoiler)  or  [H](#spoiler)
    topic    [T](M "H")  or  [T](M H),  where M is /s, #s, /spoiler or #spoiler

Spans are matched from left to right without overlap. They never cross a blank line, and markup
between backticks is code, not a span. All quantifiers in the patterns are possessive, so a long
text can't overflow the regex engine's stack, and matching takes linear time.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from plotveil.functions.rewriting import Rewrite, contains_any, apply_rewrites
from plotveil.functions.text import replace

_SOFT_BREAK = r"\n(?![ \t\r]*+\n)"


def _until_chars_pattern(characters: str) -> str:
    """Build a pattern that matches up to the first of `characters` or the end of the paragraph."""
    return rf"(?:[^{characters}\n]++|{_SOFT_BREAK})*+"


_CODE_SPAN = "`" + _until_chars_pattern("`") + "`"
_BRACKETED_TEXT = _until_chars_pattern(r"\[\]")
_QUOTED_TEXT = _until_chars_pattern('"')
_UNQUOTED_TEXT = _until_chars_pattern(")")
_WHITESPACE = rf"(?:[^\S\n]|{_SOFT_BREAK})++"

_INLINE_SPOILER = rf">!((?:[^\n]|{_SOFT_BREAK})(?:[^!\n]++|!(?!<)|{_SOFT_BREAK})*+)!<"
_LINK_SPOILER = rf"\[({_BRACKETED_TEXT})\]\([/#]spoiler\)"
_TOPIC_SPOILER = rf'\[({_BRACKETED_TEXT})\]\([/#]s(?:poiler)?{_WHITESPACE}(?:"({_QUOTED_TEXT})"|({_UNQUOTED_TEXT}))\)'

# Five capture groups: group 3 is the topic, and exactly one of the others is the hidden text.
SPAN = f"(?:{_INLINE_SPOILER}|{_LINK_SPOILER}|{_TOPIC_SPOILER})"

_SPAN_WITHOUT_GROUPS = re.sub(r"(?<!\\)\((?!\?)", "(?:", SPAN)

# Everything up to the next span or the end of the text.
_BETWEEN_SPANS = rf"(?:[^`>\[]++|{_CODE_SPAN}|(?!{_SPAN_WITHOUT_GROUPS})[`>\[])*+"

# Every span contains one of these substrings, so most texts can skip regex matching.
_SPAN_CUES = (">!", "](/s", "](#s")

# Each unclosed opener would scan the rest of its paragraph, so many of them would take quadratic
# time. To avoid this, one pass escapes all unclosed openers with a marker that is removed later.
_SENTINEL = "\ufffe"
_BREAK = _SENTINEL + "0"
_TYPED_MARK = _SENTINEL + "1"


def _build_unclosed_opener_rewrite(
    cues: list[str], opener: str, closer: str
) -> Rewrite:
    """Insert `_BREAK` after the first character of each opener past its paragraph's last closer."""

    def up_to(delimiter: str) -> str:
        first = re.escape(delimiter[0])
        rest = re.escape(delimiter[1:])
        return rf"(?:[^{first}\n]++|{first}(?!{rest})|{_SOFT_BREAK})*+{first}"

    past_last_closer = rf"(?:\A|\n[ \t\r]*+\n)(?:{up_to(closer)})*+"
    return Rewrite(
        cues, rf"(?:\G(?!\A)|{past_last_closer}){up_to(opener)}", f"$0{_BREAK}"
    )


_UNCLOSED_OPENER_REWRITES = [
    _build_unclosed_opener_rewrite([">!"], ">!", "!<"),
    _build_unclosed_opener_rewrite(["](/s", "](#s"], "](", ")"),
]
_ESCAPE_REWRITES = [
    Rewrite([_SENTINEL], _SENTINEL, _TYPED_MARK),
    *_UNCLOSED_OPENER_REWRITES,
]
_UNESCAPE_REWRITES = [Rewrite([_SENTINEL], f"{_BREAK}|({_SENTINEL})1", "$1")]


def _find_all(text: Column | str, pattern: str, group: int) -> Column:
    matches = F.regexp_extract_all(
        apply_rewrites(text, _ESCAPE_REWRITES), F.lit(pattern), group
    )
    return F.transform(matches, lambda match: apply_rewrites(match, _UNESCAPE_REWRITES))


def has_span(text: Column | str) -> Column:
    """Return whether the text contains a spoiler span. This is the corpus label."""
    escaped = text
    for _, pattern, replacement in _UNCLOSED_OPENER_REWRITES:
        escaped = F.regexp_replace(escaped, pattern, replacement)
    return contains_any(text, _SPAN_CUES) & escaped.rlike(rf"\A{_BETWEEN_SPANS}(?!\z)")


def is_span(markup: Column) -> Column:
    """Return whether the text starts with a span."""
    return markup.rlike(rf"\A{SPAN}")


def extract_spans(text: Column | str) -> Column:
    """Return the raw markup of each span, in order of appearance."""
    matches = _find_all(text, rf"\G{_BETWEEN_SPANS}({SPAN})", 1)
    return F.when(contains_any(text, _SPAN_CUES), matches).otherwise(F.array())


def split_on_spans(text: Column | str) -> Column:
    """Split the text into spans and the text between them; use `is_span` to tell them apart."""
    return _find_all(text, f"{SPAN}|{_BETWEEN_SPANS}", 0)


def span_notation(markup: Column) -> Column:
    """Return the notation of a span: 'inline', 'link' or 'topic'."""
    return (
        F.when(markup.startswith(">"), "inline")
        .when(markup.rlike(rf"\A{_LINK_SPOILER}"), "link")
        .otherwise("topic")
    )


def span_hidden(markup: Column) -> Column:
    """Return the hidden text of a span."""
    return F.regexp_replace(markup, rf"\A{SPAN}", "$1$2$4$5")


def span_topic(markup: Column) -> Column:
    """Return the topic of a span, or null if its notation has no topic."""
    pattern = rf"\A{_TOPIC_SPOILER}"
    return F.when(markup.rlike(pattern), F.regexp_extract(markup, pattern, 1))


def spans(text: Column | str) -> Column:
    """Return the spans of a text, in order, as structs of `notation`, `hidden` and `topic`."""
    return F.transform(
        extract_spans(text),
        lambda markup: F.struct(
            span_notation(markup).alias("notation"),
            span_hidden(markup).alias("hidden"),
            span_topic(markup).alias("topic"),
        ),
    )


def extract_spoiler_texts(text: Column | str) -> Column:
    """Return the hidden text of each span, in order."""
    return F.transform(extract_spans(text), span_hidden)


def build_reveal_rewrites(prefix: str = "", suffix: str = "") -> list[Rewrite]:
    """Build rewrites that replace each span with its hidden text, wrapped in `prefix` and `suffix`.

    Neither may contain `$` or a backslash.
    """
    reveal = Rewrite(
        _SPAN_CUES, rf"\G({_BETWEEN_SPANS}){SPAN}", f"$1{prefix}$2$3$5$6{suffix}"
    )
    return [*_ESCAPE_REWRITES, reveal, *_UNESCAPE_REWRITES]


def unescape_brackets(text: Column | str) -> Column:
    """Unescape `&gt;` and `&lt;`, for dumps in which inline spans are HTML-escaped."""
    return replace(replace(text, "&gt;", ">"), "&lt;", "<")
