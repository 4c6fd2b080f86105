"""Tag-level transformations of HTML fragments.

A tag starts with `<`, an optional `/` and an ASCII letter, and ends at the next `>`. Tag names are
matched in full and case-insensitively. Fragments may be unbalanced, and unmodified content is
preserved byte for byte.
"""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from plotveil.functions.binding import bind
from plotveil.functions.nesting import CLOSES, OPENS, partners
from plotveil.functions.rewriting import Rewrite, apply_rewrites
from plotveil.functions.text import replace

SPOILER_TAG = "spoiler"

_TAG = r"</?[A-Za-z][^>]*+>"
# If a tag has no `>`, no later tag does either. Consume the rest to avoid rescanning for each one.
_UNCLOSED_TAG = r"</?[A-Za-z][^>]*+\z"
_TAG_NAME_END = r"(?![A-Za-z0-9])"
_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_QUOTED_VALUE = r"""(?s)\A(["'])(.*)\1\z"""
_ATTRIBUTE = rf"[^\s=>]*+\s*+=\s*+{_ATTRIBUTE_VALUE}|[^\s=>]++"

_SPAN_TAG = rf"</?(?i:span){_TAG_NAME_END}[^>]*+>"
_SPAN_TAG_OR_TEXT = (
    rf"{_SPAN_TAG}|(?:[^<]++|(?!{_SPAN_TAG})(?:{_TAG}|{_UNCLOSED_TAG}|<))++"
)


def _preceding_attributes_pattern(attribute_name: str) -> str:
    """Build a regex matching the attributes that precede `attribute_name`.

    Attributes are consumed whole to avoid a false match on the name inside a quoted value.
    """
    return rf"(?:\s*+(?!(?i:{attribute_name})[\s=>])(?:{_ATTRIBUTE}))*+"


def _quoted_word_pattern(word: str, quote: str) -> str:
    return rf"{quote}(?:[^{quote}]*?\s)?{word}(?:\s[^{quote}]*+)?{quote}"


_SPOILER_CLASS = "|".join(
    [
        _quoted_word_pattern("spoiler", '"'),
        _quoted_word_pattern("spoiler", "'"),
        r"spoiler(?=[\s>])",
    ]
)
# Matches a spoiler start tag through its class attribute and captures the preceding attributes.
_SPOILER_START = (
    rf"\A<(?i:span){_TAG_NAME_END}({_preceding_attributes_pattern('class')})"
    rf"\s*+(?i:class)\s*+=\s*+(?:{_SPOILER_CLASS})(?=[^>]*+>)"
)

# Also consume HTML comments and other tags so their contents are never matched as anchors.
_HREF_OR_OTHER_MARKUP = (
    r"(?s:<!--.*?(?:-->|\z))"
    rf"|<(?:[aA](?=\s){_preceding_attributes_pattern('href')}\s*+(?i:href)\s*+=\s*+({_ATTRIBUTE_VALUE})|[A-Za-z])"
    rf"(?:\s++|{_ATTRIBUTE})*+>|{_UNCLOSED_TAG}"
)

# Dumps already contain these three entities, so avoid double-escaping them.
_ESCAPE_BARE_AMPERSAND = Rewrite(["&"], "&(?!amp;|lt;|gt;)", "&amp;")


def escape_text(text: Column, greater_than: str = "&gt;") -> Column:
    """Escape `&`, `<` and `>`. The operation is idempotent."""
    escaped = apply_rewrites(text, [_ESCAPE_BARE_AMPERSAND])
    return replace(replace(escaped, "<", "&lt;"), ">", greater_than)


def format_topic_attribute(topic: Column) -> Column:
    """Return ` topic="..."` for a start tag, or an empty string if the topic is null."""
    value = replace(escape_text(topic), '"', "&quot;")
    return F.coalesce(F.concat(F.lit(' topic="'), value, F.lit('"')), F.lit(""))


def extract_hrefs(html: Column | str) -> Column:
    """Extract the raw `href` values of `<a>` tags outside HTML comments, with quotes stripped."""
    hrefs = F.array_remove(
        F.regexp_extract_all(html, F.lit(_HREF_OR_OTHER_MARKUP), 1), ""
    )
    return F.transform(hrefs, lambda href: F.regexp_replace(href, _QUOTED_VALUE, "$2"))


def tag_spoilers(html: Column) -> Column:
    """Turn each `<span class="spoiler">` and its end tag into `<spoiler>` tags, at any depth.

    The class attribute goes and other attributes, such as `topic`, stay.
    """

    def depth_delta(token: Column) -> Column:
        span_delta = F.when(token.startswith("</"), CLOSES).otherwise(OPENS)
        return F.when(token.rlike(rf"\A{_SPAN_TAG}"), span_delta).otherwise(0)

    def rewrite_tokens(tokens: Column) -> Column:
        def rename_tag(token: Column, matching_index: Column) -> Column:
            renamed = F.regexp_replace(token, _SPOILER_START, f"<{SPOILER_TAG}$1")
            is_spoiler_end = F.get(tokens, matching_index).rlike(_SPOILER_START)
            return F.when(is_spoiler_end, f"</{SPOILER_TAG}>").otherwise(renamed)

        return F.zip_with(
            tokens, bind(F.transform(tokens, depth_delta), partners), rename_tag
        )

    tokens = F.regexp_extract_all(html, F.lit(_SPAN_TAG_OR_TEXT), 0)
    return F.when(
        html.contains("spoiler"), F.array_join(bind(tokens, rewrite_tokens), "")
    ).otherwise(html)


def _tag_name_pattern(tag_names: Collection[str]) -> str:
    """Build a regex matching the start of a tag with any of the given names."""
    for name in tag_names:
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9]*", name):
            raise ValueError(f"not a tag name: {name!r}")
    return rf"</?(?i:{'|'.join(tag_names)}){_TAG_NAME_END}" if tag_names else "(?!)"


def strip_tags(
    html: Column | str, drop: Collection[str] = (), keep: Collection[str] | None = None
) -> Column:
    """Remove tags while preserving their content.

    Tags in `drop` are always removed. If `keep` is given, all tags not in it are also removed.
    """
    keep_lookahead = "" if keep is None else f"(?={_tag_name_pattern(keep)})"
    keep_pattern = rf"(?!{_tag_name_pattern(drop)}){keep_lookahead}({_TAG})"
    return F.regexp_replace(
        html, rf"(?=<)(?:{keep_pattern}|{_TAG}|({_UNCLOSED_TAG}))", "$1$2"
    )
