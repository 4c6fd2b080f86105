"""Renders Markdown constructs with literal content: code, escapes, link targets and images.

The input must already have `<` and `>` escaped. Links are normalized to `[text](url)` or
`[text](url "title")`, with syntax characters in the URL and title masked.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plotveil.functions.binding import bind
from plotveil.functions.markdown_symbols import GREATER_THAN, PAIRED_MARKER, mask_syntax
from plotveil.functions.nesting import CLOSES, OPENS, match_brackets_by_group
from plotveil.functions.rewriting import transform_matches, wrap_text
from plotveil.functions.text import replace

_CODE_SPAN = r"(?<ticks>`++)(?:[^`<\n]++|\n(?![ \t\r]*+\n)|(?!\k<ticks>(?!`))`++)++\k<ticks>(?!`)"
_BACKSLASH_ESCAPE = rf"\\[-\\`*_{{}}\[\]()#+.!^{GREATER_THAN}]"

# Only HTTP(S), mailto and relative URLs become links, to prevent script injection.
_SCHEME = "(?i:https?|mailto):"
SAFE_URL = rf"(?={_SCHEME}|[^:\s/?#()\[]*+(?!:))"
_ANGLE_BRACKET_URL = rf"&lt;{SAFE_URL}[^\s<\]{GREATER_THAN}]*+{GREATER_THAN}"
_URL = rf"{_ANGLE_BRACKET_URL}|{SAFE_URL}(?:[^\s()<\\{PAIRED_MARKER}]++|\\\\|[\\{PAIRED_MARKER}][()]?+)*+"
_QUOTED_TITLE = r""""[^"<\n]*+"|'[^'<\n]*+'"""
_LINK_TARGET = rf"\]\( *+({_URL})(?: ++({_QUOTED_TITLE}))? *+\)"
_LABEL = r"[^\[\]<`\n]*+"
_IMAGE = rf"!\[{_LABEL}{_LINK_TARGET}"
_EMAIL = r"[\w.+-]++@[\w.-]++"
_AUTOLINK = (
    rf"&lt;({_SCHEME}(?:[^\s<&{GREATER_THAN}]++|&amp;)++|{_EMAIL}){GREATER_THAN}"
)
_LITERAL_OR_TEXT = (
    rf"{_CODE_SPAN}|{_BACKSLASH_ESCAPE}|{_LINK_TARGET}|{_IMAGE}|{_AUTOLINK}"
    r"|`++|(?s:.)(?:[^`\\\]!&]++|!(?!\[)|&(?!lt;))*+"
)

_LINK_DEFINITION = (
    rf"(?md)^ {{0,3}}\[({_LABEL})\]: *+({_ANGLE_BRACKET_URL}|{SAFE_URL}[^\s<]++)"
    rf"(?:(?: *+\n| ) *+({_QUOTED_TITLE}|\([^()<\n]*+\)))? *+$"
)
_REFERENCE_LINK = rf"\[([^\[\]`]*+)\](?:\[({_LABEL})\])?(?!\()"
_BRACKET_OR_TEXT = rf"{_CODE_SPAN}|{_BACKSLASH_ESCAPE}|`++|[^`\\\[\]()]++|(?s:.)"
_BRACKET_IN_LINK = r"\[[^\[\]]*+\[|\]\( *+(?:[^\s()\\]++|\\[()]?+)*+\("


def _strip_delimiters(text: Column) -> Column:
    """Remove the first and last character."""
    return F.substring(text, 2, F.length(text) - 2)


def _extract_link_definitions(text: Column) -> Column:
    """Return structs of `label` and `target` (in inline link form), sorted by label and position."""

    def parse_definition(line: Column, idx: Column) -> Column:
        label, url, title = (
            F.regexp_extract(line, _LINK_DEFINITION, group) for group in (1, 2, 3)
        )
        url = F.regexp_replace(url, r"\\?([()])", r"\\$1")
        title = F.when(
            title != "",
            wrap_text('"', replace(_strip_delimiters(title), '"', "&quot;"), '"'),
        )
        target = wrap_text("(", F.concat_ws(" ", url, title), ")")
        return F.struct(F.lower(label).alias("label"), idx, target.alias("target"))

    return F.sort_array(
        F.transform(
            F.regexp_extract_all(text, F.lit(_LINK_DEFINITION), 0), parse_definition
        )
    )


def _lookup_link_target(label: Column, definitions: Column) -> Column:
    """Binary search for the first target defined for a label; return null if there is none."""

    def advance(lower_bound: Column, bit: Column) -> Column:
        candidate = lower_bound + F.call_function("shiftleft", F.lit(1), bit)
        is_smaller = F.get(definitions, candidate - 1)["label"] < label
        return F.when(is_smaller, candidate).otherwise(lower_bound)

    def get_target(lower_bound: Column) -> Column:
        definition = F.get(definitions, lower_bound)
        return F.when(definition["label"] == label, definition["target"])

    bits = F.sequence(F.length(F.bin(F.size(definitions))) - 1, F.lit(0))
    return F.aggregate(bits, F.lit(0), advance, get_target)


def inline_references(text: Column) -> Column:
    """Convert `[text][label]`, `[label][]` and `[label]` to inline links if the label is defined."""

    def resolve_reference(piece: Column, definitions: Column) -> Column:
        link_text, label = (
            F.regexp_extract(piece, rf"\A{_REFERENCE_LINK}", group) for group in (1, 2)
        )
        label = F.nullif(
            F.lower(F.when(label == "", link_text).otherwise(label)), F.lit("")
        )
        target = bind(label, lambda key: _lookup_link_target(key, definitions))
        return F.coalesce(F.concat(wrap_text("[", link_text, "]"), target), piece)

    def resolve_all(definitions: Column) -> Column:
        token_pattern = (
            rf"{_REFERENCE_LINK}|{_CODE_SPAN}|{_BACKSLASH_ESCAPE}|`++|[^`\\\[]++|(?s:.)"
        )
        body = F.regexp_replace(text, _LINK_DEFINITION, "")
        return transform_matches(
            body, token_pattern, lambda piece: resolve_reference(piece, definitions)
        )

    return F.when(
        text.contains("]:"), bind(_extract_link_definitions(text), resolve_all)
    ).otherwise(text)


def mark_inner_brackets(text: Column) -> Column:
    """Mark balanced brackets inside links so that links can be matched without handling nesting.

    Square brackets that don't start a link are masked. Parentheses that don't start a link target
    are prefixed with `PAIRED_MARKER`.
    """

    def depth_delta(piece: Column) -> Column:
        # Whitespace and quotes terminate a URL, so a pair of parentheses can't span them.
        default_delta = F.when(~piece.rlike('[\\s<"]'), 0)
        return (
            F.when(piece.isin(*"[("), OPENS)
            .when(piece.isin(*"])"), CLOSES)
            .otherwise(default_delta)
        )

    def mark_all(pieces: Column) -> Column:
        def mark_piece(partner_idx: Column, idx: Column) -> Column:
            piece = F.get(pieces, idx)
            is_square = F.get(pieces, idx).isin(*"[]")
            before_pair = F.get(pieces, F.least(idx, partner_idx) - 1)
            after_pair = F.get(pieces, F.greatest(idx, partner_idx) + 1)
            return (
                F.when(partner_idx.isNull(), piece)
                .when(is_square & ~after_pair.eqNullSafe("("), mask_syntax(piece))
                .when(
                    ~is_square & ~before_pair.eqNullSafe("]"),
                    F.concat(F.lit(PAIRED_MARKER), piece),
                )
                .otherwise(piece)
            )

        group_keys = F.transform(pieces, lambda piece: piece.isin(*"[]"))
        partners = bind(
            F.transform(pieces, depth_delta),
            lambda deltas: match_brackets_by_group(group_keys, deltas),
        )
        return F.array_join(F.transform(partners, mark_piece), "")

    pieces = F.regexp_extract_all(text, F.lit(_BRACKET_OR_TEXT), 0)
    has_nested_brackets = text.contains("](") & text.rlike(_BRACKET_IN_LINK)
    return F.when(has_nested_brackets, bind(pieces, mark_all)).otherwise(text)


def _escape_attribute_value(text: Column) -> Column:
    return mask_syntax(replace(text, '"', "&quot;"))


def _render_literal_or_text(piece: Column) -> Column:
    def extract(pattern: str, group: int = 1) -> Column:
        return F.regexp_extract(piece, pattern, group)

    code = wrap_text(
        "<code>", mask_syntax(F.trim(F.btrim(piece, F.lit("`")))), "</code>"
    )
    url = F.regexp_replace(
        extract(_LINK_TARGET), rf"\A(?={_ANGLE_BRACKET_URL}\z)&lt;(.*).", "$1"
    )
    url = _escape_attribute_value(F.regexp_replace(url, r"\\([\\()])", "$1"))
    title = wrap_text(
        '"',
        _escape_attribute_value(
            F.nullif(_strip_delimiters(extract(_LINK_TARGET, 2)), F.lit(""))
        ),
        '"',
    )
    target = wrap_text("](", F.concat_ws(" ", url, title), ")")
    image = F.concat_ws(
        " ",
        wrap_text(
            '<img alt="', _escape_attribute_value(extract(rf"\A!\[({_LABEL})")), '"'
        ),
        wrap_text('src="', url, '"'),
        wrap_text("title=", title, ""),
        F.lit("/>"),
    )
    scheme = F.when(piece.contains(":"), "").otherwise("mailto:")
    autolink = F.format_string(
        '<a href="%s%s">%2$s</a>', scheme, _escape_attribute_value(extract(_AUTOLINK))
    )
    return (
        F.when(piece.rlike(rf"\A{_CODE_SPAN}"), code)
        .when(
            piece.rlike(rf"\A{_BACKSLASH_ESCAPE}"),
            mask_syntax(F.substring(piece, 2, 1)),
        )
        .when(piece.rlike(rf"\A{_LINK_TARGET}"), target)
        .when(piece.rlike(rf"\A{_IMAGE}"), image)
        .when(piece.rlike(rf"\A{_AUTOLINK}"), autolink)
        .otherwise(piece)
    )


def render_literals(text: Column) -> Column:
    """Render code spans, images and autolinks as HTML. Must run after `mark_inner_brackets`."""
    return replace(
        transform_matches(text, _LITERAL_OR_TEXT, _render_literal_or_text),
        PAIRED_MARKER,
        "",
    )
