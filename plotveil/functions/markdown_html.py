"""Renders the forum's Markdown as well-formed HTML.

Supports blocks (`markdown_blocks`), code, escapes, links and images (`markdown_literals`), emphasis
(`markdown_emphasis`), line breaks, superscript and spoilers. Other syntax and any raw HTML in the
input are output as escaped text. Every spoiler span that counts towards the label becomes one
`<span class="spoiler">`. There is no limit on text length or nesting depth.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plotveil.functions import markdown_blocks as blocks
from plotveil.functions import markdown_literals as literals
from plotveil.functions import markdown_symbols as symbols
from plotveil.functions import spoilers
from plotveil.functions.html import escape_text, format_topic_attribute
from plotveil.functions.markdown_emphasis import EMPHASIS_PASSES
from plotveil.functions.nesting import CLOSES, OPENS
from plotveil.functions.pairing import (
    BracketPass,
    apply_steps_with_bracket_passes,
    inline_content_pattern,
)
from plotveil.functions.rewriting import (
    Rewrite,
    apply_rewrites,
    transform_matches,
    wrap_text,
)
from plotveil.functions.text import replace

_LINK_TEXT = inline_content_pattern(r"\[\]", ("span", "code"))
# Syntax in a valid link target is already masked. Unmasked syntax could inject tags into an attribute.
_LINK_URL = rf'({literals.SAFE_URL}[^\s"()<>*_^]*+)'

_LINK_REWRITES = (
    Rewrite(
        ['")'],
        rf'\[{_LINK_TEXT}?\]\({_LINK_URL} "([^"<>\n*_^]++)"\)',
        '<a href="$2" title="$3">$1</a>',
    ),
    Rewrite(["]("], rf"\[{_LINK_TEXT}?\]\({_LINK_URL}\)", '<a href="$2">$1</a>'),
)

_TAG_OR_PARENTHESIS = r"<[^>]*+>|\^*+\(|\)|\^++|[^<()^]++"
_SUPERSCRIPT_WORDS = rf"(?:\^++[\pL\pN][^\s<^{symbols.MASKED_NEWLINE}]*+)++"


def _escape(text: Column) -> Column:
    return escape_text(text, greater_than=symbols.GREATER_THAN)


def _render_span_or_text(piece: Column) -> Column:
    topic = symbols.mask_syntax(format_topic_attribute(spoilers.span_topic(piece)))
    hidden_text = replace(
        _escape(spoilers.span_hidden(piece)), "\n", symbols.MASKED_NEWLINE
    )
    span = F.concat(
        wrap_text('<span class="spoiler"', topic, ">"), hidden_text, F.lit("</span>")
    )
    return F.when(spoilers.is_span(piece), span).otherwise(_escape(piece))


def _render_spans(text: Column) -> Column:
    return F.array_join(
        F.transform(spoilers.split_on_spans(text), _render_span_or_text), ""
    )


def _tokenize_parentheses(html: Column) -> Column:
    pieces = F.regexp_extract_all(html, F.lit(_TAG_OR_PARENTHESIS), 0)
    return F.when(html.contains("^(") & html.contains(")"), pieces)


def _parenthesis_depth_delta(piece: Column) -> Column:
    return F.when(piece.endswith("("), OPENS).when(piece == ")", CLOSES).otherwise(0)


def _render_superscript_phrase(pieces: Column, partners: Column, at: Column) -> Column:
    """Render the delimiters of `^(some words)` as `<sup>` tags, one nesting level per caret."""
    partner_idx = partners[at]
    n_carets = F.length(pieces[F.least(at, partner_idx)]) - 1
    tags = F.repeat(F.when(at < partner_idx, "<sup>").otherwise("</sup>"), n_carets)
    return F.when(partner_idx.isNotNull() & (n_carets > 0), tags).otherwise(pieces[at])


def _render_superscript_words(html: Column) -> Column:
    """Render `^word` as superscript; in `a^b^c` each caret adds a nesting level."""

    def render_piece(piece: Column) -> Column:
        end_tags = F.repeat(
            F.lit("</sup>"), F.length(piece) - F.length(replace(piece, "^", ""))
        )
        superscript = F.concat(replace(piece, "^", "<sup>"), end_tags)
        return F.when(piece.endswith("^"), piece).otherwise(superscript)

    rendered = transform_matches(
        html, rf"{_SUPERSCRIPT_WORDS}|\^++|[^^]++", render_piece
    )
    return F.when(html.contains("^"), rendered).otherwise(html)


def markdown_to_html(markdown: Column | str) -> Column:
    """The HTML fragment for a comment; a spoiler is `<span class="spoiler" topic="...">`."""
    html = apply_steps_with_bracket_passes(
        symbols.escape_sentinels(replace(markdown, "\r\n", "\n")),
        _render_spans,
        literals.inline_references,
        blocks.render_containers,
        blocks.LOOSE_ITEM_PASS,
        blocks.render_flat_blocks,
        literals.mark_inner_brackets,
        literals.render_literals,
        lambda text: apply_rewrites(text, _LINK_REWRITES),
        *EMPHASIS_PASSES,
        lambda text: replace(text, "  \n", "<br />\n"),
        BracketPass(
            _tokenize_parentheses, _parenthesis_depth_delta, _render_superscript_phrase
        ),
        _render_superscript_words,
    )
    return symbols.unmask_text(html)
