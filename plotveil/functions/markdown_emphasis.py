"""Renders emphasis and strong text in HTML whose blocks, code and links are already elements.

Each delimiter run of `*` and `_` is classified by the characters around it, ranked word > punctuation
> whitespace. It is *left-flanking* if the next character ranks higher, and *right-flanking* if the
previous one does. Runs are matched in three stages, always within a single element.

1. Adjacent runs are paired unless the opener is right-flanking or the closer is left-flanking. A run
   inside a word is neither, so only the adjacent run determines whether it opens or closes.
2. The remaining flanking runs are matched like brackets, one marker at a time and to any depth.
3. Adjacent runs of `*` are paired regardless of flanking, as in `**Note:**text`.
"""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from plotveil.functions.markdown_symbols import MASKED_NEWLINE
from plotveil.functions.nesting import CLOSES, OPENS
from plotveil.functions.pairing import BracketPass, inline_content_pattern
from plotveil.functions.rewriting import Rewrite, contains_any, apply_rewrites

_MARKERS = ["*", "_"]
# Each rewrite uses unique tag names and its matches don't overlap, so same-name elements never nest.
_ELEMENTS = (
    "span",
    "code",
    "a",
    "strong1",
    "strong2",
    "strong4",
    "strong5",
    "em2",
    "em3",
)

_ELEMENT_END = r"</\w{1,9}>|/>"
_WORD_END = rf"[\pL\pN]|{_ELEMENT_END}"
_WORD_START = r"[\pL\pN]|<(?!/)"
_AFTER_SPACE = rf"(?<![^\s{MASKED_NEWLINE}>])(?<!{_ELEMENT_END})"
_SPACE = rf"[\s{MASKED_NEWLINE}]|</|\z"

_DELIMITER_RUN = "(?<![*_])[*_]++"
_LEFT_FLANKING = rf"(?={_AFTER_SPACE}{_DELIMITER_RUN}(?!{_SPACE})|(?<!{_WORD_END}){_DELIMITER_RUN}(?:{_WORD_START}))"
_RIGHT_FLANKING = rf"(?=(?!{_AFTER_SPACE}){_DELIMITER_RUN}(?:{_SPACE})|(?<={_WORD_END}){_DELIMITER_RUN}(?!{_WORD_START}))"

# For bracket matching, a marker is wrapped in a void tag such as `<(*/>`, where it is non-flanking.
_OPENER, _CLOSER = "<(", "<)"


def _adjacent_pair_pattern(marker: str, width: int, strict: bool) -> str:
    char_class = f"[{marker}]"
    opening = closing = delimiter = char_class * width
    if strict:
        # A partial run only matches where it touches the word, and never splits a double marker.
        remainder = char_class * max(3 - width, 1)
        full_run = f"(?<![*_]){delimiter}(?![*_])"
        run_suffix = (
            f"(?:(?<!{char_class})|(?<={remainder})){delimiter}(?={_WORD_START})"
        )
        run_prefix = f"(?<={_WORD_END}){delimiter}(?:(?!{char_class})|(?={remainder}))"
        opening = f"(?>{run_suffix}|(?!{_RIGHT_FLANKING}){full_run})"
        closing = f"(?>{run_prefix}|(?!{_LEFT_FLANKING}){full_run})"
    pair = (
        rf"{opening}(?!\s){inline_content_pattern(marker, _ELEMENTS)}(?<!\s){closing}"
    )
    return f"(?={char_class})" + (
        pair if marker == "*" else rf"(?<![\pL\pN_]){pair}(?![\pL\pN_])"
    )


def _build_emphasis_rewrite(
    width: int, start_tag: str, end_tag: str, strict: bool = True
) -> Rewrite:
    markers = _MARKERS if strict else ["*"]
    pattern = "|".join(
        _adjacent_pair_pattern(marker, width, strict) for marker in markers
    )
    content = "".join(f"${group}" for group, _ in enumerate(markers, 1))
    return Rewrite(
        [marker * width for marker in markers], pattern, start_tag + content + end_tag
    )


_ADJACENT_PAIR_REWRITES = (
    _build_emphasis_rewrite(3, "<strong1><em1>", "</em1></strong1>"),
    # Emphasis can be nested inside strong text and vice versa.
    _build_emphasis_rewrite(1, "<em2>", "</em2>"),
    _build_emphasis_rewrite(2, "<strong2>", "</strong2>"),
    _build_emphasis_rewrite(1, "<em3>", "</em3>"),
)
_FINAL_REWRITES = (
    # A directly nested pair is tagged `in`. Merge every two levels into `strong`, outermost first.
    Rewrite(["<in>"], "<(?:em|in)><in>", "<strong>"),
    Rewrite(["<in>"], "<in>|(?<!</in>)<(/)in>(?=</in>(?:</in></in>)*+</em>)", "<$1em>"),
    Rewrite(["</in>"], "</in></(?:em|in)>", "</strong>"),
    _build_emphasis_rewrite(3, "<strong4><em4>", "</em4></strong4>", strict=False),
    _build_emphasis_rewrite(2, "<strong5>", "</strong5>", strict=False),
    _build_emphasis_rewrite(1, "<em5>", "</em5>", strict=False),
    Rewrite(["<em", "<strong"], r"<(/?(?:em|strong))\d>", "<$1>"),
)


def _render_adjacent_pairs(html: Column) -> Column:
    return F.when(
        contains_any(html, _MARKERS), apply_rewrites(html, _ADJACENT_PAIR_REWRITES)
    ).otherwise(html)


def _tokenize_delimiters(marker: str, html: Column) -> Column:
    """Tokenize the HTML with each flanking `marker` as a bracket; return null if none can pair."""
    other_marker = "".join(set(_MARKERS) - {marker})
    bracketed = html
    for flanking, bracket in ((_LEFT_FLANKING, _OPENER), (_RIGHT_FLANKING, _CLOSER)):
        next_in_run = rf"(?=[*_])(?:\G(?<=[*_])|{flanking})([*_])"
        bracketed = F.regexp_replace(bracketed, next_in_run, f"{bracket}$1/>")
    bracketed = F.regexp_replace(bracketed, f"<[()][{other_marker}]/>", other_marker)
    pieces = F.regexp_extract_all(bracketed, F.lit("<[^>]*+>|[^<]++"), 0)
    return F.when(
        html.contains(marker) & html.rlike(f"(?=[*_]){_RIGHT_FLANKING}"), pieces
    )


def _delimiter_depth_delta(piece: Column) -> Column:
    is_opener = piece.startswith(_OPENER)
    is_closer = piece.startswith(_CLOSER)
    return F.when(is_opener, OPENS).when(is_closer, CLOSES).otherwise(0)


def _render_delimiter(pieces: Column, partners: Column, at: Column) -> Column:
    piece, partner_idx = pieces[at], partners[at]
    is_inner = (
        F.get(partners, F.least(at, partner_idx) - 1) == F.greatest(at, partner_idx) + 1
    )
    tag_prefix = F.when(at < partner_idx, "<").otherwise("</")
    return (
        F.when(
            partner_idx.isNotNull(),
            F.concat(tag_prefix, F.when(is_inner, "in>").otherwise("em>")),
        )
        .when(piece.startswith(_OPENER) | piece.startswith(_CLOSER), piece.substr(3, 1))
        .otherwise(piece)
    )


def _finalize_emphasis(html: Column) -> Column:
    needs_rewrite = contains_any(html, ["*", "<em", "<strong"])
    return F.when(needs_rewrite, apply_rewrites(html, _FINAL_REWRITES)).otherwise(html)


# These passes replace matched markers with `<em>` and `<strong>`; unmatched markers remain as text.
EMPHASIS_PASSES = (
    _render_adjacent_pairs,
    *(
        BracketPass(
            partial(_tokenize_delimiters, marker),
            _delimiter_depth_delta,
            _render_delimiter,
        )
        for marker in _MARKERS
    ),
    _finalize_emphasis,
)
