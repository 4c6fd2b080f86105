"""Block-level Markdown parsing for text in which `<` and `>` are already escaped.

Blockquotes and list items are container blocks and can nest to any depth. A single pass over the
lines tracks open containers on a stack and converts their markers to tags. The remaining content
consists of leaf blocks: paragraphs, headings, horizontal rules and indented code.

The stack is encoded as a string aligned with the text's columns. For the line `> 1. a` it is
`q --o`: `q` encodes a blockquote, and dashes ending in `o` or `u` encode an ordered or unordered
list marker. A line continues a blockquote by repeating its marker, and a list item by being
indented past its marker. The stack is only compared up to the length of the line's prefix.

Blank lines do not close containers, so they may separate blockquote paragraphs or list items. The
items on either side of a blank line are *loose* and keep the `<p>` around their text. A list cannot
interrupt a paragraph, since a continuation line may start with a year or a dash.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plotveil.functions.binding import bind
from plotveil.functions.markdown_symbols import GREATER_THAN, mask_syntax
from plotveil.functions.nesting import CLOSES, OPENS, fold_with_output
from plotveil.functions.pairing import BracketPass
from plotveil.functions.rewriting import (
    Rewrite,
    apply_rewrites,
    transform_matches,
    wrap_text,
)
from plotveil.functions.text import replace

_MULTILINE_FLAGS = "(?md)"
_NON_BLANK = r"(?=[^\S\n]*+\S)"
_HORIZONTAL_RULE = r" {0,3}(?:(?:- *+){3,}+|(?:\* *+){3,}+|(?:_ *+){3,}+)$"
_HEADING = r"#{1,6}+"
_SETEXT_UNDERLINE = r"\n(?:=++|-++) *+$"
_INDENT = r"(?: {4}|\t)"
_CONTAINER_TAG = r"</?(?:blockquote|[uo]l|li|loose)>"
_CONTAINER_MARKER = (
    rf"{GREATER_THAN}(?!!)|(?:(?<=[*-] )|(?!{_HORIZONTAL_RULE}))[*+-] |\d++\. "
)
_LINE_PREFIX = rf"{_MULTILINE_FLAGS}\A(?: |{_CONTAINER_MARKER})*+"
_BULLET = r"(?:[*+-]|\d++\.)"

_PARAGRAPH = rf".++(?:{_SETEXT_UNDERLINE}|(?:\n{_NON_BLANK}(?!{_HORIZONTAL_RULE}|{_HEADING}|{_CONTAINER_TAG}).++)*+)"
_CODE_BLOCK = rf"{_INDENT}.*+(?:\n(?:[^\S\n]*+\n)*+{_NON_BLANK}{_INDENT}.*+)*+"
_LEAF_BLOCK = rf"{_MULTILINE_FLAGS}^{_NON_BLANK}(?:{_CONTAINER_TAG}|{_HORIZONTAL_RULE}|{_HEADING}.*+|{_CODE_BLOCK}|{_PARAGRAPH})"

_CODE_BLOCK_END = "\n</code></pre>"
_START_TAGS = {"Q": "<blockquote>\n", "U": "<ul>\n<li>\n", "O": "<ol>\n<li>\n"}
_END_TAGS = {"Q": "</blockquote>\n", "U": "</li>\n</ul>\n", "O": "</li>\n</ol>\n"}
_GAP_BETWEEN_ITEMS = r"(\n[^\S\n]*+\n(?:(?!</li>\n</[uo]l>\n(?!</))</\w++>\n)*+)</li>\n</([uo]l)>\n<\2>\n<li>"
_ITEM_TEXT = r"<li>\n<p>((?:[^<]++|<(?!/p>))*+)</p>"
# Expand tabs to spaces and normalize spacing so that nested blockquote markers align.
_INDENT_REWRITES = (
    Rewrite(["\t"], rf"{_MULTILINE_FLAGS}(?:^|\G)\t", "    "),
    Rewrite(["\t"], rf"{_MULTILINE_FLAGS}^([ {GREATER_THAN}]*+{_BULLET})\t", "$1 "),
    Rewrite(
        [f" {GREATER_THAN}"],
        rf"{_MULTILINE_FLAGS}(?:^( {{0,3}})|\G ?)({GREATER_THAN})(?!!)",
        "$1$2",
    ),
)
_LIST_CLEANUP_REWRITES = (
    Rewrite(["</li>"], r"</([uo]l)>\n<\1>\n", ""),
    Rewrite(["</li>"], rf"{_ITEM_TEXT}(?:\n(</li>)|(?=\n<[uo]l>))", "<li>$1$2"),
    Rewrite(["<loose>"], "<(/?)loose>", "<$1li>"),
)


def _stack_to_tags(stack: Column, tags_by_code: dict[str, str]) -> Column:
    codes = F.translate(stack, "quo- ", "QUO")
    for code, tag in tags_by_code.items():
        codes = replace(codes, code, tag)
    return codes


def _encode_line_prefix(line: Column) -> Column:
    """Encode a line's leading spaces and container markers in the stack format."""
    prefix = F.regexp_extract(line, _LINE_PREFIX, 0)
    prefix = F.regexp_replace(replace(prefix, ". ", "0o"), "[*+-] ", "0u")
    return F.translate(prefix, GREATER_THAN + "0123456789", "q" + "-" * 10)


def _parse_line(raw: Column) -> Column:
    """Parse a line into its `raw` text, encoded prefix (`lead`) and whether the rest `is_blank`."""
    is_blank = raw.rlike(rf"{_LINE_PREFIX}\s*+\z")
    return F.struct(
        raw.alias("raw"),
        _encode_line_prefix(raw).alias("lead"),
        is_blank.alias("is_blank"),
    )


def _match_open_containers(stack: Column, prefix: Column) -> Column:
    """Return the part of the stack continued by a line with the given encoded prefix."""
    expected_chars = F.split(
        F.translate(F.left(stack, F.length(prefix)), "-uo", "   "), ""
    )
    char_matches = F.zip_with(
        expected_chars, F.split(prefix, ""), lambda a, b: a.eqNullSafe(b)
    )
    match_length = (
        F.array_position(F.array_append(char_matches, False), False) - 1
    ).cast("int")
    return F.rtrim(F.left(stack, F.least(match_length, F.length(prefix))), F.lit("- "))


def _build_parser_state(stack: Column, in_paragraph: Column, line: Column) -> Column:
    output = F.concat(line, F.lit("\n")).alias("output")
    return F.struct(stack.alias("stack"), in_paragraph.alias("in_paragraph"), output)


def _advance_parser_state(state: Column, line: Column) -> Column:
    """Consume a line and return the new `stack`, `in_paragraph` flag and that line's `output`."""
    raw = line["raw"]
    prefix = line["lead"]
    is_blank = line["is_blank"]
    stack = state["stack"]

    def build_next_state(matched: Column, opened: Column) -> Column:
        new_stack = F.concat(matched, opened)
        text = F.substr(raw, F.length(new_stack) + 1)
        text = F.when(
            new_stack.endswith("q"), F.regexp_replace(text, r"\A ", "")
        ).otherwise(text)
        closed = F.reverse(F.substr(stack, F.length(matched) + 1))
        tagged_line = F.concat(
            _stack_to_tags(closed, _END_TAGS), _stack_to_tags(opened, _START_TAGS), text
        )
        ends_paragraph = is_blank | text.rlike(
            rf"{_MULTILINE_FLAGS}\A(?:{_HORIZONTAL_RULE}|{_HEADING})"
        )
        # Lazy continuation: a paragraph continues even if the line omits its container markers.
        is_continuation = state["in_paragraph"] & ~ends_paragraph
        same_stack_state = _build_parser_state(
            stack, is_continuation & ~text.rlike(r"\A(?:=++|-++) *+\z"), text
        )
        new_stack_state = _build_parser_state(
            new_stack, ~ends_paragraph & ~text.startswith("    "), tagged_line
        )
        return F.when(
            (opened == "") & (is_blank | is_continuation), same_stack_state
        ).otherwise(new_stack_state)

    def open_new_containers(matched: Column) -> Column:
        remaining_prefix = F.substr(prefix, F.length(matched) + 1)
        markers = F.regexp_extract(remaining_prefix, r"\A(?: {0,3}+(?:q|-++[uo]))*+", 0)
        outside_list_item = (matched == stack) & (
            (matched == "") | matched.endswith("q")
        )
        interrupts_paragraph = (
            state["in_paragraph"]
            & outside_list_item
            & remaining_prefix.rlike(r"\A *+-")
        )
        markers = F.when(interrupts_paragraph, "").otherwise(markers)
        return bind(markers, lambda opened: build_next_state(matched, opened))

    return bind(_match_open_containers(stack, prefix), open_new_containers)


def render_containers(text: Column) -> Column:
    """Replace blockquote and list markers with HTML tags, each on its own line."""

    def close_open_containers(state: Column) -> Column:
        return F.concat(
            state["output"], _stack_to_tags(F.reverse(state["stack"]), _END_TAGS)
        )

    initial_state = _build_parser_state(F.lit(""), F.lit(False), F.lit(""))
    lines = F.transform(
        F.split(apply_rewrites(text, _INDENT_REWRITES), "\n"), _parse_line
    )
    final_state = bind(
        lines,
        lambda bound_lines: fold_with_output(
            bound_lines, initial_state, _advance_parser_state
        ),
    )
    has_markers = text.rlike(
        rf"{_MULTILINE_FLAGS}^ {{0,3}}(?:{_CONTAINER_MARKER}|{_BULLET}\t)"
    )
    return F.when(has_markers, bind(final_state, close_open_containers)).otherwise(text)


def _split_lines_marking_loose(text: Column) -> Column:
    """Split into newline-prefixed lines, renaming item tags next to a blank line to `loose`."""
    marked_text = F.regexp_replace(text, _GAP_BETWEEN_ITEMS, "$1</loose>\n<loose>")
    lines = F.regexp_extract_all(
        F.concat(F.lit("\n"), marked_text), F.lit(r"\n[^\n]*+"), 0
    )
    return F.when(text.contains("</li>") & text.rlike(_GAP_BETWEEN_ITEMS), lines)


def _item_depth_delta(line: Column) -> Column:
    is_start_tag = line.rlike(r"\A\n<(?:li|loose)>")
    is_end_tag = line.rlike(r"\A\n</(?:li|loose)>")
    return F.when(is_start_tag, OPENS).when(is_end_tag, CLOSES).otherwise(0)


def _render_loose_item(lines: Column, partners: Column, at: Column) -> Column:
    is_loose = lines[partners[at]].endswith("loose>")
    return F.when(is_loose, replace(lines[at], "li>", "loose>")).otherwise(lines[at])


# Runs after `render_containers` and renames the start and end tags of each loose item to `loose`.
LOOSE_ITEM_PASS = BracketPass(
    _split_lines_marking_loose, _item_depth_delta, _render_loose_item
)


def _render_leaf_block(block: Column) -> Column:
    def starts_with(pattern: str) -> Column:
        return block.rlike(rf"{_MULTILINE_FLAGS}\A{pattern}")

    def strip_pattern(pattern: str) -> Column:
        return F.regexp_replace(block, _MULTILINE_FLAGS + pattern, "")

    def render_heading(level: Column, text: Column) -> Column:
        return F.format_string("<h%1$d>%2$s</h%1$d>", level, F.trim(text))

    atx_level = F.length(F.regexp_extract(block, _HEADING, 0))
    setext_level = F.when(block.contains("\n="), 1).otherwise(2)
    return (
        F.when(starts_with(_CONTAINER_TAG), block)
        .when(starts_with(_HORIZONTAL_RULE), "<hr />")
        .when(
            starts_with(_HEADING),
            render_heading(atx_level, strip_pattern(rf"^{_HEADING}|(?<![#\\])#++ *+$")),
        )
        .when(
            starts_with(_INDENT),
            wrap_text(
                "<pre><code>",
                mask_syntax(strip_pattern(f"^{_INDENT}")),
                _CODE_BLOCK_END,
            ),
        )
        .when(
            starts_with(f".++{_SETEXT_UNDERLINE}"),
            render_heading(setext_level, strip_pattern(_SETEXT_UNDERLINE)),
        )
        .otherwise(wrap_text("<p>", F.trim(block), "</p>"))
    )


def render_flat_blocks(text: Column) -> Column:
    """Render the leaf blocks left by `render_containers` as HTML, masking syntax in code blocks."""
    return apply_rewrites(
        transform_matches(text, _LEAF_BLOCK, _render_leaf_block, "\n"),
        _LIST_CLEANUP_REWRITES,
    )
