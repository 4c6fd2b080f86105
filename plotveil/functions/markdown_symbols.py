"""Unicode noncharacters used as sentinels for syntax characters during Markdown rendering.

Syntax characters are literal in code, link targets and topics, so they are *masked* until rendering
is complete. Sentinels already present in the input are escaped as a pair of noncharacters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plotveil.functions.text import replace

# Placeholder for a `>` in the input, which may later be parsed as a blockquote marker or end of a URL.
GREATER_THAN = "\ufddf"
# Prefix for both parentheses of a balanced pair that can be part of a URL.
PAIRED_MARKER = "\ufddd"

_SYNTAX_CHARS = "\n*_^`[]()\\" + GREATER_THAN
_MASKED_CHARS = "".join(chr(0xFDD0 + offset) for offset in range(len(_SYNTAX_CHARS)))
MASKED_NEWLINE = _MASKED_CHARS[_SYNTAX_CHARS.index("\n")]

_ESCAPE_PREFIX = "\ufdde"
_SENTINEL_ESCAPES = {
    sentinel: _ESCAPE_PREFIX + chr(ord(sentinel) + 0x10)
    for sentinel in _ESCAPE_PREFIX + _MASKED_CHARS + GREATER_THAN + PAIRED_MARKER
}


def mask_syntax(text: Column) -> Column:
    """Replace syntax characters with sentinels so that later steps don't parse them."""
    return F.translate(text, _SYNTAX_CHARS, _MASKED_CHARS)


def escape_sentinels(text: Column) -> Column:
    """Escape any sentinel characters already present in the input."""
    for sentinel, escaped in _SENTINEL_ESCAPES.items():
        text = replace(text, sentinel, escaped)
    return text


def unmask_text(html: Column) -> Column:
    """Reverse `mask_syntax` and `escape_sentinels`."""
    for masked, original in zip(_MASKED_CHARS, _SYNTAX_CHARS, strict=True):
        html = replace(html, masked, original)
    html = replace(html, GREATER_THAN, "&gt;")
    for sentinel, escaped in reversed(_SENTINEL_ESCAPES.items()):
        html = replace(html, escaped, sentinel)
    return html
