"""Render training example text for each text mode and label level.

text mode   label level   `**So** >!it ends!<` becomes
plain       document      So it ends
plain       token         So <spoiler>it ends</spoiler>
html        document      <p><strong>So</strong> it ends</p>
html        token         <p><strong>So</strong> <spoiler>it ends</spoiler></p>
"""

from pyspark.sql import Column

from plotveil.functions.html import SPOILER_TAG, tag_spoilers, strip_tags
from plotveil.functions.markdown_html import markdown_to_html
from plotveil.functions.plain_text import plain_text, tagged_text
from plotveil.functions.rewriting import apply_steps

TEXT_MODES = ("plain", "html")
LABEL_LEVELS = ("document", "token")


def validate_modes(text_mode: str, label_level: str) -> None:
    """Raise ValueError for an unknown text mode or label level."""
    if text_mode not in TEXT_MODES:
        raise ValueError(
            f"the text mode must be one of {TEXT_MODES}, not {text_mode!r}"
        )
    if label_level not in LABEL_LEVELS:
        raise ValueError(
            f"the label level must be one of {LABEL_LEVELS}, not {label_level!r}"
        )


def from_tagged_html(html: Column, text_mode: str, label_level: str) -> Column:
    """Render example text from HTML already processed by `tag_spoilers`."""
    validate_modes(text_mode, label_level)
    return strip_tags(
        html,
        drop=[SPOILER_TAG] if label_level == "document" else [],
        keep=[SPOILER_TAG] if text_mode == "plain" else None,
    )


def from_markdown(markdown: Column | str, text_mode: str, label_level: str) -> Column:
    """Render example text from a comment's raw Markdown."""
    validate_modes(text_mode, label_level)
    if text_mode == "plain":
        return (
            plain_text(markdown) if label_level == "document" else tagged_text(markdown)
        )
    tagged_html = apply_steps(markdown, markdown_to_html, tag_spoilers)
    return from_tagged_html(tagged_html, text_mode, label_level)
