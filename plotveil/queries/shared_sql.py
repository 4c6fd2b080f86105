"""Shared DuckDB SQL expressions and subqueries.

These are straightforward reference implementations that reuse none of the library's own patterns.
"""

WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

# Capture groups: code, inline text, link text, topic, and the topic's quoted or unquoted text.
CODE_OR_SPAN = (
    r"(?s)(`[^`]*`)|>!(.+?)!<|\[([^\[\]]*)\]\([/#]spoiler\)"
    r'|\[([^\[\]]*)\]\([/#]s(?:poiler)?[ \t-\r]+(?:"([^"]*)"|([^)]*))\)'
)

# Private-use characters used as placeholders for spoiler tags while text is rewritten.
SPAN_START = "\ue000"
SPAN_END = "\ue001"


def trim_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing ASCII whitespace."""
    return f"trim({text}, {WHITE_SPACE})"


def lowercase(text: str) -> str:
    """Return SQL for full Unicode lowercasing; DuckDB mishandles dotted I and final sigma."""
    dotted_i_replaced = f"replace({text}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_replaced}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def tokens(text: str) -> str:
    """Return SQL that splits text on whitespace into a list of lowercase tokens."""
    return rf"regexp_extract_all({lowercase(text)}, '[^ \t-\r]+')"


def month(timestamp: str) -> str:
    """Return SQL that formats a timestamp as its UTC month (`YYYY-MM`)."""
    return f"strftime(make_timestamp(epoch_us({timestamp})), '%Y-%m')"


def day(timestamp: str) -> str:
    """Return SQL that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def seeded_random(seed: int, *keys: str) -> str:
    """Return SQL for a deterministic pseudorandom number in [0, 1) from a seed and keys."""
    digest = f"md5(concat_ws(':', {seed}, {', '.join(keys)}))"
    return f"(('0x' || left({digest}, 13))::BIGINT / pow(16, 13))"


def _paragraphs(text: str) -> str:
    return rf"regexp_split_to_array({text}, '\n[ \t\r]*\n')"


def spans(text: str) -> str:
    """Return SQL that extracts spoiler spans as structs of `notation`, `hidden` and `topic`."""
    matches = f"flatten([regexp_extract_all(p, '{CODE_OR_SPAN}') FOR p IN {_paragraphs(text)}])"
    notation = r"""CASE WHEN m[1] = '>' THEN 'inline'
        WHEN regexp_matches(m, '^\[[^\]]*\]\([/#]spoiler\)') THEN 'link' ELSE 'topic' END"""
    return rf"""[{{
        'notation': {notation},
        'hidden': regexp_replace(m, '{CODE_OR_SPAN}', '\2\3\5\6'),
        'topic': if({notation} = 'topic', regexp_extract(m, '{CODE_OR_SPAN}', 4), NULL)
    }} FOR m IN {matches} IF m[1] != '`']"""


def has_span(text: str) -> str:
    """Return SQL that checks whether text contains a spoiler span."""
    return f"(len({spans(text)}) > 0)"


def escape_html(text: str) -> str:
    """Return SQL that HTML-escapes `&`, `<` and `>` without double-escaping their entities."""
    amp_escaped = rf"regexp_replace(replace({text}, '&', '&amp;'), '&amp;(amp|lt|gt);', '&\1;', 'g')"
    return f"replace(replace({amp_escaped}, '<', '&lt;'), '>', '&gt;')"


def plain_text(text: str, prefix: str = "", suffix: str = "") -> str:
    """Return SQL that renders a comment as plain text, wrapping spoilers in `prefix` and `suffix`."""
    segments = rf"regexp_extract_all(p, '{CODE_OR_SPAN}|[^`>\[]+|.')"
    spoiler_text = rf"regexp_replace(m, '{CODE_OR_SPAN}', '{prefix}\2\3\5\6{suffix}')"
    paragraph_text = f"array_to_string([if(m[1] = '`', m, {spoiler_text}) FOR m IN {segments}] || [''], '')"
    text = f"array_to_string([{paragraph_text} FOR p IN {_paragraphs(text)}], chr(10) || chr(10))"
    inline_patterns = [
        rf"{opening}([^{closing}\n ](?:[^{closing}\n]*[^{closing}\n ])?){closing}"
        for opening, closing in [
            (r"\*\*", r"\*\*"),
            (r"\*", r"\*"),
            ("`", "`"),
            (r"\^\(", r"\)"),
        ]
    ]
    line_marker_pattern = r"(?m)^(?:>|-|\*|#{1,6}) ()"
    link_pattern = rf"\[([^\[\]]*)\]\([^){prefix}{suffix}]*\)"
    for pattern in [
        line_marker_pattern,
        link_pattern,
        *inline_patterns,
        r"\^([A-Za-z0-9])",
    ]:
        text = rf"regexp_replace({text}, '{pattern}', '\1', 'g')"
    lines = (
        f"[{trim_whitespace('l')} FOR l IN string_split({escape_html(text)}, chr(10))]"
    )
    return f"coalesce(array_to_string([l FOR l IN {lines} IF l != ''], chr(10)), '')"


def tagged_text(text: str) -> str:
    """Return SQL that renders a comment as plain text with spoiler tags."""
    topic_attr = (
        f"""' topic="' || replace({escape_html("s.topic")}, '"', '&quot;') || '"'"""
    )
    start_tags = f"[concat('<spoiler', {topic_attr}, '>') FOR s IN {spans(text)}]"
    marked_text = (
        f"replace({plain_text(text, SPAN_START, SPAN_END)}, '{SPAN_END}', '</spoiler>')"
    )
    parts = f"list_zip(string_split({marked_text}, '{SPAN_START}'), {start_tags})"
    return f"array_to_string([concat(part[1], part[2]) FOR part IN {parts}], '')"


def drop_duplicate_texts(comments_sql: str) -> str:
    """Return a subquery that drops all rows for any comment id with a duplicated text."""
    return f"""(
        WITH given AS MATERIALIZED (FROM {comments_sql})
        FROM given WHERE id NOT IN (
            SELECT id FROM given QUALIFY count(*) OVER (PARTITION BY text) > 1
        )
    )"""


LABELLED_COMMENTS = (
    f"(SELECT *, {has_span('text')} AS contains_spoiler FROM forum_comments)"
)

UNIQUE_COMMENTS = drop_duplicate_texts(LABELLED_COMMENTS)

ALLOWLIST_NAMES = f"(SELECT DISTINCT {trim_whitespace('line')} AS name FROM allowlist WHERE name != '')"

EXPORTS = r"""(
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(
            created, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
        ) THEN try_cast(created AS TIMESTAMPTZ) END AS created
    )
    FROM exported_comments
)"""
