"""DuckDB reference SQL for the queries in `markup`."""

from plotveil.queries.shared_sql import (
    SPAN_END,
    SPAN_START,
    UNIQUE_COMMENTS,
    lowercase,
    month,
    plain_text,
    spans,
    tagged_text,
    tokens,
    trim_whitespace,
)

_COMMENT_SPANS = f"""(
    SELECT id, created, subreddit, row_id, generate_subscripts(spans, 1) - 1 AS pos,
        unnest(spans, recursive := true)
    FROM (SELECT *, row_number() OVER () AS row_id, {spans("text")} AS spans FROM forum_comments)
)"""

SPANS = f"SELECT id, pos::INT AS pos, notation, hidden, topic FROM {_COMMENT_SPANS}"

SPAN_MEASURES = f"""
SELECT
    kind,
    id,
    len(spans) > 0 AS contains_spoiler,
    len(spans)::INT AS n_spans,
    coalesce(list_sum([length(s.hidden) FOR s IN spans]), 0)::INT AS hidden_chars
FROM (
    SELECT 'comments' AS kind, id, {spans("text")} AS spans FROM forum_comments
    UNION ALL
    SELECT 'submissions', id, {spans("selftext")} FROM forum_posts
)
"""

PLAIN_TEXTS = f"SELECT id, {plain_text('text')} AS text FROM exported_comments"

TAGGED_TEXTS = f"SELECT id, {tagged_text('text')} AS text FROM exported_comments"

LABELLED_TOKENS = rf"""
WITH marked AS (
    SELECT id, row_number() OVER () AS row_id,
        regexp_extract_all({plain_text("text", SPAN_START, SPAN_END)}, '(?s).') AS characters
    FROM exported_comments
), characters AS (
    SELECT id, row_id, generate_subscripts(characters, 1) AS place, unnest(characters) AS c
    FROM marked
), placed AS (
    SELECT
        *,
        count_if(c = '{SPAN_START}') OVER so_far > count_if(c = '{SPAN_END}') OVER so_far AS inside,
        count_if(regexp_matches(c, '[ \t-\r]')) OVER so_far AS word
    FROM characters WINDOW so_far AS (PARTITION BY row_id ORDER BY place)
)
SELECT
    id,
    (row_number() OVER (PARTITION BY row_id ORDER BY word) - 1)::INT AS pos,
    {lowercase("string_agg(c, '' ORDER BY place)")} AS token,
    bool_or(inside) AS hidden
FROM placed WHERE NOT regexp_matches(c, '[ \t-\r{SPAN_START}{SPAN_END}]')
GROUP BY id, row_id, word
"""

_HTML_TOKENS = "regexp_extract_all(html, '</?[A-Za-z][^>]*>|[^<]+|<')"


def _strip_tags(condition: str) -> str:
    """Build SQL that removes the tags in `html` whose lowercase name satisfies `condition`."""
    tag_name = (
        "nullif(lower(regexp_extract(piece, '^</?([A-Za-z][A-Za-z0-9]*)', 1)), '')"
    )
    filtered_tokens = f"[if({condition.format(name=tag_name)}, '', piece) FOR piece IN {_HTML_TOKENS}]"
    return f"array_to_string({filtered_tokens} || [''], '')"


_CLASS_ATTRIBUTE = (
    r"""^<(?i:span)((?:[^a-zA-Z0-9](?:"[^"]*"|''[^'']*''|[^"''])*?)??)"""
    r"""\s+(?i:class)\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)"""
)

TAGGED_HTML = rf"""
WITH RECURSIVE walk AS (
    SELECT id, '' AS html, {_HTML_TOKENS} AS rest, []::BOOLEAN[] AS open_spans FROM comment_html
    UNION ALL
    SELECT
        id,
        html || CASE
            WHEN spoiler THEN regexp_replace(rest[1], '{_CLASS_ATTRIBUTE}', '<spoiler\1')
            WHEN closes AND open_spans[1] THEN '</spoiler>'
            ELSE rest[1] END,
        rest[2:],
        CASE WHEN opens THEN [spoiler] || open_spans WHEN closes THEN open_spans[2:]
            ELSE open_spans END
    FROM (
        SELECT
            *,
            regexp_matches(rest[1], '(?i)^<span[^a-z0-9]') AS opens,
            regexp_matches(rest[1], '(?i)^</span[^a-z0-9]') AS closes,
            'spoiler' IN regexp_split_to_array(
                trim(regexp_extract(rest[1], '{_CLASS_ATTRIBUTE}', 2), '"'''), '\s'
            ) AS spoiler
        FROM walk WHERE len(rest) > 0
    )
)
SELECT id, html FROM walk WHERE len(rest) = 0
"""

UNWRAPPED_HTML = f"""
SELECT
    id,
    {_strip_tags("{name} IN ('em', 'span')")} AS without_dropped,
    {_strip_tags("{name} NOT IN ('p', 'a')")} AS only_kept
FROM comment_html
"""

HTML_IN_ALL_MODES = f"""
WITH tagged AS ({TAGGED_HTML})
SELECT id, 'html' AS text_mode, 'token' AS classify, html AS text FROM tagged
UNION ALL SELECT id, 'html', 'document', {_strip_tags("{name} = 'spoiler'")} FROM tagged
UNION ALL SELECT id, 'plain', 'token', {_strip_tags("{name} != 'spoiler'")} FROM tagged
UNION ALL SELECT id, 'plain', 'document', {_strip_tags("{name} IS NOT NULL")} FROM tagged
"""

NOTATIONS_BY_MONTH = f"""
SELECT
    month,
    notation,
    count(*) AS n_spans,
    count(DISTINCT row_id) AS n_comments,
    count(*) / sum(count(*)) OVER (PARTITION BY month) AS share,
    avg(length(hidden)) AS mean_chars
FROM (SELECT *, {month("created")} AS month FROM {_COMMENT_SPANS})
GROUP BY month, notation
"""

TOP_TOPICS = f"""
SELECT
    subreddit,
    row_number() OVER (PARTITION BY subreddit ORDER BY count(DISTINCT id) DESC, name)::INT AS rank,
    name AS topic,
    count(DISTINCT id) AS n_comments,
    min(created) AS first_used
FROM (SELECT *, {lowercase(trim_whitespace("topic"))} AS name FROM {_COMMENT_SPANS})
WHERE name != '' GROUP BY subreddit, name QUALIFY rank <= 5
"""

HIDDEN_TERMS = f"""
WITH comments AS {UNIQUE_COMMENTS}, pieces AS (
    SELECT true AS hidden, unnest({spans("text")}).hidden AS words FROM comments
    UNION ALL
    SELECT false, text FROM comments WHERE NOT contains_spoiler
), counts AS (
    SELECT term, count(*) FILTER (hidden) AS n_hidden, count(*) FILTER (NOT hidden) AS n_plain
    FROM (SELECT hidden, unnest({tokens("words")}) AS term FROM pieces) GROUP BY term
), totals AS (
    SELECT sum(n_hidden) AS h, sum(n_plain) AS p, count(*) AS v FROM counts
)
SELECT counts.*, ((n_hidden + 1) / (h + v)) / ((n_plain + 1) / (p + v)) AS ratio
FROM counts, totals WHERE n_hidden > 0
"""
