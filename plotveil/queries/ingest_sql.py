"""DuckDB reference SQL for the queries in `ingest`."""

from plotveil.queries.shared_sql import EXPORTS, LABELLED_COMMENTS, has_span, month


def _json_type(key: str) -> str:
    return f"coalesce(json_type(j, '$.{key}'), 'MISSING')"


def _text(key: str, *types: str) -> str:
    return f"if({_json_type(key)} IN {list(types)}, j ->> '$.{key}', NULL)"


def _json_string(key: str) -> str:
    return _text(key, "VARCHAR")


def _json_integer(key: str, *other_types: str) -> str:
    return _text(key, "BIGINT", "UBIGINT", *other_types)


def _is_optional_string(*keys: str) -> str:
    return " AND ".join(
        f"{_json_type(key)} IN ('VARCHAR', 'NULL', 'MISSING')" for key in keys
    )


def _zero_if_blank(key: str, value_expr: str) -> str:
    is_blank = (
        f"""coalesce((j -> '$.{key}')::VARCHAR, 'null') IN ('null', 'false', '""')"""
    )
    return f"if({is_blank}, '0', regexp_extract({value_expr}, '^-?[0-9]+$'))"


def _json_boolean(key: str) -> str:
    return f"if({_json_type(key)} IN ('NULL', 'MISSING'), false, {_text(key, 'BOOLEAN')} = 'true')"


def _decode_base36(id_expr: str) -> str:
    digits = (
        f"nullif(regexp_extract({id_expr}, '(?:^|_)([0-9A-Za-z]{{1,12}})$', 1), '')"
    )
    digit_value = "strpos('0123456789abcdefghijklmnopqrstuvwxyz', d) - 1"
    digit_values = f"[{digit_value} FOR d IN string_split(lower({digits}), '')]"
    return f"list_reduce({digit_values}, lambda high, low: high * 36 + low)"


def _parse_json_lines(table: str) -> str:
    return f"(SELECT *, if(json_valid(line), line, NULL)::JSON AS j FROM {table})"


_EPOCH = f"""trunc(try_cast(coalesce(
    {_json_integer("created_utc", "DOUBLE")}, regexp_extract({_json_string("created_utc")}, '^[0-9]+$')
) AS DOUBLE))"""

_CREATED = f"to_timestamp(if({_EPOCH} BETWEEN 0 AND 253402300799, {_EPOCH}, NULL))"

DUMPED_COMMENTS = f"""(
    SELECT *, {has_span("text")} AS contains_spoiler
    FROM (
        SELECT
            line_id,
            file_name,
            {_decode_base36(_json_integer("id", "VARCHAR"))} AS id,
            {_json_string("author")} AS author,
            {_json_string("distinguished")} AS distinguished,
            replace({_json_string("body")}, chr(0), '') AS text,
            coalesce(
                try_cast({_json_integer("gilded")} AS INT), ({_text("gilded", "BOOLEAN")} = 'true')::INT
            ) AS gilded,
            {_CREATED} AS created,
            {_json_string("permalink")} AS permalink,
            try_cast({_zero_if_blank("score", _json_integer("score", "VARCHAR"))} AS INT) AS score,
            {_decode_base36(_json_string("link_id"))} AS post_id,
            {_decode_base36(f"nullif({_json_string('parent_id')}, {_json_string('link_id')})")}
                AS parent_comment_id,
            {_json_string("subreddit")} AS subreddit,
            {_decode_base36(_json_string("subreddit_id"))} AS subreddit_id
        FROM {_parse_json_lines("comment_lines")}
        WHERE {_is_optional_string("distinguished", "permalink")} AND (
            {_json_string("parent_id")} = {_json_string("link_id")}
            OR {_decode_base36(_json_string("parent_id"))} IS NOT NULL
        )
    )
    WHERE COLUMNS(* EXCLUDE (distinguished, permalink, parent_comment_id)) IS NOT NULL
)"""

DUMPED_POSTS = f"""(
    FROM (
        SELECT
            line_id,
            file_name,
            {_decode_base36(_json_integer("id", "VARCHAR"))} AS id,
            if({_json_type("title")} = 'MISSING', '', {_json_string("title")}) AS title,
            {_json_string("url")} AS url,
            if({_json_type("selftext")} = 'MISSING', '', replace({_json_string("selftext")}, chr(0), ''))
                AS selftext,
            {_json_string("author")} AS author,
            {_CREATED} AS created,
            try_cast({_zero_if_blank("gilded", _json_integer("gilded"))} AS INT) AS gilded,
            {_json_string("link_flair_text")} AS flair_text,
            {_json_string("permalink")} AS permalink,
            try_cast({_zero_if_blank("score", _json_integer("score"))} AS BIGINT) AS score,
            {_json_boolean("over_18")} AS over_18,
            {_json_boolean("spoiler")} AS spoiler,
            {_json_string("subreddit")} AS subreddit,
            {_decode_base36(_json_string("subreddit_id"))} AS subreddit_id
        FROM {_parse_json_lines("post_lines")}
        WHERE {_is_optional_string("author", "link_flair_text", "subreddit", "subreddit_id")} AND (
            coalesce({_json_string("subreddit_id")}, '') = ''
            OR {_decode_base36(_json_string("subreddit_id"))} IS NOT NULL
        )
    )
    WHERE COLUMNS(* EXCLUDE (author, flair_text, subreddit, subreddit_id)) IS NOT NULL
)"""

LINES_WITH_RECORDS = f"""(
    SELECT 'comments' AS kind, lines.*, id, created, subreddit, score
    FROM comment_lines lines LEFT JOIN {DUMPED_COMMENTS} USING (line_id)
    UNION ALL
    SELECT 'submissions', lines.*, id, created, subreddit, score
    FROM post_lines lines LEFT JOIN {DUMPED_POSTS} USING (line_id)
)"""

TYPED_COMMENTS = f"SELECT * EXCLUDE (line_id, file_name) FROM {DUMPED_COMMENTS}"

TYPED_POSTS = f"SELECT * EXCLUDE (line_id, file_name) FROM {DUMPED_POSTS}"

REJECTED_LINES = f"""
SELECT kind, file_name, line, if(json_valid(line), 'bad_record', 'invalid_json') AS reason
FROM {LINES_WITH_RECORDS} WHERE id IS NULL
"""

FILE_AUDIT = f"""
SELECT
    kind,
    file_name,
    count(*) AS n_lines,
    count(*) - count(id) AS n_rejected,
    count(DISTINCT id) AS n_ids,
    count(*) FILTER ({month("created")} != substr(file_name, 4, 7)) AS n_other_month,
    min(created) AS first_created,
    max(created) AS last_created
FROM {LINES_WITH_RECORDS} GROUP BY ALL
"""

KEY_PROFILE = f"""
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY kind, file_name) AS n_objects
    FROM (
        SELECT 'comments' AS kind, * FROM {_parse_json_lines("comment_lines")}
        UNION ALL
        SELECT 'submissions', * FROM {_parse_json_lines("post_lines")}
    )
    WHERE json_type(j) = 'OBJECT'
), members AS (
    SELECT kind, file_name, n_objects, line_id, key, arg_max(type, id) AS type
    FROM objects, json_each(j) GROUP BY ALL
)
SELECT
    kind,
    file_name,
    key AS json_key,
    CASE WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(*) AS n_lines,
    (n_objects - sum(count(*)) OVER (PARTITION BY kind, file_name, key))::BIGINT AS n_missing
FROM members GROUP BY kind, file_name, key, json_type, n_objects
"""

ORPHANS = f"""
SELECT
    subreddit,
    {month("created")} AS month,
    count(*) AS n_comments,
    count(*) FILTER (no_post) AS n_no_post,
    count(*) FILTER (no_parent) AS n_no_parent,
    count(*) FILTER (no_post AND contains_spoiler) AS n_lost_positives
FROM (
    SELECT
        *,
        post_id NOT IN (SELECT id FROM forum_posts) AS no_post,
        parent_comment_id NOT IN (SELECT id FROM forum_comments) AS no_parent
    FROM {LABELLED_COMMENTS}
)
GROUP BY ALL
"""

MERGED_COMMENTS = f"""
WITH fetched AS (
    SELECT DISTINCT ON (id) * FROM {DUMPED_COMMENTS} ORDER BY id, line_id DESC
), stored AS (
    SELECT DISTINCT ON (id) * FROM {LABELLED_COMMENTS} ORDER BY id, score DESC, text DESC
)
SELECT
    id,
    coalesce(fetched.text, stored.text) AS text,
    coalesce(fetched.score, stored.score) AS score,
    coalesce(fetched.contains_spoiler, stored.contains_spoiler) AS contains_spoiler,
    CASE WHEN stored.id IS NULL THEN 'inserted' WHEN fetched.id IS NULL THEN 'kept'
        ELSE 'updated' END AS action
FROM fetched FULL JOIN stored USING (id)
"""

RESTORED_COMMENTS = f"""
SELECT
    * EXCLUDE (export_name)
    REPLACE (coalesce(contains_spoiler, {has_span("text")}) AS contains_spoiler),
    contains_spoiler IS NULL AS relabelled
FROM {EXPORTS}
"""

OFFERED_DUMPS = r"""
WITH anchors AS (
    SELECT page_id, kind, unnest(regexp_extract_all(
        regexp_replace(html, '(?s)<!--.*?(-->|$)', '', 'g'), '(?i)<a\s[^>]*>'
    )) AS tag
    FROM index_pages
), targets AS (
    SELECT page_id, kind, trim(
        regexp_extract(tag, '(?i)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1), '"'''
    ) AS target
    FROM anchors
)
SELECT kind, target[3:] AS file_name, count(DISTINCT page_id) AS n_pages
FROM targets
WHERE kind = 'comments' AND target LIKE './RC%' OR kind = 'submissions' AND target LIKE './RS%'
GROUP BY ALL
"""

STORED_DUMPS = """
SELECT split_part(file_path, '/', 3) AS kind, split_part(file_path, '/', 4) AS file_name, size_bytes
FROM stored_files WHERE regexp_full_match(file_path, '/dumps/(comments|submissions)/[^/]+')
"""

DUMPS_TO_FETCH = f"""
SELECT kind, file_name FROM ({OFFERED_DUMPS})
WHERE '/dumps/' || kind || '/' || file_name NOT IN (SELECT file_path FROM stored_files)
"""

DUMP_COVERAGE = rf"""
WITH files AS (
    SELECT kind, stored, split_part(file_name[4:], '.', 1) AS period,
        try_cast((period || '-01')[:10] AS DATE) AS first_day
    FROM (
        SELECT kind, file_name, false AS stored FROM ({OFFERED_DUMPS})
        UNION ALL SELECT kind, file_name, true FROM ({STORED_DUMPS}) WHERE size_bytes > 0
    )
    WHERE file_name[:3] = if(kind = 'comments', 'RC_', 'RS_') AND first_day IS NOT NULL
        AND regexp_full_match(file_name[4:], '\d\d\d\d-\d\d(-\d\d)?(\.(bz2|gz|xz|zst))?')
), calendar AS (
    SELECT strftime(unnest(generate_series(
        date_trunc('month', min(first_day)), last_day(max(first_day)), INTERVAL 1 DAY
    )), '%Y-%m-%d') AS day
    FROM files
), days AS (
    SELECT k.kind, day, count(*) FILTER (stored) AS copies, count(period) AS n_files
    FROM calendar CROSS JOIN (VALUES ('comments'), ('submissions')) AS k(kind)
    LEFT JOIN files ON files.kind = k.kind AND starts_with(day, period)
    GROUP BY ALL
)
SELECT kind, day[:7] AS month, count(*)::INT AS n_days,
    (count(*) FILTER (copies > 0))::INT AS n_stored,
    (count(*) FILTER (copies > 1))::INT AS n_doubled,
    (count(*) FILTER (copies = 0 AND n_files > 0))::INT AS n_fetchable
FROM days GROUP BY ALL
"""
