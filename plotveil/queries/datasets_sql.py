"""DuckDB reference SQL for the exact (non-approximate) queries in `datasets`."""

from plotveil.queries.shared_sql import EXPORTS, seeded_random, has_span

RANDOM_SPLIT = f"""CASE
    WHEN {seeded_random(1, "id")} <= 0.7 THEN 'train'
    WHEN {seeded_random(1, "id")} <= 0.8 THEN 'dev'
    ELSE 'test' END"""

EXPORTS_SPLIT_BY_TIME = f"""(
    WITH exports AS {EXPORTS}, timeline AS (
        SELECT list(created ORDER BY created) AS instants, count(*) AS n
        FROM exports WHERE created IS NOT NULL
    ), cuts AS (
        SELECT instants[(7 * n + 9) // 10] AS a, instants[(8 * n + 9) // 10] AS b FROM timeline
    )
    SELECT exports.*,
        CASE WHEN created > b THEN 'test' WHEN created > a THEN 'dev' ELSE 'train' END AS split
    FROM exports, cuts
)"""

RANDOM_SPLITS = f"SELECT id, {RANDOM_SPLIT} AS split FROM exported_comments"

TEMPORAL_SPLITS = f"SELECT id, created, split FROM {EXPORTS_SPLIT_BY_TIME}"

CHRONOLOGICAL_ORDER = f"""
SELECT row_number() OVER (ORDER BY created NULLS FIRST, id) AS seq, id, created FROM {EXPORTS}
"""

LABEL_DRIFT = f"""
SELECT id, export_name, contains_spoiler AS stored_label, CASE
    WHEN NOT contains_spoiler THEN 'unlabelled_markup'
    WHEN {has_span("replace(replace(text, '&gt;', '>'), '&lt;', '<')")} THEN 'escaped_markup'
    ELSE 'no_markup' END AS cause
FROM exported_comments WHERE contains_spoiler != {has_span("text")}
"""

CLASS_PROFILE = """
SELECT
    subreddit,
    contains_spoiler AS spoiler,
    count(*) AS n,
    count(*) FILTER (score < 3) AS n_low_score,
    count(distinguished) AS n_distinguished,
    avg(length(text)) AS mean_chars,
    list_sort(list(score))[(n + 1) // 2] AS median_score,
    list_sort(list(length(text)::INT))[(n + 1) // 2] AS median_chars
FROM exported_comments WHERE contains_spoiler IS NOT NULL GROUP BY subreddit, contains_spoiler
"""

SPLIT_BALANCE = f"""
SELECT
    split,
    subreddit,
    count(*) FILTER (contains_spoiler) AS n_positive,
    count(*) FILTER (NOT contains_spoiler) AS n_negative,
    count(*) FILTER (contains_spoiler IS NULL) AS n_unlabelled,
    min(created) AS first_created,
    max(created) AS last_created,
    bool_or(split = 'train') OVER (PARTITION BY subreddit) AS in_train
FROM {EXPORTS_SPLIT_BY_TIME} GROUP BY split, subreddit
"""
