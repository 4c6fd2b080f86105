"""DuckDB reference SQL for the queries in `selection`."""

from plotveil.queries.shared_sql import (
    LABELLED_COMMENTS,
    ALLOWLIST_NAMES,
    UNIQUE_COMMENTS,
    day,
    seeded_random,
    drop_duplicate_texts,
)


def _clean_post_ids(posts: str) -> str:
    return f"""
    SELECT DISTINCT id FROM {posts}
    WHERE NOT spoiler AND NOT over_18 AND subreddit IN {ALLOWLIST_NAMES}
        AND NOT contains(title, 'Spoiler') AND NOT contains(title, 'spoiler')
    """


_LINK_ONLY = "(starts_with(text, '()[') AND ends_with(text, ']'))"
_TOMBSTONE = "(text IN ('[deleted]', '[removed]') AND author = '[deleted]')"


def eligible_rows(comments: str, posts: str) -> str:
    """Build a subquery of the labelled comments that pass every filter for their class."""
    return f"""(
        FROM {drop_duplicate_texts(comments)}
        WHERE author != 'AutoModerator' AND subreddit IN {ALLOWLIST_NAMES}
            AND post_id IN ({_clean_post_ids(posts)})
            AND (contains_spoiler
                OR NOT {_LINK_ONLY} AND distinguished IS NULL AND score >= 3 AND NOT {_TOMBSTONE})
    )"""


def sampled_negatives(eligible_comments: str) -> str:
    """Build a subquery that samples negatives at each community's positive-to-negative ratio."""
    return f"""(
        FROM {eligible_comments} WINDOW community AS (PARTITION BY subreddit)
        QUALIFY NOT contains_spoiler AND {seeded_random(42, "id", "text")}
            < count_if(contains_spoiler) OVER community
                / count_if(NOT contains_spoiler) OVER community
    )"""


_ELIGIBLE = eligible_rows(LABELLED_COMMENTS, "forum_posts")

WITHOUT_DUPLICATE_TEXTS = f"SELECT * FROM {drop_duplicate_texts('forum_comments')}"

FIRST_OCCURRENCES = """
SELECT text, id, created, count(*) OVER (PARTITION BY text) AS n_copies
FROM forum_comments QUALIFY row_number() OVER (PARTITION BY text ORDER BY id, created) = 1
"""

CLEAN_POST_IDS = _clean_post_ids("forum_posts")

NEGATIVE_POOL = f"""
SELECT id, text, author, score, post_id, subreddit FROM {_ELIGIBLE} WHERE NOT contains_spoiler
"""

SAMPLING_PLAN = f"""
SELECT
    subreddit,
    count(*) FILTER (contains_spoiler) AS n_pos,
    count(*) FILTER (NOT contains_spoiler) AS n_neg,
    if(n_pos > n_neg, 1, n_pos / n_neg) AS fraction,
    n_pos > n_neg AS shortfall
FROM {_ELIGIBLE} GROUP BY subreddit HAVING n_pos > 0
"""

BALANCED_SAMPLE = (
    f"SELECT id, text, subreddit, created, score FROM {sampled_negatives(_ELIGIBLE)}"
)

EXACTLY_BALANCED_SAMPLE = f"""
SELECT id, text, subreddit, created, score FROM {_ELIGIBLE}
QUALIFY NOT contains_spoiler
    AND row_number() OVER (
        PARTITION BY subreddit, contains_spoiler ORDER BY {seeded_random(42, "id", "text")}
    ) <= count_if(contains_spoiler) OVER (PARTITION BY subreddit)
"""

FILTER_FUNNEL = f"""
WITH checked AS (
    SELECT
        if(contains_spoiler, 'positive', 'negative') AS label,
        [
            id NOT IN (SELECT id FROM ({WITHOUT_DUPLICATE_TEXTS})),
            author = 'AutoModerator',
            subreddit NOT IN {ALLOWLIST_NAMES},
            post_id NOT IN ({CLEAN_POST_IDS}),
            {_LINK_ONLY},
            distinguished IS NOT NULL,
            score < 3,
            {_TOMBSTONE}
        ] AS fails
    FROM {LABELLED_COMMENTS}
), steps AS (
    FROM (VALUES ('positive'), ('negative')) labels(label), (VALUES
        (1, 'duplicate'), (2, 'bot'), (3, 'unlisted'), (4, 'post'),
        (5, 'link_only'), (6, 'distinguished'), (7, 'score'), (8, 'tombstone')
    ) rules(step, rule)
    WHERE label = 'negative' OR step <= 4
)
SELECT
    label,
    step,
    rule,
    count(*) FILTER (fails[step]) AS n_failing,
    count(*) FILTER (NOT list_contains(fails[:step], true)) AS n_left
FROM steps LEFT JOIN checked USING (label) GROUP BY ALL
"""

_CONTRIBUTIONS = f"""
SELECT
    subreddit,
    bool_or(subreddit IN {ALLOWLIST_NAMES}) AS listed,
    count(id) AS n_comments,
    count(*) FILTER (contains_spoiler) AS n_positives
FROM (SELECT subreddit FROM forum_comments UNION FROM {ALLOWLIST_NAMES})
    LEFT JOIN {UNIQUE_COMMENTS} USING (subreddit)
GROUP BY subreddit
"""

ALLOWLIST_STATUS = f"""
SELECT *, CASE
    WHEN listed AND n_positives > 0 THEN 'active'
    WHEN listed AND n_comments > 0 THEN 'no_positives'
    WHEN listed THEN 'no_comments'
    WHEN n_positives > 0 THEN 'candidate'
    ELSE 'unlisted' END AS status
FROM ({_CONTRIBUTIONS})
"""

POST_FLAG_RATES = f"""
WITH posts AS (
    SELECT
        id AS post_id,
        bool_or(spoiler) AS flagged,
        bool_or(over_18) AS over_18,
        CASE WHEN bool_or(regexp_matches(title, 'Spoiler|spoiler')) THEN 'caught'
            WHEN bool_or(contains(translate(title, 'SPOILER', 'spoiler'), 'spoiler')) THEN 'missed'
            ELSE 'none' END AS title_warning
    FROM forum_posts GROUP BY id
)
SELECT
    flagged,
    over_18,
    title_warning,
    count(DISTINCT post_id) AS n_posts,
    count(id) AS n_comments,
    count(*) FILTER (contains_spoiler) AS n_positives,
    n_positives / nullif(n_comments, 0) AS share
FROM posts LEFT JOIN {LABELLED_COMMENTS} USING (post_id)
GROUP BY flagged, over_18, title_warning
"""

DUPLICATE_TEXTS = f"""
SELECT
    md5(text) AS fingerprint,
    count(*) AS n_rows,
    count(DISTINCT id) AS n_ids,
    count(DISTINCT author) AS n_authors,
    count(DISTINCT subreddit) AS n_communities,
    min(created) AS first_created,
    max(created) AS last_created,
    contains_spoiler
FROM {LABELLED_COMMENTS} GROUP BY text, contains_spoiler HAVING count(*) > 1
"""

AUTHOR_ACTIVITY = f"""
SELECT
    author,
    count(DISTINCT id) AS n_comments,
    count(DISTINCT id) FILTER (contains_spoiler) AS n_positives,
    count(DISTINCT id) FILTER (n_ids > 1) AS n_copied,
    count(DISTINCT subreddit) AS n_communities,
    count(DISTINCT {day("created")}) AS n_days
FROM (SELECT *, count(DISTINCT id) OVER (PARTITION BY text) AS n_ids FROM {LABELLED_COMMENTS})
WHERE author != '[deleted]' GROUP BY author
"""
