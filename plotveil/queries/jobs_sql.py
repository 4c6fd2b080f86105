"""DuckDB reference SQL for the queries in `jobs`."""

from plotveil.queries.activity_sql import community_activity, leader_cells
from plotveil.queries.datasets_sql import EXPORTS_SPLIT_BY_TIME, RANDOM_SPLIT
from plotveil.queries.ingest_sql import DUMPED_POSTS, TYPED_COMMENTS, TYPED_POSTS
from plotveil.queries.selection_sql import eligible_rows, sampled_negatives
from plotveil.queries.shared_sql import (
    EXPORTS,
    LABELLED_COMMENTS,
    plain_text,
    tagged_text,
    drop_duplicate_texts,
)
from plotveil.queries.similarity_sql import neighbours

_ELIGIBLE = eligible_rows(f"({TYPED_COMMENTS})", DUMPED_POSTS)


def _default_examples(comments: str) -> str:
    return f"""
    SELECT id, {RANDOM_SPLIT} AS split, {plain_text("text")} AS text,
        contains_spoiler AS spoiler, permalink, created
    FROM {comments}
    """


DUPLICATE_IDS = (
    f"SELECT id FROM ({TYPED_COMMENTS}) QUALIFY count(*) OVER (PARTITION BY text) > 1"
)

MONTHLY_REPORTS = f"""
WITH activity AS ({community_activity(drop_duplicate_texts(f"({TYPED_COMMENTS})"))})
SELECT 'total' AS report, month, '' AS subreddit, sum(n_comments)::BIGINT AS n
FROM activity GROUP BY month
UNION ALL
SELECT 'positives', month, '', sum(n_positives)::BIGINT
FROM activity WHERE n_positives > 0 GROUP BY month
UNION ALL
SELECT if(subreddit IS NULL, 'others', 'leader'), month, coalesce(subreddit, ''), n
FROM {leader_cells("activity")}
"""

POSITIVES = f"SELECT * FROM {_ELIGIBLE} WHERE contains_spoiler"

NEGATIVES = f"SELECT * FROM {sampled_negatives(_ELIGIBLE)}"

COLLECTION_SUMMARY = f"""
WITH chosen AS {_ELIGIBLE}
SELECT
    (SELECT count(*) FROM ({DUPLICATE_IDS})) AS n_duplicate_ids,
    count(*) FILTER (report = 'total') AS n_months,
    coalesce(sum(n) FILTER (report = 'total'), 0)::BIGINT AS n_comments,
    coalesce(sum(n) FILTER (report = 'positives'), 0)::BIGINT AS n_marked,
    count(DISTINCT subreddit) FILTER (report = 'leader') AS n_leaders,
    (SELECT count(*) FROM chosen WHERE contains_spoiler) AS n_positives,
    (SELECT count(*) FROM {sampled_negatives("chosen")}) AS n_negatives
FROM ({MONTHLY_REPORTS})
"""

DEFAULT_EXAMPLES = _default_examples(EXPORTS)

TAGGED_TEMPORAL_EXAMPLES = f"""
SELECT id, split, {tagged_text("text")} AS text, contains_spoiler AS spoiler, permalink, created
FROM {EXPORTS_SPLIT_BY_TIME}
"""

DEDUPLICATED_EXAMPLES = (
    f"{DEFAULT_EXAMPLES} WHERE id NOT IN (SELECT id FROM {neighbours(5)})"
)

EXAMPLES_FROM_DUMPS = f"""
WITH chosen AS {_ELIGIBLE}, balanced AS (
    FROM chosen WHERE contains_spoiler UNION ALL FROM {sampled_negatives("chosen")}
)
{_default_examples("balanced")}
"""

CORPUS_CHANGES = f"""
WITH stored AS MATERIALIZED {LABELLED_COMMENTS},
all_comments AS (FROM stored UNION ALL BY NAME {TYPED_COMMENTS}),
all_posts AS (FROM forum_posts UNION ALL BY NAME {TYPED_POSTS}),
either AS (
    SELECT *, 'withdrawn' AS if_alone FROM {eligible_rows("stored", "forum_posts")}
    UNION ALL BY NAME SELECT *, 'added' AS if_alone FROM {eligible_rows("all_comments", "all_posts")}
)
SELECT id, text, post_id, subreddit, created, contains_spoiler,
    if(count(*) = 2, 'kept', min(if_alone)) AS change
FROM either GROUP BY ALL
"""
