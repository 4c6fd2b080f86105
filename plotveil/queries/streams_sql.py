"""DuckDB reference SQL for the final results of the `streams` queries, using static tables."""

from plotveil.queries.ingest_sql import DUMPED_COMMENTS, LINES_WITH_RECORDS
from plotveil.queries.selection_sql import CLEAN_POST_IDS, WITHOUT_DUPLICATE_TEXTS
from plotveil.queries.shared_sql import LABELLED_COMMENTS, ALLOWLIST_NAMES, day, month
from plotveil.queries.similarity_sql import neighbours

INGESTED_RECORDS = f"""
SELECT kind, file_name, id, created, subreddit, score FROM {LINES_WITH_RECORDS} WHERE id IS NOT NULL
"""

MONTHLY_COUNTS = f"""
SELECT {month("created")} AS month,
    count(*) AS n_comments, count(*) FILTER (contains_spoiler) AS n_positives
FROM {DUMPED_COMMENTS} GROUP BY ALL
"""

TOP_COMMUNITIES = f"""
SELECT month, subreddit, count(DISTINCT id) AS n,
    row_number() OVER (PARTITION BY month ORDER BY n DESC, subreddit)::INT AS rank
FROM (SELECT *, {month("created")} AS month FROM {LABELLED_COMMENTS})
WHERE contains_spoiler GROUP BY month, subreddit QUALIFY rank <= 5
"""

SLIDING_WEEKS = f"""
SELECT subreddit, {day("created")} - days_back::INT AS window_start,
    count(*) AS n_comments, count(*) FILTER (contains_spoiler) AS n_positives
FROM {LABELLED_COMMENTS}, range(7) week(days_back) GROUP BY ALL HAVING n_positives > 0
"""

DISTINCT_POSITIVES = f"""
SELECT DISTINCT id, text, post_id, subreddit FROM {LABELLED_COMMENTS}
WHERE contains_spoiler AND author != 'AutoModerator'
    AND subreddit IN {ALLOWLIST_NAMES} AND post_id IN ({CLEAN_POST_IDS})
"""

SPOILER_DELAYS = f"""
SELECT DISTINCT id, post_id, delay // 1000000 AS delay_seconds
FROM (
    SELECT comments.id, post_id, epoch_us(comments.created) - epoch_us(posts.created) AS delay
    FROM {LABELLED_COMMENTS} comments JOIN forum_posts posts ON post_id = posts.id
    WHERE contains_spoiler AND NOT posts.spoiler
)
WHERE delay BETWEEN 0 AND 604800000000
"""

UNIQUE_COMMENTS = (
    f"SELECT id, text, created, subreddit FROM ({WITHOUT_DUPLICATE_TEXTS})"
)

NEIGHBOUR_COUNTS = f"""
SELECT id, count(DISTINCT other) AS n_neighbours, min(other) AS first_neighbour
FROM {neighbours(5)} GROUP BY id
"""
