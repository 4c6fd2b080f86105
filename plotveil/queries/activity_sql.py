"""DuckDB reference SQL for the exact (non-approximate) queries in `activity`."""

from plotveil.queries.shared_sql import LABELLED_COMMENTS, UNIQUE_COMMENTS, month


def community_activity(comments: str) -> str:
    """Build SQL that counts a subquery's comments and positives per month and community."""
    return f"""
    SELECT {month("created")} AS month, subreddit,
        count(*) AS n_comments, count(*) FILTER (contains_spoiler) AS n_positives
    FROM {comments} GROUP BY ALL
    """


def _top_communities(activity: str) -> str:
    return f"""
    SELECT
        month,
        row_number() OVER (PARTITION BY month ORDER BY n_positives DESC, subreddit)::INT AS rank,
        subreddit,
        n_positives AS n
    FROM {activity} WHERE n_positives > 0 QUALIFY rank <= 5
    """


def leader_cells(activity: str) -> str:
    """Build a subquery of positive counts `n` per month and top `subreddit`.

    All other communities are summed under a null `subreddit`. Months with no positives are omitted.
    """
    return f"""(
        WITH marked AS (FROM {activity} WHERE n_positives > 0),
        leaders AS (SELECT DISTINCT subreddit FROM ({_top_communities("marked")})),
        slots AS (SELECT subreddit AS leader FROM leaders UNION ALL SELECT NULL)
        SELECT month, leader AS subreddit, sum(
            if(coalesce(subreddit = leader, subreddit NOT IN (FROM leaders)), n_positives, 0)
        )::BIGINT AS n
        FROM marked, slots GROUP BY month, leader
    )"""


def _ranking(condition: str) -> str:
    return f"""
    SELECT subreddit, count(*) AS n, row_number() OVER (ORDER BY n DESC, subreddit)::INT AS rank
    FROM {UNIQUE_COMMENTS} WHERE contains_spoiler AND {condition} GROUP BY subreddit
    """


COMMUNITY_ACTIVITY = community_activity(UNIQUE_COMMENTS)

MONTHLY_COUNTS = f"""
SELECT month, sum(n_comments)::BIGINT AS n_comments, sum(n_positives)::BIGINT AS n_positives
FROM ({COMMUNITY_ACTIVITY}) GROUP BY month
"""

TOP_COMMUNITIES = _top_communities(f"({COMMUNITY_ACTIVITY})")

LEADING_COMMUNITIES = f"SELECT DISTINCT subreddit FROM ({TOP_COMMUNITIES})"

WIDE_REPORT_LINES = f"""
WITH cells AS {leader_cells(f"({COMMUNITY_ACTIVITY})")}
SELECT 0 AS line_no,
    concat_ws(',', 'month', string_agg(DISTINCT subreddit, ',' ORDER BY subreddit), 'others')
        AS line
FROM cells
UNION ALL
SELECT row_number() OVER (ORDER BY month)::INT,
    month || '-01 00:00:00,' || string_agg(n, ',' ORDER BY subreddit NULLS LAST)
FROM cells GROUP BY month
"""

RANKING = _ranking("true")

RANKING_IN_JUNE_2018 = _ranking(f"{month('created')} = '2018-06'")

COMMUNITY_COUNTS = f"SELECT subreddit, n FROM ({RANKING})"

SPOILER_TREND = f"""
SELECT
    *,
    n_positives / n_comments AS share,
    sum(n_positives) OVER quarter / sum(n_comments) OVER quarter AS share_3m,
    (sum(n_positives) OVER (PARTITION BY subreddit ORDER BY month))::BIGINT AS positives_to_date
FROM ({COMMUNITY_ACTIVITY})
WINDOW quarter AS (
    PARTITION BY subreddit ORDER BY (month || '-01')::DATE RANGE INTERVAL 2 MONTHS PRECEDING
)
"""

_ANCESTORS = f"""
WITH RECURSIVE nodes AS (
    SELECT id, min(parent_comment_id) AS parent, bool_or(contains_spoiler) AS positive
    FROM {LABELLED_COMMENTS} GROUP BY id
), ancestors AS (
    SELECT id, id AS ancestor, parent, positive, 0 AS hops FROM nodes
    UNION ALL
    SELECT below.id, above.id, above.parent, above.positive, hops + 1
    FROM ancestors below JOIN nodes above ON above.id = below.parent AND above.id < below.ancestor
)
"""

THREAD_DEPTHS = f"""
{_ANCESTORS}
SELECT id, min(ancestor) AS root_id, max(hops) AS depth, bool_or(parent IS NULL) AS complete
FROM ancestors GROUP BY id
"""

REPLIES_TO_SPOILERS = f"""
{_ANCESTORS}
SELECT id, max(ancestor) AS spoiler_id, min(hops) AS hops
FROM ancestors WHERE positive GROUP BY id HAVING min(hops) > 0
"""
