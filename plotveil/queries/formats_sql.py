"""DuckDB reference SQL for the round-trip queries in `formats`."""

from plotveil.queries.activity_sql import community_activity, leader_cells
from plotveil.queries.ingest_sql import DUMPED_COMMENTS, DUMPED_POSTS
from plotveil.queries.jobs_sql import DEFAULT_EXAMPLES
from plotveil.queries.shared_sql import (
    EXPORTS,
    LABELLED_COMMENTS,
    ALLOWLIST_NAMES,
    month,
)

COMMENTS_BY_FILE = f"SELECT * EXCLUDE (line_id) FROM {DUMPED_COMMENTS}"

LISTED_COMMUNITIES = f"SELECT name AS subreddit FROM {ALLOWLIST_NAMES}"

POSTS_BY_FILE = f"SELECT * EXCLUDE (line_id) FROM {DUMPED_POSTS}"

MERGED_EXPORTS = f"SELECT * EXCLUDE (export_name) FROM {EXPORTS}"

EXPORTS_WITHOUT_ROLE = f"SELECT * EXCLUDE (export_name, distinguished) FROM {EXPORTS}"

COMMENTS_WITH_LABEL = f"SELECT * FROM {LABELLED_COMMENTS}"

MONTHLY_TOTALS = (
    f"SELECT {month('created')} AS month, count(*) AS n FROM forum_comments GROUP BY 1"
)

LEADER_COUNTS = f"""
SELECT month, list(n ORDER BY subreddit NULLS LAST) AS counts
FROM {leader_cells(f"({community_activity(LABELLED_COMMENTS)})")} GROUP BY month
"""

SPLIT_EXAMPLES = f"SELECT * EXCLUDE (id) FROM ({DEFAULT_EXAMPLES})"
