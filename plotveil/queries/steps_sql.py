"""DuckDB reference SQL for the `steps` queries."""

from plotveil.queries.ingest_sql import DUMPED_COMMENTS, DUMPED_POSTS
from plotveil.queries.selection_sql import CLEAN_POST_IDS
from plotveil.queries.shared_sql import (
    EXPORTS,
    LABELLED_COMMENTS,
    ALLOWLIST_NAMES,
    month,
    tokens,
)

COMMENTS_BY_LINE = f"SELECT * EXCLUDE (file_name) FROM {DUMPED_COMMENTS}"

POSTS_BY_LINE = f"SELECT * EXCLUDE (file_name) FROM {DUMPED_POSTS}"

DECODED_IDS = f"SELECT line_id, id, post_id, subreddit_id FROM {DUMPED_COMMENTS}"

PARENT_LINKS = f"SELECT line_id, id, parent_comment_id FROM {DUMPED_COMMENTS}"

TEXTS_WITHOUT_NUL = f"SELECT line_id, text FROM {DUMPED_COMMENTS}"

OPTIONAL_POST_FIELDS = (
    f"SELECT line_id, title, gilded, score, over_18, spoiler FROM {DUMPED_POSTS}"
)

CREATION_INSTANTS = f"SELECT id, created FROM {EXPORTS}"

FINGERPRINTS = "SELECT id, md5(text) AS fingerprint FROM forum_comments"

MONTHS = f"SELECT id, {month('created')} AS month FROM forum_comments"

TOKENS = f"SELECT id, {tokens('text')} AS tokens FROM exported_comments"

DUPLICATE_IDS = (
    "SELECT id FROM forum_comments QUALIFY count(*) OVER (PARTITION BY text) > 1"
)

POSITIVES = f"SELECT * FROM {LABELLED_COMMENTS} WHERE contains_spoiler"

IN_ALLOWLISTED_COMMUNITIES = (
    f"SELECT * FROM forum_comments WHERE subreddit IN {ALLOWLIST_NAMES}"
)

WITHOUT_BOTS = "SELECT * FROM forum_comments WHERE author != 'AutoModerator'"

WITHOUT_BARE_LINKS = (
    "SELECT * FROM forum_comments WHERE text[:3] != '()[' OR text[-1] != ']'"
)

UNDISTINGUISHED = "SELECT * FROM forum_comments WHERE distinguished IS NULL"

WITH_MIN_SCORE = "SELECT * FROM forum_comments WHERE score >= 3"

WITHOUT_TOMBSTONES = """
SELECT * FROM forum_comments WHERE text NOT IN ('[deleted]', '[removed]') OR author != '[deleted]'
"""

IN_JUNE_2018 = f"SELECT * FROM forum_comments WHERE {month('created')} = '2018-06'"

WITH_TOKENS = f"SELECT id, text FROM exported_comments WHERE len({tokens('text')}) > 0"

UNFLAGGED_POSTS = "SELECT * FROM forum_posts WHERE NOT spoiler AND NOT over_18"

POSTS_WITHOUT_WARNING = """
SELECT * FROM forum_posts WHERE NOT contains(title, 'Spoiler') AND NOT contains(title, 'spoiler')
"""

UNDER_CLEAN_POSTS = f"SELECT * FROM forum_comments WHERE post_id IN ({CLEAN_POST_IDS})"

UNRENDERED_EXAMPLES = (
    f"SELECT text, contains_spoiler AS spoiler, permalink, created FROM {EXPORTS}"
)
