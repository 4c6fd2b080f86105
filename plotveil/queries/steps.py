"""Queries that run individual pipeline steps in isolation on a full table, for inspection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotveil.functions import example_text, text
from plotveil.functions.times import in_month, utc_month
from plotveil.operators import exact_duplicates, selection
from plotveil.operators.selection import DEFAULT_RULES
from plotveil.plans.dataset import example_columns
from plotveil.sources.records import (
    COMMENTS,
    POSTS,
    RecordKind,
    select_valid_records,
    parse_lines,
)
from plotveil.sources.snapshot import Snapshot


def _records(
    spark: SparkSession, folder: str, kind: RecordKind, *columns: str
) -> DataFrame:
    parsed = parse_lines(Snapshot(spark, folder).dump_lines(kind), kind)
    return select_valid_records(parsed, kind, "line_id").select(
        "line_id", *(columns or kind.schema.names)
    )


def _filter_comments(spark: SparkSession, folder: str, condition: Column) -> DataFrame:
    return Snapshot(spark, folder).comments().filter(condition)


def normalize_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each valid dump line into a typed comment record."""
    return _records(spark, folder, COMMENTS)


def normalize_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each valid dump line into a typed post record."""
    return _records(spark, folder, POSTS)


def decode_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the numeric comment, post and community ids of each raw comment."""
    return _records(spark, folder, COMMENTS, "id", "post_id", "subreddit_id")


def parent_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw comment's parent comment id, or null for top-level comments."""
    return _records(spark, folder, COMMENTS, "id", "parent_comment_id")


def strip_nul(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw comment's text with NUL (U+0000) characters removed."""
    return _records(spark, folder, COMMENTS, "text")


def json_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each raw post's optional fields, using defaults for missing values."""
    return _records(
        spark, folder, POSTS, "title", "gilded", "score", "over_18", "spoiler"
    )


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each exported comment's creation timestamp; malformed values become null."""
    return Snapshot(spark, folder).exports().select("id", "created")


def text_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fingerprint that reports use to identify each stored comment's text."""
    comments = Snapshot(spark, folder).comments()
    return comments.select("id", text.fingerprint("text").alias("fingerprint"))


def month_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Return the UTC creation month of each stored comment."""
    return (
        Snapshot(spark, folder)
        .comments()
        .select("id", utc_month("created").alias("month"))
    )


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each exported comment."""
    exports = Snapshot(spark, folder).exports(spread=True)
    return exports.select("id", text.tokenize_text("text").alias("tokens"))


def duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the id of every stored comment whose text is duplicated."""
    return exact_duplicates.duplicate_ids(Snapshot(spark, folder).comments())


def filter_label(spark: SparkSession, folder: str) -> DataFrame:
    """Keep stored comments that contain spoiler markup."""
    return selection.positives(Snapshot(spark, folder).labelled_comments())


def filter_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    """Keep stored comments from allowlisted communities."""
    snapshot = Snapshot(spark, folder)
    return selection.filter_allowed_communities(
        snapshot.comments(), snapshot.allowlist()
    )


def filter_bots(spark: SparkSession, folder: str) -> DataFrame:
    """Exclude stored comments written by known bots."""
    return _filter_comments(spark, folder, DEFAULT_RULES.by_person())


def filter_link_only(spark: SparkSession, folder: str) -> DataFrame:
    """Exclude stored comments that contain only a link."""
    return _filter_comments(spark, folder, DEFAULT_RULES.quality()["link_only"])


def filter_undistinguished(spark: SparkSession, folder: str) -> DataFrame:
    """Exclude stored comments that are distinguished (posted in an official role)."""
    return _filter_comments(spark, folder, DEFAULT_RULES.quality()["distinguished"])


def filter_min_score(spark: SparkSession, folder: str) -> DataFrame:
    """Keep stored comments that meet the minimum score for negative examples."""
    return _filter_comments(spark, folder, DEFAULT_RULES.quality()["score"])


def filter_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """Exclude tombstones (placeholders for deleted comments) from the stored comments."""
    return _filter_comments(spark, folder, DEFAULT_RULES.quality()["tombstone"])


def filter_month(spark: SparkSession, folder: str, month: str = "2018-06") -> DataFrame:
    """Keep stored comments created in the given `YYYY-MM` month."""
    return _filter_comments(spark, folder, in_month(F.col("created"), month))


def filter_nonempty_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Keep exported comments with at least one token, as near-duplicate detection requires."""
    return (
        Snapshot(spark, folder)
        .exports()
        .filter(text.has_tokens("text"))
        .select("id", "text")
    )


def filter_post_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Exclude stored posts flagged as spoilers or adult content."""
    return Snapshot(spark, folder).posts().filter(selection.post_is_unflagged())


def filter_title_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Exclude stored posts with a spoiler warning in the title."""
    return Snapshot(spark, folder).posts().filter(~DEFAULT_RULES.title_warns())


def join_clean_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep stored comments on posts in allowlisted communities with no flag or title warning."""
    snapshot = Snapshot(spark, folder)
    post_ids = selection.select_clean_post_ids(snapshot.posts(), snapshot.allowlist())
    return selection.filter_by_post_ids(snapshot.comments(), post_ids)


def project_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Project exported comments to the example schema without rendering their text."""
    return Snapshot(spark, folder).exports().select(*example_columns(F.col("text")))


def render_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Render each exported comment in all four modes, as `<text_mode>_<label_level>` columns."""
    rendered_columns = [
        example_text.from_markdown("text", text_mode, level).alias(
            f"{text_mode}_{level}"
        )
        for text_mode in example_text.TEXT_MODES
        for level in example_text.LABEL_LEVELS
    ]
    return Snapshot(spark, folder).exports(spread=True).select("id", *rendered_columns)
