"""Data quality audits of the raw dumps and the tables loaded from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotveil.functions.json_values import key_types
from plotveil.functions.times import utc_month
from plotveil.operators.joins import (
    drop_matching,
    flag_matching,
    lookup_join,
    union_all,
)
from plotveil.sources.records import RECORD_KINDS
from plotveil.storage import materialize

# Dumps are monthly or daily. Capture groups: prefix, month, and optional day (with leading dash).
_DUMP_NAME = r"\A(R[CS])_(\d{4}-\d\d)(-\d\d)?(?:\.(?:bz2|gz|xz|zst))?\z"


def _explode_covered_days(dumps: DataFrame) -> DataFrame:
    """Explode dumps to one row per covered `day`, skipping files whose prefix doesn't match `kind`."""
    prefix, month, day = (
        F.regexp_extract("file_name", _DUMP_NAME, group) for group in (1, 2, 3)
    )
    expected_prefix = F.coalesce(
        *(F.when(F.col("kind") == kind.name, kind.file_prefix) for kind in RECORD_KINDS)
    )
    start_date = F.concat(month, day).try_cast("date")
    days = F.sequence(
        start_date, F.when(day == "", F.last_day(start_date)).otherwise(start_date)
    )
    return dumps.filter(prefix == expected_prefix).withColumn("day", F.explode(days))


def dump_coverage(available: DataFrame, stored: DataFrame) -> DataFrame:
    """Count days per kind and month that are stored, duplicated, or available but not stored.

    Both gaps and overlaps lose comments, because exact deduplication drops every copy. Empty files
    are ignored. Every month between the first and the last has a row for both kinds.
    """
    dumps = available.selectExpr("kind", "file_name", "0 AS copies").union(
        stored.filter("size_bytes > 0").selectExpr("kind", "file_name", "1")
    )
    days = (
        _explode_covered_days(dumps)
        .groupBy("kind", "day")
        .agg(F.sum("copies").alias("copies"))
    )
    days = materialize(
        days.select("kind", F.trunc("day", "month").alias("start"), "copies")
    )
    months = days.selectExpr(
        "explode(sequence(min(start), max(start), INTERVAL 1 MONTH)) AS start"
    )
    calendar = months.withColumn(
        "kind", F.explode(F.lit([kind.name for kind in RECORD_KINDS]))
    )
    conditions = {
        "n_stored": "copies > 0",
        "n_doubled": "copies > 1",
        "n_fetchable": "copies = 0",
    }
    return (
        days.unionByName(calendar, allowMissingColumns=True)
        .groupBy(
            "kind",
            F.expr("left(string(start), 7) AS month"),
            F.expr("day(last_day(start)) AS n_days"),
        )
        .agg(
            *(
                F.expr(f"int(count_if({condition})) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )


def dump_file_audit(parsed: DataFrame) -> DataFrame:
    """Report lines, rejects, distinct ids, out-of-month records and time range per dump file."""
    file_month = F.substring("file_name", 4, 7)
    is_valid = F.isnull("reason")
    records = parsed.withColumns(
        {name: F.when(is_valid, F.col(name)) for name in ("id", "created")}
    )
    return records.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count("reason").alias("n_rejected"),
        F.count_distinct("id").alias("n_ids"),
        F.count_if(utc_month("created") != file_month).alias("n_other_month"),
        F.min("created").alias("first_created"),
        F.max("created").alias("last_created"),
    )


def dump_key_profile(lines: DataFrame) -> DataFrame:
    """Count lines per file, top-level JSON key and value type, plus objects missing the key."""
    # Append a null-key sentinel entry to each object so the same pass also counts the objects.
    entries = F.concat(key_types("line"), F.array(F.lit(None)))
    counts = materialize(
        lines.select("file_name", F.inline(entries))
        .groupBy("file_name", "json_key", "json_type")
        .agg(F.count("*").alias("n_lines"))
    )
    object_counts = counts.filter("json_key IS NULL").selectExpr(
        "file_name", "n_lines AS n_objects"
    )
    n_with_key = F.sum("n_lines").over(Window.partitionBy("file_name", "json_key"))
    return (
        lookup_join(counts.filter("json_key IS NOT NULL"), object_counts, "file_name")
        .withColumn("n_missing", F.col("n_objects") - n_with_key)
        .drop("n_objects")
    )


def orphan_comments(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Count labelled comments with a missing post or parent comment, per community and month."""
    with_month = comments.withColumn("month", utc_month("created"))
    group_keys = ["subreddit", "month"]
    threads = with_month.groupBy(*group_keys, "post_id").agg(
        F.count("*").alias("n"), F.count_if("contains_spoiler").alias("n_positives")
    )
    threads = flag_matching(
        threads, posts.selectExpr("id AS post_id"), "post_id", "found"
    )
    by_post = threads.selectExpr(
        *group_keys,
        "n AS n_comments",
        "if(found, 0, n) AS n_no_post",
        "0 AS n_no_parent",
        "if(found, 0, n_positives) AS n_lost_positives",
    )
    replies = with_month.selectExpr(*group_keys, "parent_comment_id AS parent").filter(
        "parent IS NOT NULL"
    )
    orphan_replies = drop_matching(
        replies, comments.selectExpr("id AS parent"), "parent"
    )
    counts = union_all(
        [by_post, orphan_replies.selectExpr(*group_keys, "1 AS n_no_parent")],
        allow_missing=True,
    )
    count_columns = [name for name in counts.columns if name not in group_keys]
    return counts.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
