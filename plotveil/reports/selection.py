"""Reports on what the selection rules filter out and miss. Input comments must be labelled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotveil.functions.ids import content_hash
from plotveil.functions.text import fingerprint
from plotveil.functions.times import utc_date
from plotveil.operators.exact_duplicates import find_duplicate_ids
from plotveil.operators.joins import flag_matching, keep_duplicate_keys
from plotveil.operators.selection import DEFAULT_RULES, DELETED_AUTHOR, SelectionRules

_RULES_FOR_BOTH_CLASSES = ("duplicate", "bot", "unlisted", "post")


def filter_funnel(
    comments: DataFrame,
    post_ids: DataFrame,
    allowlist: DataFrame,
    rules: SelectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Count, per class and rule, the rows that fail it (`n_failing`) and that remain (`n_left`)."""
    quality_checks = rules.quality()
    # Evaluate the text checks first, so that the joins shuffle booleans instead of text.
    row_checks = {"bot": rules.by_person(), **quality_checks}
    checked = comments.withColumns(
        {f"passes_{rule}": check for rule, check in row_checks.items()}
    )
    checked = flag_matching(checked, allowlist, "subreddit", "passes_unlisted")
    posts = post_ids.toDF("post_id")
    checked = flag_matching(checked, posts, "post_id", "passes_post", are_distinct=True)
    checked = flag_matching(
        checked, find_duplicate_ids(comments), "id", "repeated", are_distinct=True
    )
    checked = checked.withColumn("passes_duplicate", ~F.col("repeated"))
    steps = [
        *_funnel_steps("positive", "contains_spoiler", _RULES_FOR_BOTH_CLASSES),
        *_funnel_steps(
            "negative",
            "NOT contains_spoiler",
            (*_RULES_FOR_BOTH_CLASSES, *quality_checks),
        ),
    ]
    return checked.agg(F.array(*steps).alias("steps")).selectExpr("inline(steps)")


def _funnel_steps(
    label: str, class_filter: str, rules: tuple[str, ...]
) -> list[Column]:
    steps, cumulative_filter = [], class_filter
    for step, rule in enumerate(rules, start=1):
        cumulative_filter += f" AND passes_{rule}"
        steps.append(
            F.expr(
                f"struct('{label}' AS label, {step} AS step, '{rule}' AS rule,"
                f" count_if({class_filter} AND NOT passes_{rule}) AS n_failing,"
                f" count_if({cumulative_filter}) AS n_left)"
            )
        )
    return steps


def post_flag_rates(
    comments: DataFrame, posts: DataFrame, rules: SelectionRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the `share` of positive comments per combination of post flags and title warning.

    `title_warning` is 'caught' if the title rule detects a warning, and 'missed' if the title
    mentions spoilers but the rule doesn't match.
    """
    title_warning = (
        F.when(F.bool_or(rules.title_warns()), "caught")
        .when(F.bool_or(F.col("title").rlike("(?i)spoiler")), "missed")
        .otherwise("none")
    )
    post_flags = posts.groupBy(F.col("id").alias("post_id")).agg(
        F.bool_or("spoiler").alias("flagged"),
        F.bool_or("over_18").alias("over_18"),
        title_warning.alias("title_warning"),
    )
    comment_counts = comments.groupBy("post_id").agg(
        F.count("*").alias("n_comments"),
        F.count_if("contains_spoiler").alias("n_positives"),
    )
    return (
        post_flags.join(comment_counts, "post_id", "left")
        .groupBy("flagged", "over_18", "title_warning")
        .agg(
            F.count("*").alias("n_posts"),
            F.zeroifnull(F.sum("n_comments")).alias("n_comments"),
            F.zeroifnull(F.sum("n_positives")).alias("n_positives"),
        )
        .withColumn("share", F.try_divide("n_positives", "n_comments"))
    )


def allowlist_review(comments: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Return deduplicated counts and a `status` for each allowlisted or active subreddit."""
    flagged = flag_matching(
        comments, find_duplicate_ids(comments), "id", "repeated", are_distinct=True
    )
    comment_rows = flagged.selectExpr(
        "subreddit", "false AS listed", "NOT repeated AS kept", "contains_spoiler"
    )
    allowlist_rows = allowlist.selectExpr(
        "subreddit", "true AS listed", "false AS kept", "false"
    )
    status = """CASE
        WHEN NOT listed THEN if(n_positives > 0, 'candidate', 'unlisted')
        WHEN n_positives > 0 THEN 'active'
        WHEN n_comments > 0 THEN 'no_positives'
        ELSE 'no_comments' END"""
    return (
        comment_rows.union(allowlist_rows)
        .groupBy("subreddit")
        .agg(
            F.bool_or("listed").alias("listed"),
            F.count_if("kept").alias("n_comments"),
            F.expr("count_if(kept AND contains_spoiler) AS n_positives"),
        )
        .withColumn("status", F.expr(status))
    )


def duplicate_text_stats(comments: DataFrame) -> DataFrame:
    """Return row, ID, author and subreddit counts and the time range of each duplicated text."""
    hashes = {"text_key": content_hash("text"), "fingerprint": fingerprint("text")}
    return (
        keep_duplicate_keys(comments.withColumns(hashes), "text_key")
        .groupBy("text_key", "fingerprint")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("id").alias("n_ids"),
            F.count_distinct("author").alias("n_authors"),
            F.count_distinct("subreddit").alias("n_communities"),
            F.min("created").alias("first_created"),
            F.max("created").alias("last_created"),
            F.bool_or("contains_spoiler").alias("contains_spoiler"),
        )
        .drop("text_key")
    )


def author_activity(comments: DataFrame) -> DataFrame:
    """Count each author's distinct comments, positives, copied comments, subreddits and days.

    Many copied comments across many subreddits indicate a bot that isn't on the bot list yet.
    """
    keyed = comments.withColumns(
        {"text_key": content_hash("text"), "day": utc_date("created")}
    )
    shared_texts = (
        keyed.groupBy("text_key")
        .agg(F.expr("min(id) != max(id) AS shared"))
        .filter("shared")
    )
    with_author = keyed.filter(F.col("author") != DELETED_AUTHOR)
    return (
        flag_matching(with_author, shared_texts, "text_key", "copied")
        .groupBy("author")
        .agg(
            F.count_distinct("id").alias("n_comments"),
            F.expr("count(DISTINCT id) FILTER (WHERE contains_spoiler) AS n_positives"),
            F.expr("count(DISTINCT id) FILTER (WHERE copied) AS n_copied"),
            F.count_distinct("subreddit").alias("n_communities"),
            F.count_distinct("day").alias("n_days"),
        )
    )
