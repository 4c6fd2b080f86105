"""Filtering rules that select comments for the corpus.

A *positive* is a comment with spoiler markup. A *negative* has none, and is assumed spoiler-free
only where authors had reason to mark spoilers: in allowlisted communities, under posts that have
no spoiler warning of their own. The quality rules apply to negatives only.
"""

import functools
import operator
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotveil.operators.joins import drop_matching, keep_matching

# Placeholders that the forum shows for the author and text of a removed comment.
DELETED_AUTHOR = "[deleted]"
TOMBSTONE_TEXTS = ("[deleted]", "[removed]")


@dataclass(frozen=True)
class SelectionRules:
    """Configurable settings for comment selection."""

    bots: tuple[str, ...] = ("AutoModerator",)
    min_score: int = 3
    # Regex for spoiler warnings in titles; use "(?i)spoiler" for a case-insensitive match.
    title_warning: str = "[Ss]poiler"
    # LIKE pattern for texts that consist only of a link.
    link_only: str = "()[%]"

    def by_person(self) -> Column:
        """Return whether a comment's author is not a known bot."""
        return ~F.col("author").isin(list(self.bots))

    def title_warns(self) -> Column:
        """Return whether a post's title contains a spoiler warning."""
        return F.col("title").rlike(self.title_warning)

    def quality(self) -> dict[str, Column]:
        """Return the quality predicates that a negative must satisfy, keyed by rule name."""
        is_tombstone = F.col("text").isin(*TOMBSTONE_TEXTS) & (
            F.col("author") == DELETED_AUTHOR
        )
        return {
            "link_only": ~F.col("text").like(self.link_only),
            "distinguished": F.isnull("distinguished"),
            "score": F.col("score") >= self.min_score,
            "tombstone": ~is_tombstone,
        }


DEFAULT_RULES = SelectionRules()


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical AND."""
    return functools.reduce(operator.and_, conditions)


def post_is_unflagged() -> Column:
    """Return whether a post is flagged neither as a spoiler nor as adult content."""
    return ~F.col("spoiler") & ~F.col("over_18")


def filter_allowed_communities(df: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Return the comments or posts whose `subreddit` is on the allowlist (case-sensitive)."""
    allowed_names = allowlist.select(F.col("subreddit").alias("listed_name"))
    return df.join(allowed_names, F.expr("subreddit = listed_name"), "left_semi")


def select_clean_post_ids(
    posts: DataFrame, allowlist: DataFrame, rules: SelectionRules = DEFAULT_RULES
) -> DataFrame:
    """Return distinct `id`s of posts in allowlisted communities with no flag or title warning."""
    clean_posts = posts.filter(post_is_unflagged() & ~rules.title_warns())
    return filter_allowed_communities(clean_posts, allowlist).select("id").distinct()


def filter_by_post_ids(comments: DataFrame, post_ids: DataFrame) -> DataFrame:
    """Return the comments whose post is in `post_ids`; duplicate post ids cause no fan-out."""
    return keep_matching(
        comments, post_ids.select(F.col("id").alias("post_id")), "post_id"
    )


def select_candidates(
    comments: DataFrame, allowlist: DataFrame, rules: SelectionRules = DEFAULT_RULES
) -> DataFrame:
    """Filter labelled comments by the rules for their class that do not require a shuffle."""
    passes_quality = F.col("contains_spoiler") | all_of(rules.quality().values())
    return keep_matching(
        comments.filter(rules.by_person() & passes_quality), allowlist, "subreddit"
    )


def select_eligible_comments(
    comments: DataFrame,
    duplicate_ids: DataFrame,
    post_ids: DataFrame,
    allowlist: DataFrame,
    rules: SelectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the labelled comments of both classes that pass every rule for their class.

    `duplicate_ids` must be distinct and computed over all comments, since duplicates outside the
    allowlist also count. They are removed after the allowlist filter to reduce the shuffle size.
    """
    candidates = select_candidates(comments, allowlist, rules)
    return filter_by_post_ids(
        drop_matching(candidates, duplicate_ids, "id", are_distinct=True), post_ids
    )


def positives(comments: DataFrame) -> DataFrame:
    """Return the comments labelled as containing a spoiler."""
    return comments.filter("contains_spoiler")


def select_negatives(comments: DataFrame) -> DataFrame:
    """Return the comments labelled as spoiler-free."""
    return comments.filter("NOT contains_spoiler")
