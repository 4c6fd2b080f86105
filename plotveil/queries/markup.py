"""Queries that extract and render spoiler markup and report on its usage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotveil.functions import example_text, html, plain_text
from plotveil.functions.markdown_html import markdown_to_html
from plotveil.operators.exact_duplicates import drop_all_duplicate_texts
from plotveil.operators.labels import explode_spans, with_span_measures
from plotveil.reports import markup
from plotveil.sources.records import COMMENTS, POSTS
from plotveil.sources.snapshot import Snapshot

_KEPT_TAGS = ("p", "a", "em")
_DROPPED_TAGS = ("em", "span")


def _render_exports(spark: SparkSession, folder: str, rendering: Column) -> DataFrame:
    return Snapshot(spark, folder).exports(spread=True).select("id", rendering)


def _fragments(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).table("comment_html", spread=True)


def spoiler_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each spoiler span in the stored comments with its notation, hidden text and topic."""
    spans = explode_spans(Snapshot(spark, folder).comments())
    return spans.select("id", "pos", "notation", "hidden", "topic")


def label_spoilers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the spoiler label and span metrics for each stored comment and post body."""
    snapshot = Snapshot(spark, folder)
    comments = snapshot.comments().select(
        F.lit(COMMENTS.name).alias("kind"), "id", "text"
    )
    posts = snapshot.posts().select(F.lit(POSTS.name), "id", "selftext")
    return with_span_measures(comments.union(posts)).drop("text")


def render_html(spark: SparkSession, folder: str) -> DataFrame:
    """Render each exported comment as an HTML fragment, including spoiler spans and superscript."""
    return _render_exports(spark, folder, markdown_to_html("text").alias("html"))


def render_plain_text(spark: SparkSession, folder: str) -> DataFrame:
    """Render each exported comment as plain text, keeping spoiler text but removing its markup."""
    return _render_exports(spark, folder, plain_text.plain_text("text").alias("text"))


def render_token_text(spark: SparkSession, folder: str) -> DataFrame:
    """Render each exported comment as plain text with spoiler tags around the hidden text."""
    return _render_exports(spark, folder, plain_text.tagged_text("text").alias("text"))


def token_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize the exported comments and flag the tokens that fall within a spoiler span."""
    tokens = F.posexplode(plain_text.labelled_tokens("text")).alias("pos", "labelled")
    return _render_exports(spark, folder, tokens).select("id", "pos", "labelled.*")


def tag_spoilers(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the spoiler spans in the rendered HTML to spoiler tags."""
    return _fragments(spark, folder).withColumn(
        "html", html.tag_spoilers(F.col("html"))
    )


def unwrap_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return two HTML variants: one without `em` and `span` tags, one with only `p` and `a`."""
    return _fragments(spark, folder).select(
        "id",
        html.strip_tags("html", _DROPPED_TAGS).alias("without_dropped"),
        html.strip_tags("html", _DROPPED_TAGS, _KEPT_TAGS).alias("only_kept"),
    )


def html_example_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the rendered HTML to example text for every text mode and label level."""
    variants = [
        F.struct(
            F.lit(text_mode).alias("text_mode"),
            F.lit(label_level).alias("classify"),
            example_text.from_tagged_html(F.col("html"), text_mode, label_level).alias(
                "text"
            ),
        )
        for text_mode in example_text.TEXT_MODES
        for label_level in example_text.LABEL_LEVELS
    ]
    return tag_spoilers(spark, folder).select("id", F.inline(F.array(*variants)))


def notation_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly usage statistics for each spoiler notation."""
    return markup.notation_trend(Snapshot(spark, folder).comments())


def top_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent spoiler topics in each community."""
    return markup.top_topics(Snapshot(spark, folder).comments())


def spoiler_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Score each term's association with spoiler text, after dropping duplicate comments."""
    return markup.hidden_terms(
        drop_all_duplicate_texts(Snapshot(spark, folder).comments(spread=True))
    )
