"""Reports on spoiler markup usage: notations, topics and the terms inside spoilers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotveil.functions import spoilers
from plotveil.functions.text import tokenize_text, trim_white_space
from plotveil.functions.times import utc_month
from plotveil.operators.labels import explode_spans
from plotveil.operators.ordering import top_n_per_group
from plotveil.storage import materialize


def notation_trend(comments: DataFrame) -> DataFrame:
    """Report span and comment counts, span `share` and mean spoiler length per month and notation."""
    with_spans = comments.select(
        utc_month("created").alias("month"), spoilers.spans("text").alias("spans")
    )
    per_comment = with_spans.selectExpr(
        "month", "spans", "explode_outer(array_distinct(spans.notation)) AS notation"
    ).selectExpr(
        "month",
        "notation",
        "filter(spans, s -> s.notation = notation).hidden AS hidden",
    )
    usage = (
        per_comment.filter("notation IS NOT NULL")
        .groupBy("month", "notation")
        .agg(
            F.sum(F.size("hidden")).alias("n_spans"),
            F.count("*").alias("n_comments"),
            F.sum(F.length(F.array_join("hidden", ""))).alias("n_chars"),
        )
    )
    share = F.col("n_spans") / F.sum("n_spans").over(Window.partitionBy("month"))
    mean_chars = F.col("n_chars") / F.col("n_spans")
    return usage.withColumns({"share": share, "mean_chars": mean_chars}).drop("n_chars")


def top_topics(comments: DataFrame, n: int = 5) -> DataFrame:
    """Return each community's top `n` topics by comment count, after trimming and lowercasing."""
    normalized_topic = F.lower(trim_white_space("topic"))
    topic_spans = (
        explode_spans(comments)
        .withColumn("topic", normalized_topic)
        .filter("topic != ''")
    )
    topics = topic_spans.groupBy("subreddit", "topic").agg(
        F.count_distinct("id").alias("n_comments"), F.min("created").alias("first_used")
    )
    ranked = top_n_per_group(topics, "subreddit", F.desc("n_comments"), "topic", n=n)
    return ranked.select("subreddit", "rank", "topic", "n_comments", "first_used")


def hidden_terms(comments: DataFrame) -> DataFrame:
    """Compute each spoiler term's frequency `ratio` in spoiler spans versus unmarked comments.

    Both frequencies use add-one (Laplace) smoothing to keep ratios finite for rare terms.
    """
    extracted = comments.select(
        "text", spoilers.extract_spoiler_texts("text").alias("hidden_texts")
    )
    has_spoiler = F.size("hidden_texts") > 0
    source_text = F.when(has_spoiler, F.array_join("hidden_texts", " ")).otherwise(
        F.col("text")
    )
    counts = materialize(
        extracted.select(
            has_spoiler.alias("hidden"),
            F.explode(tokenize_text(source_text)).alias("term"),
        )
        .groupBy("term")
        .agg(
            F.expr("count_if(hidden) AS n_hidden"),
            F.expr("count_if(NOT hidden) AS n_plain"),
        )
    )

    def smoothed_frequency(count_column: str) -> Column:
        return (F.col(count_column) + 1) / counts.selectExpr(
            f"sum({count_column} + 1)"
        ).scalar()

    ratio = smoothed_frequency("n_hidden") / smoothed_frequency("n_plain")
    return counts.filter("n_hidden > 0").withColumn("ratio", ratio)
