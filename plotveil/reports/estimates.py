"""Single-pass estimates from fixed-size sketches, for sizing a corpus before processing it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotveil.functions.times import utc_month

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

_DISTINCT_COUNT_COLUMNS = {
    "n_authors": "author",
    "n_posts": "post_id",
    "n_texts": "text",
}

_SCORE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_distinct_counts(comments: DataFrame) -> DataFrame:
    """Count rows and estimate distinct authors, posts and texts, per month and overall ('all').

    Overall estimates merge the monthly HyperLogLog sketches, which avoids a second pass.
    """
    # Hash values first, because the sketch ignores empty strings.
    monthly = comments.groupBy(utc_month("created").alias("month")).agg(
        F.count("*").alias("n_comments"),
        *(
            F.hll_sketch_agg(F.xxhash64(column), _HLL_PRECISION).alias(name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        ),
    )
    overall = comments.sparkSession.sql("SELECT 'all' AS month, 0L AS n_comments")
    return (
        monthly.withColumn("month", F.explode(F.array("month", F.lit("all"))))
        .unionByName(overall, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            F.sum("n_comments").alias("n_comments"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            ),
        )
    )


def score_quantiles(comments: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate score quantiles per community and class, within a relative error of `rank_error`."""
    quantiles = F.percentile_approx(
        "score", list(_SCORE_QUANTILES.values()), round(1 / rank_error)
    )
    return comments.groupBy("subreddit", "contains_spoiler").agg(
        F.count("*").alias("n"),
        *(quantiles[i].alias(name) for i, name in enumerate(_SCORE_QUANTILES)),
    )
