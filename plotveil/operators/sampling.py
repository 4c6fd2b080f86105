"""Stratified sampling of negatives to match the number of positives in each community.

Without this balance, a model could infer the label from a community's vocabulary. Every function
takes the eligible comments of both classes. Random draws are derived from hashes of `id` and
`text`, so samples are reproducible across runs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotveil.functions.ids import deterministic_uniform
from plotveil.operators.joins import lookup_join
from plotveil.operators.selection import select_negatives
from plotveil.storage import materialize

SAMPLE_SEED = 42

# Exact sampling splits a community's draws into this many equal-width buckets and sorts only one.
_SAMPLING_BUCKETS = 16_384


def build_sampling_plan(eligible: DataFrame) -> DataFrame:
    """Return `n_pos`, `n_neg`, sampling `fraction` and `shortfall` per community with positives."""
    counts = eligible.groupBy("subreddit").agg(
        F.count_if("contains_spoiler").alias("n_pos"),
        F.count_if(~F.col("contains_spoiler")).alias("n_neg"),
    )
    return counts.filter("n_pos > 0").selectExpr(
        "*", "n_pos / greatest(n_pos, n_neg) AS fraction", "n_pos > n_neg AS shortfall"
    )


def sample_negatives(
    eligible: DataFrame, plan: DataFrame, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Bernoulli-sample negatives at each community's `fraction`, balancing classes on average."""
    negatives = lookup_join(
        select_negatives(eligible), plan.select("subreddit", "fraction"), "subreddit"
    )
    return negatives.filter(
        deterministic_uniform(seed, "id", "text") < F.col("fraction")
    ).drop("fraction")


def sample_negatives_exactly(
    eligible: DataFrame,
    plan: DataFrame,
    seed: int = SAMPLE_SEED,
    slices: int = _SAMPLING_BUCKETS,
) -> DataFrame:
    """Return the `n_pos` negatives with the lowest draws per community, or all if it has fewer.

    A histogram of the draws identifies the buckets that fit entirely within the quota. Only the
    boundary bucket is ranked, so no task has to sort a large community.
    """
    negatives = select_negatives(eligible).withColumn(
        "draw", deterministic_uniform(seed, "id", "text")
    )
    negatives = negatives.withColumn("slice", F.floor(F.col("draw") * slices))
    bucket_keys = ["subreddit", "slice"]

    histogram = lookup_join(
        negatives.groupBy(*bucket_keys).count(),
        plan.select("subreddit", "n_pos"),
        "subreddit",
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("subreddit").orderBy("slice")
    )
    quotas = histogram.withColumn(
        "quota", F.col("n_pos") - cumulative_count + F.col("count")
    )
    quotas = quotas.filter("quota > 0").selectExpr(
        *bucket_keys, "quota", "quota >= count AS whole"
    )

    candidates = lookup_join(negatives, materialize(quotas), bucket_keys)
    rank = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("draw", "id", "text")
    )
    boundary_sample = (
        candidates.filter("NOT whole")
        .withColumn("place", rank)
        .filter("place <= quota")
    )
    return (
        candidates.filter("whole")
        .select(*eligible.columns)
        .union(boundary_sample.select(*eligible.columns))
    )
