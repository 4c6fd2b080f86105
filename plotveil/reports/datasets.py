"""Checks of exported comments for label errors, label leakage and imbalanced splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotveil.functions.spoilers import has_span, unescape_brackets
from plotveil.operators.near_duplicates import count_neighbours_by_threshold
from plotveil.operators.quantiles import group_medians
from plotveil.operators.selection import DEFAULT_RULES, SelectionRules
from plotveil.operators.similarity.token_sets import Corpus


def label_drift(exported: DataFrame) -> DataFrame:
    """Return rows whose stored label disagrees with their markup, with the likely `cause`."""
    stored_label = F.col("contains_spoiler")
    cause = (
        F.when(~stored_label, "unlabelled_markup")
        .when(has_span(unescape_brackets("text")), "escaped_markup")
        .otherwise("no_markup")
    )
    mismatched = exported.filter(stored_label != has_span("text"))
    return mismatched.select(
        "id", "export_name", stored_label.alias("stored_label"), cause.alias("cause")
    )


def class_profile(
    exported: DataFrame, rules: SelectionRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize scores and text lengths per community and class.

    Only negatives are filtered by score and role, so a low score or an official role leaks the label.
    """
    group_keys = ["subreddit", "spoiler"]
    labelled = exported.filter("contains_spoiler IS NOT NULL").selectExpr(
        "*", "contains_spoiler AS spoiler", "length(text) AS chars"
    )
    counts = labelled.groupBy(*group_keys).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("score") < rules.min_score).alias("n_low_score"),
        F.count("distinguished").alias("n_distinguished"),
        F.avg("chars").alias("mean_chars"),
    )
    return counts.join(
        group_medians(labelled, group_keys, ["score", "chars"]), group_keys
    )


def split_balance(split_rows: DataFrame) -> DataFrame:
    """Report class counts, time range and presence in the training set per split and community."""
    balance = split_rows.groupBy("split", "subreddit").agg(
        F.expr("count_if(contains_spoiler) AS n_positive"),
        F.expr("count_if(NOT contains_spoiler) AS n_negative"),
        F.expr("count_if(contains_spoiler IS NULL) AS n_unlabelled"),
        F.min("created").alias("first_created"),
        F.max("created").alias("last_created"),
    )
    in_train = F.bool_or(F.col("split") == "train").over(
        Window.partitionBy("subreddit")
    )
    return balance.withColumn("in_train", in_train)


def near_duplicate_costs(
    exported: DataFrame, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Count near-duplicate pairs per threshold, and the ids, rows and positives removal would drop."""
    counts_by_id = exported.groupBy("id").agg(
        F.count("*").alias("n_rows"),
        F.count_if("contains_spoiler").alias("n_positive_rows"),
    )
    affected = count_neighbours_by_threshold(Corpus.of(exported), threshold_pcts).join(
        counts_by_id, "id"
    )
    thresholds = exported.sparkSession.tvf.explode(F.lit(list(threshold_pcts))).toDF(
        "threshold_pct"
    )
    return (
        affected.unionByName(thresholds, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(
            F.expr("zeroifnull(sum(n_neighbours)) DIV 2 AS n_pairs"),
            F.count("id").alias("n_ids"),
            F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
            F.zeroifnull(F.sum("n_positive_rows")).alias("n_positive_rows"),
        )
    )
