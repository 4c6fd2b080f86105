"""A bag-of-words naive Bayes classifier that predicts whether a comment contains a spoiler.

Features come only from `plain_text`, so the markup that determines the label cannot leak into them.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotveil.functions.plain_text import plain_text
from plotveil.models.word_odds import (
    TOTALS_SLOT,
    WORD_CHARACTERS,
    SlotCounts,
    count_slots,
    word_slot,
)

DECISION_THRESHOLD = 0.5


def with_features(comments: DataFrame) -> DataFrame:
    """Add `slots`, the model's only input: the distinct hash slots of the plain text's words."""
    words = F.regexp_extract_all(
        F.lower(plain_text("text")), F.lit(f"[{WORD_CHARACTERS}]++"), 0
    )
    return comments.withColumn("slots", F.array_distinct(F.transform(words, word_slot)))


def build_labelled_examples(comments: DataFrame) -> DataFrame:
    """Return the labelled comments with features, renaming `contains_spoiler` to `label`."""
    labelled = comments.filter("contains_spoiler IS NOT NULL")
    return with_features(labelled.withColumnRenamed("contains_spoiler", "label"))


def train(examples: DataFrame, *group_columns: str) -> DataFrame:
    """Train a model on the output of `build_labelled_examples`, optionally one per group.

    `TOTALS_SLOT` holds the number of examples in each class.
    """
    slot = F.explode(F.array_append("slots", TOTALS_SLOT)).alias("slot")
    return count_slots(examples.select(*group_columns, "label", slot), *group_columns)


def probability(model: DataFrame) -> Column:
    """Return the spoiler probability that `model` predicts for rows from `with_features`."""
    counts = SlotCounts.collect(model)
    prior_log_odds = math.log(
        (counts.true[TOTALS_SLOT] + 1) / (counts.false[TOTALS_SLOT] + 1)
    )
    weights = model.sparkSession.sparkContext.broadcast(np.log(counts.word_odds()))

    @F.arrow_udf("double")
    def log_likelihood_ratio(slots: pa.Array) -> pa.Array:
        row_indices = slots.value_parent_indices().to_numpy()
        sums = np.bincount(
            row_indices, weights.value[slots.flatten().to_numpy()], minlength=len(slots)
        )
        return pa.array(sums, pa.float64())

    return 1 / (1 + F.exp(-prior_log_odds - log_likelihood_ratio("slots")))
