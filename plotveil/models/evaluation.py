"""Evaluate the spoiler detector on held-out examples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotveil.models import detector
from plotveil.operators.joins import lookup_join, union_all
from plotveil.operators.ordering import number_rows
from plotveil.storage import materialize

N_FOLDS = 3


def predict_test_split(comments: DataFrame) -> DataFrame:
    """Train on the 'train' split and return `probability` and `predicted` for the 'test' split."""
    examples = detector.build_labelled_examples(comments)
    probability = detector.probability(
        detector.train(examples.filter("split = 'train'"))
    )
    held_out = examples.filter("split = 'test'")
    scored = held_out.select("id", "label", probability.alias("probability"))
    return scored.withColumn(
        "predicted", F.col("probability") >= detector.DECISION_THRESHOLD
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics: `n_examples`, `accuracy`, `precision` and `recall`."""
    label = F.col("label")
    predicted = F.col("predicted")
    true_positives = F.count_if(label & predicted)
    return predictions.agg(
        F.count("*").alias("n_examples"),
        F.try_divide(F.count_if(label == predicted), F.count("*")).alias("accuracy"),
        F.try_divide(true_positives, F.count_if(predicted)).alias("precision"),
        F.try_divide(true_positives, F.count_if(label)).alias("recall"),
    )


def assign_community_folds(examples: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Assign each `subreddit` to a `fold` round-robin, largest first, to balance the folds."""
    ranked = number_rows(
        examples.groupBy("subreddit").count(), F.desc("count"), "subreddit"
    )
    return ranked.select(
        "subreddit", ((F.col("seq") - 1) % n_folds).cast("int").alias("fold")
    )


def predict_unseen_communities(
    comments: DataFrame, n_folds: int = N_FOLDS
) -> DataFrame:
    """Cross-validate by subreddit, returning each example's `fold` and out-of-fold `probability`.

    Counts are additive, so a single pass over the examples trains the models for all folds.
    """
    examples = detector.build_labelled_examples(comments).select(
        "id", "subreddit", "label", "slots"
    )
    examples = materialize(
        lookup_join(examples, assign_community_folds(examples, n_folds), "subreddit")
    )
    models = materialize(detector.train(examples, "fold"))

    def score_fold(fold: int) -> DataFrame:
        probability = detector.probability(models.filter(F.col("fold") != fold))
        held_out = examples.filter(F.col("fold") == fold)
        return held_out.select(
            "id", "subreddit", "fold", "label", probability.alias("probability")
        )

    return union_all(map(score_fold, range(n_folds)))
