"""Jobs that evaluate and train the spoiler detector, and use it to find untagged spoilers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotveil import schemas
from plotveil.models import detector, evaluation
from plotveil.operators.splits import split_by_time
from plotveil.plans.run import Run
from plotveil.sources import sinks

_log = logging.getLogger(__name__)

PREDICTIONS = "test-predictions"
QUALITY = "test-quality"
MODEL = "detector"


def evaluate_detector(run: Run, comments: DataFrame) -> DataFrame:
    """Train on the oldest examples, then save and return predictions for the newest.

    Accuracy, precision and recall are logged and written as a single JSON line.
    """
    run.save(
        PREDICTIONS,
        lambda: sinks.parquet(evaluation.predict_test_split(split_by_time(comments))),
    )
    predictions = run.spark.read.schema(schemas.PREDICTION).parquet(
        run.path(PREDICTIONS)
    )
    metrics_path = run.save(
        QUALITY, lambda: sinks.json_lines_writer(evaluation.quality(predictions))
    )
    _log.info("on the test split: %s", run.spark.read.text(metrics_path).first().value)
    return predictions


def train_detector(run: Run, comments: DataFrame) -> str:
    """Train on all labelled exported comments and return the path of the saved model."""
    return run.save(
        MODEL,
        lambda: sinks.parquet(
            detector.train(detector.build_labelled_examples(comments))
        ),
    )


def load_detector(spark: SparkSession, path: str) -> DataFrame:
    """Load a model saved by `train_detector`."""
    return spark.read.schema(schemas.MODEL).parquet(path)


def flag_candidates(comments: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each labelled comment's spoiler `probability` and flag candidates.

    A `candidate` has no spoiler tag but scores at or above the decision threshold.
    """
    probability = detector.probability(model).alias("probability")
    scored = detector.with_features(comments).select(
        "id", "contains_spoiler", probability
    )
    is_predicted_spoiler = F.col("probability") >= detector.DECISION_THRESHOLD
    return scored.withColumn(
        "candidate", is_predicted_spoiler & ~F.col("contains_spoiler")
    )
