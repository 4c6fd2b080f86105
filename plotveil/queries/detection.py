"""Train spoiler detectors on the exports and evaluate them on held-out data."""

from pyspark.sql import DataFrame, SparkSession

from plotveil.models import evaluation, tagger
from plotveil.operators.exact_duplicates import drop_all_duplicate_texts
from plotveil.operators.labels import with_label
from plotveil.operators.splits import split_by_time
from plotveil.plans import detection
from plotveil.plans.run import Run
from plotveil.sources.snapshot import Snapshot


def _load_exports(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).exports(spread=True)


def spoiler_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on older examples, return predictions for the newest and log evaluation metrics."""
    return detection.evaluate_detector(
        Run.temporary(spark), _load_exports(spark, folder)
    )


def classifier_community_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Score each example with a detector trained without that example's community."""
    return evaluation.predict_unseen_communities(_load_exports(spark, folder))


def spoiler_token_tagger(spark: SparkSession, folder: str) -> DataFrame:
    """Train on older comments and predict per-token spoiler probabilities for the newest."""
    comments = split_by_time(_load_exports(spark, folder))
    model = tagger.train(comments.filter("split = 'train'"))
    return tagger.tag_tokens(comments.filter("split = 'test'"), model)


def unmarked_spoiler_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Score the deduplicated stored comments with a saved detector trained on all exports."""
    model_path = detection.train_detector(
        Run.temporary(spark), _load_exports(spark, folder)
    )
    comments = with_label(
        drop_all_duplicate_texts(Snapshot(spark, folder).comments(spread=True))
    )
    return detection.flag_candidates(
        comments, detection.load_detector(spark, model_path)
    )
