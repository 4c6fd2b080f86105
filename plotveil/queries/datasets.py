"""Ordering and train/dev/test splits of the exported comments, plus dataset quality checks."""

from pyspark.sql import DataFrame, SparkSession

from plotveil.operators import ordering, splits
from plotveil.reports import datasets
from plotveil.sources.snapshot import Snapshot


def _load_exports(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).exports()


def split_random(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly assign each comment id to a split."""
    return splits.split_randomly(_load_exports(spark, folder).select("id"))


def split_temporal(spark: SparkSession, folder: str) -> DataFrame:
    """Split comments by creation time, with the oldest in train and the newest in test."""
    return splits.split_by_time(_load_exports(spark, folder).select("id", "created"))


def approx_temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate `split_temporal` by estimating the split boundaries in a single pass."""
    return splits.split_by_time_approx(
        _load_exports(spark, folder).select("id", "created")
    )


def order_chronological(spark: SparkSession, folder: str) -> DataFrame:
    """Assign sequence numbers to comments in order of creation time."""
    return ordering.number_chronologically(
        _load_exports(spark, folder).select("id", "created")
    )


def order_shuffled(spark: SparkSession, folder: str) -> DataFrame:
    """Assign sequence numbers to comments in a reproducible random order across exports."""
    return ordering.number_randomly(
        _load_exports(spark, folder).select("id", "export_name")
    )


def label_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return comments whose stored label does not match their markup, with the likely cause."""
    return datasets.label_drift(_load_exports(spark, folder))


def class_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile scores and text lengths by community and class to check for label leakage."""
    return datasets.class_profile(_load_exports(spark, folder))


def split_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return class counts and the time range for each community in each temporal split."""
    return datasets.split_balance(splits.split_by_time(_load_exports(spark, folder)))
