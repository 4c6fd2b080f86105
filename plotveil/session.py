"""Spark session setup and concurrent job execution. Library functions work with any session."""

import contextvars
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_Result = TypeVar("_Result")

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of each expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; the master and resource settings come from `spark-submit`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], _Result]
) -> list[_Result]:
    """Run independent steps concurrently, so that each can use cores the others leave idle.

    The steps inherit the caller's job group and scratch scope. Exceptions are raised only after
    all steps have finished.
    """
    with ThreadPoolExecutor() as executor:
        futures = [
            executor.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
    return [future.result() for future in futures]
