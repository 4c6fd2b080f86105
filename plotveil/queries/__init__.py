"""Predefined queries and jobs over a snapshot (a directory of the forum's Parquet tables).

Every public function takes `(spark, folder)` and returns a DataFrame. Where a query can be
expressed in plain SQL, the sibling module `NAME_sql` provides an unoptimized DuckDB reference
implementation, and the tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plotveil.queries import (
    activity,
    datasets,
    detection,
    formats,
    jobs,
    markup,
    selection,
    similarity,
    steps,
    streams,
)

_MODULES = (
    jobs,
    markup,
    selection,
    activity,
    similarity,
    datasets,
    streams,
    detection,
    formats,
    steps,
)


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions keyed by name, ordered by topic."""
    return {
        name: member
        for module in _MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
