"""Let-binding helper for reusing an expensive column expression without recomputing it."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often `func` references it."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)
