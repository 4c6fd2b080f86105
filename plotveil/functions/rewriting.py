"""Chained regex rewrites, each skipped when a substring check shows that it can't match."""

import functools
import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Rewrite(NamedTuple):
    """A regex replacement. Every match of `pattern` must involve one of the substrings in `cues`."""

    cues: Sequence[str]
    pattern: str
    replacement: str


def contains_any(text: Column | str, substrings: Sequence[str]) -> Column:
    """Check for any of the substrings using a byte search, which is much cheaper than a regex."""
    column = F.col(text) if isinstance(text, str) else text
    return functools.reduce(operator.or_, map(column.contains, substrings))


def apply_rewrites(text: Column | str, rewrites: Sequence[Rewrite]) -> Column:
    """Apply the rewrites in order, each to the result of the previous one."""

    def apply_rewrite(current: Column, rewrite_idx: Column) -> Column:
        result = current
        for idx, (cues, pattern, replacement) in enumerate(rewrites):
            should_apply = (rewrite_idx == idx) & contains_any(current, cues)
            result = F.when(
                should_apply, F.regexp_replace(current, pattern, replacement)
            ).otherwise(result)
        return result

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(len(rewrites) - 1)), text, apply_rewrite
    )


def apply_steps(text: Column | str, *steps: Callable[[Column], Column]) -> Column:
    """Apply the steps in order; each may reference the previous result any number of times.

    Spark's analyzer resolves nested lambdas one level per iteration and fails after 100 iterations.
    Making the steps branches of a single fold lets it resolve them in the same iterations.
    """

    def apply_step(current: Column, step_idx: Column) -> Column:
        result = F.when(step_idx == 0, steps[0](current))
        for idx, step in enumerate(steps[1:], 1):
            result = result.when(step_idx == idx, step(current))
        return result

    return F.aggregate(F.sequence(F.lit(0), F.lit(len(steps) - 1)), text, apply_step)


def transform_matches(
    text: Column, pattern: str, func: Callable[[Column], Column], separator: str = ""
) -> Column:
    """Apply `func` to each match of `pattern` and join the results; unmatched text is dropped."""
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return F.array_join(F.transform(matches, func), separator)


def wrap_text(prefix: str, content: Column, suffix: str) -> Column:
    """Wrap `content` in a literal prefix and suffix."""
    return F.concat(F.lit(prefix), content, F.lit(suffix))
