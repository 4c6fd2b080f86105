"""Tests for `fold_with_output` and bracket matching against pure-Python implementations."""

import json
import random
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import functions as F

from plotveil.functions.binding import bind
from plotveil.functions.nesting import (
    CLOSES,
    OPENS,
    fold_with_output,
    partners,
    match_brackets_by_group,
)
from tests.support.forum import evaluate_expression


def _evaluate_on_arrays(spark, function, arrays, element_type="int"):
    parsed = F.from_json("text", f"array<{element_type}>")
    results = evaluate_expression(
        spark, bind(parsed, function), [json.dumps(array) for array in arrays]
    )
    return [results[json.dumps(array)] for array in arrays]


def _match_with_stacks(tokens):
    matches = [None] * len(tokens)
    stacks = defaultdict(list)
    for i, (group, step) in enumerate(tokens):
        if step is None:
            stacks[group].clear()
        elif step == OPENS:
            stacks[group].append(i)
        elif step == CLOSES and stacks[group]:
            matches[i] = stacks[group].pop()
            matches[matches[i]] = i
    return matches


def test_fold_concatenates_step_outputs_for_any_array_length(spark):
    def add(acc, x):
        total = acc["total"] + x
        return F.struct(
            total.alias("total"), F.format_string("%d ", total).alias("output")
        )

    initial_state = F.struct(F.lit(0).alias("total"), F.lit("sums: ").alias("output"))
    arrays = [list(range(n)) for n in (0, 1, 63, 64, 65, 5000)]
    assert _evaluate_on_arrays(
        spark, lambda array: fold_with_output(array, initial_state, add), arrays
    ) == [
        {
            "total": sum(array),
            "output": "sums: " + "".join(f"{n} " for n in accumulate(array)),
        }
        for array in arrays
    ]


def test_bracket_matching_agrees_with_stack_reference(spark):
    rng = random.Random(0)
    step_types = [OPENS, CLOSES, 0, None]
    weights = [5, 5, 2, 1]
    arrays = [rng.choices(step_types, weights, k=n) for n in [*range(40)] * 5 + [900]]
    expected = [_match_with_stacks([(0, step) for step in array]) for array in arrays]
    assert _evaluate_on_arrays(spark, partners, arrays) == expected

    grouped_arrays = [[(rng.randrange(3), step) for step in array] for array in arrays]
    rows = [
        [{"lane": group, "step": step} for group, step in array]
        for array in grouped_arrays
    ]
    element_type = "struct<lane: int, step: int>"
    actual = _evaluate_on_arrays(
        spark,
        lambda array: match_brackets_by_group(array["lane"], array["step"]),
        rows,
        element_type,
    )
    assert actual == [_match_with_stacks(array) for array in grouped_arrays]
