"""Tests for strict JSON parsing against Python's parser. Malformed inputs are synthetic."""

import json
import random

import pytest

from plotveil.functions.json_values import is_json, key_types
from tests.support.brute_force import generate_fuzz_strings
from tests.support.forum import evaluate_expression

_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}

_JSON_FRAGMENTS = [
    *"{}[],: \"\\'\t\0",
    '"a"',
    '"a":',
    '"last":""',
    "1",
    "01",
    "-2.5e3",
    "true",
    "null",
]

_INVALID = object()


def _parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return _INVALID


@pytest.fixture(scope="module")
def texts():
    valid_json = r'{"a": "x\"y\\", "B": [1, {"a": null}], "": {}, "a": 1.0, "é\" \\": "5", "c": false}'
    rng = random.Random(0)
    mutation_ranges = [
        sorted(rng.choices(range(len(valid_json) + 1), k=2)) for _ in range(1500)
    ]
    mutated = [
        valid_json[:start] + rng.choice(_JSON_FRAGMENTS) + valid_json[end:]
        for start, end in mutation_ranges
    ]
    adversarial = [
        '{},{"last":""}]} junk',
        '{}],"objects":[{}',
        '{},null],"x":[1',
        '1,"value":2',
        "NaN",
    ]
    return [
        valid_json,
        f"{valid_json} junk",
        valid_json * 2,
        *adversarial,
        *mutated,
        *generate_fuzz_strings(_JSON_FRAGMENTS, 1500, 5),
    ]


def test_is_json_matches_strict_parser(spark, texts):
    for text, is_valid in evaluate_expression(spark, is_json("text"), texts).items():
        assert is_valid == (_parse_strict_json(text) is not _INVALID), text


def test_key_types_uses_last_value_for_each_key(spark, texts):
    for text, members in evaluate_expression(spark, key_types("text"), texts).items():
        parsed = _parse_strict_json(text)
        if isinstance(parsed, dict):
            actual = sorted(
                (member["json_key"], member["json_type"]) for member in members
            )
            assert actual == sorted(
                (key, _TYPE_NAMES[type(v)]) for key, v in parsed.items()
            ), text
        else:
            assert members is None, text
