"""Strict, type-aware JSON parsing.

By default, Spark's JSON parser accepts single quotes and trailing content, and does not distinguish
`5` from `"5"`. Ingestion depends on these distinctions, so every string literal is prefixed before
parsing. Values are then read as strings whose first character identifies the JSON type.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from plotveil.functions.binding import bind
from plotveil.functions.text import replace

# Whitespace after a closing quote is ignored, so a space can safely follow every quote.
_STRING_PREFIX = " "

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _prefix_strings(text: Column | str) -> Column:
    # Convert escaped backslashes and quotes to Unicode escapes so every quote delimits a string.
    for char in '\\"':
        text = replace(text, f"\\{char}", f"\\u{ord(char):04x}")
    return replace(text, '"', '"' + _STRING_PREFIX)


def _parse_strict_object(text: Column | str, object_type: str) -> Column:
    """Parse `text` as exactly one JSON object with prefixed keys and strings, or return null.

    A sentinel object is appended to verify that the parser consumed the entire input. The input
    cannot spoof the sentinel because the sentinel's key has no prefix.
    """
    envelope = F.concat(
        F.lit('{"objects":['), _prefix_strings(text), F.lit(',{"last":""}]}')
    )

    def extract_single_object(parsed: Column) -> Column:
        objects = parsed["objects"]
        is_valid = parsed["corrupt"].isNull() & F.get(objects, 1)["last"].isNotNull()
        return F.when(is_valid, F.get(objects, 0))

    schema = f"objects array<{object_type}>, corrupt string"
    return bind(
        F.from_json(envelope, schema, _STRICT_JSON_OPTIONS), extract_single_object
    )


def _parse_entries(text: Column | str) -> Column:
    return F.map_entries(_parse_strict_object(text, "map<string, string>"))


def is_json(text: Column | str) -> Column:
    """Check whether `text` is exactly one valid JSON value under strict parsing."""
    wrapped_json = F.concat(F.lit('{"value":'), text, F.lit("}"))
    return F.size(_parse_entries(wrapped_json)).eqNullSafe(1)


def parse_object(text: Column | str, keys: Iterable[str]) -> Column:
    """Parse the given top-level keys for `JsonValue`; null unless `text` is one JSON object."""
    fields = ", ".join(f"`{_STRING_PREFIX}{key}`: string" for key in keys)
    return _parse_strict_object(text, f"struct<{fields}, last: string>")


def key_types(text: Column | str) -> Column:
    """Return the `(json_key, json_type)` pairs of a JSON object, or null for any other input.

    For duplicate keys, the last value determines the type.
    """

    def infer_entry_type(entry: Column) -> Column:
        value = entry["value"]
        json_type = (
            F.when(value.startswith(_STRING_PREFIX), "string")
            .when(value.isNull(), "null")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )
        json_key = F.substr(entry["key"], F.lit(2))
        return F.struct(json_key.alias("json_key"), json_type.alias("json_type"))

    def deduplicate_keys(entries: Column) -> Column:
        keys = entries["key"]
        last_entries = F.filter(
            entries,
            lambda entry, i: ~F.array_contains(
                F.slice(keys, i + 2, F.size(keys)), entry["key"]
            ),
        )
        return F.when(
            F.size(F.array_distinct(keys)) < F.size(keys), last_entries
        ).otherwise(entries)

    return F.transform(bind(_parse_entries(text), deduplicate_keys), infer_entry_type)


class JsonValue:
    """Typed accessors for one field of a `parse_object` result; null on a type mismatch."""

    def __init__(self, parsed: Column, key: str):
        self.key = key
        self._text = parsed[_STRING_PREFIX + key]

    def string(self) -> Column:
        """Return the value if it is a JSON string."""
        return F.when(
            self._text.startswith(_STRING_PREFIX), F.substr(self._text, F.lit(2))
        )

    def digits(self) -> Column:
        """Return the value as a string if it is a non-negative JSON integer."""
        return F.when(self._text.rlike(r"\A[0-9]+\z"), self._text)

    def number(self, data_type: str, or_string: str | None = None) -> Column:
        """Cast a JSON number, or a string matching `or_string`, to `data_type`; null on failure."""
        text = F.when(~self._text.startswith(_STRING_PREFIX), self._text)
        if or_string is not None:
            text = text.when(
                self.string().rlike(rf"\A(?:{or_string})\z"), self.string()
            )
        return text.try_cast(data_type)

    def boolean(self) -> Column:
        """Return the value if it is a JSON boolean."""
        return F.when(self._text.isin("true", "false"), self._text == "true")

    def is_absent(self) -> Column:
        """Check whether the key is missing or its value is null."""
        return self._text.isNull()

    def is_blank(self) -> Column:
        """Check whether the value is missing, null, false or the empty string."""
        return self.is_absent() | self._text.isin("false", _STRING_PREFIX)
