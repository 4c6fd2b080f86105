"""Parses raw dump lines into typed comments and posts, with a reason for each rejected line."""

import functools
import operator
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plotveil import schemas
from plotveil.functions.ids import decode_id
from plotveil.functions.json_values import JsonValue, is_json, parse_object
from plotveil.functions.spoilers import has_span
from plotveil.functions.text import strip_nul
from plotveil.functions.times import from_epoch_seconds

INVALID_JSON = "invalid_json"
BAD_RECORD = "bad_record"


class _Field(NamedTuple):
    """A typed column. The line is rejected if `value` is null, unless `may_be_null` is true."""

    value: Column
    may_be_null: Column | bool = False


@dataclass(frozen=True)
class RecordKind:
    """A record type (comments or posts): its names, schema, JSON `keys` and field parser."""

    name: str
    file_prefix: str
    schema: StructType
    keys: tuple[str, ...]
    fields: Callable[[dict[str, JsonValue]], dict[str, _Field]]


def _parse_record_id(value: JsonValue) -> _Field:
    return _Field(decode_id(F.coalesce(value.string(), value.digits())))


def _parse_created_time(value: JsonValue) -> _Field:
    return _Field(
        from_epoch_seconds(value.number("double", or_string="[0-9]+").try_cast("long"))
    )


def _optional_string(value: JsonValue) -> _Field:
    return _Field(value.string(), may_be_null=value.is_absent())


def _zero_if_blank(
    value: JsonValue, data_type: str, or_string: str | None = None
) -> _Field:
    return _Field(
        F.when(value.is_blank(), 0).otherwise(value.number(data_type, or_string))
    )


def _false_if_absent(value: JsonValue) -> _Field:
    return _Field(F.when(value.is_absent(), False).otherwise(value.boolean()))


def _empty_string_if_missing(value: JsonValue) -> Column:
    is_missing = value.is_absent() & ~F.array_contains(
        F.json_object_keys("line"), value.key
    )
    return F.when(is_missing, "").otherwise(value.string())


def _parse_comment_fields(raw: dict[str, JsonValue]) -> dict[str, _Field]:
    post_id = raw["link_id"].string()
    parent_id = raw["parent_id"].string()
    gilded = raw["gilded"]
    return {
        "id": _parse_record_id(raw["id"]),
        "author": _Field(raw["author"].string()),
        "distinguished": _optional_string(raw["distinguished"]),
        "text": _Field(strip_nul(raw["body"].string())),
        "gilded": _Field(
            F.coalesce(gilded.boolean().cast("int"), gilded.number("int"))
        ),
        "created": _parse_created_time(raw["created_utc"]),
        "permalink": _optional_string(raw["permalink"]),
        "score": _zero_if_blank(raw["score"], "int", or_string="-?[0-9]+"),
        "post_id": _Field(decode_id(post_id)),
        "parent_comment_id": _Field(
            F.when(parent_id != post_id, decode_id(parent_id)),
            may_be_null=parent_id == post_id,
        ),
        "subreddit": _Field(raw["subreddit"].string()),
        "subreddit_id": _Field(decode_id(raw["subreddit_id"].string())),
    }


def _parse_post_fields(raw: dict[str, JsonValue]) -> dict[str, _Field]:
    subreddit_id = raw["subreddit_id"].string()
    return {
        "id": _parse_record_id(raw["id"]),
        "title": _Field(_empty_string_if_missing(raw["title"])),
        "url": _Field(raw["url"].string()),
        "selftext": _Field(strip_nul(_empty_string_if_missing(raw["selftext"]))),
        "author": _optional_string(raw["author"]),
        "created": _parse_created_time(raw["created_utc"]),
        "gilded": _zero_if_blank(raw["gilded"], "int"),
        "flair_text": _optional_string(raw["link_flair_text"]),
        "permalink": _Field(raw["permalink"].string()),
        "score": _zero_if_blank(raw["score"], "long"),
        "over_18": _false_if_absent(raw["over_18"]),
        "spoiler": _false_if_absent(raw["spoiler"]),
        "subreddit": _optional_string(raw["subreddit"]),
        "subreddit_id": _Field(
            decode_id(subreddit_id),
            may_be_null=raw["subreddit_id"].is_absent() | (subreddit_id == ""),
        ),
    }


# JSON keys shared by comments and posts.
_COMMON_KEYS = (
    "id",
    "author",
    "created_utc",
    "gilded",
    "permalink",
    "score",
    "subreddit",
    "subreddit_id",
)

COMMENTS = RecordKind(
    name="comments",
    file_prefix="RC",
    schema=schemas.COMMENT,
    keys=(*_COMMON_KEYS, "body", "distinguished", "link_id", "parent_id"),
    fields=_parse_comment_fields,
)

POSTS = RecordKind(
    name="submissions",
    file_prefix="RS",
    schema=schemas.POST,
    keys=(
        *_COMMON_KEYS,
        "title",
        "url",
        "selftext",
        "link_flair_text",
        "over_18",
        "spoiler",
    ),
    fields=_parse_post_fields,
)

RECORD_KINDS = (COMMENTS, POSTS)


@functools.cache
def _build_parse_expressions(kind: RecordKind) -> tuple[dict[str, Column], Column]:
    """Build the typed columns from `raw`, and the rejection reason from those columns."""
    fields = kind.fields({key: JsonValue(F.col("raw"), key) for key in kind.keys})
    null_checks = (
        F.isnotnull(name) | field.may_be_null for name, field in fields.items()
    )
    reason = (
        F.when(functools.reduce(operator.and_, null_checks), None)
        .when(is_json("line"), BAD_RECORD)
        .otherwise(INVALID_JSON)
    )
    return {name: field.value for name, field in fields.items()}, reason.alias("reason")


def parse_lines(lines: DataFrame, kind: RecordKind) -> DataFrame:
    """Parse each `line`, adding the typed columns for `kind` and a rejection `reason`.

    `reason` is null for valid lines. Only rejected lines keep their raw text in `line`.
    """
    columns, reason = _build_parse_expressions(kind)
    typed = lines.withColumn("raw", parse_object("line", kind.keys)).withColumns(
        columns
    )
    # The generator blocks predicate pushdown; each pushed-down filter would parse the line again.
    records = typed.select(
        *lines.columns, F.inline(F.array(F.struct(*columns, reason)))
    )
    if "contains_spoiler" in kind.schema.names:
        records = records.withColumn("contains_spoiler", has_span("text"))
    return records.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))


def select_valid_records(
    parsed: DataFrame, kind: RecordKind, *extra_columns: str
) -> DataFrame:
    """Filter to valid records and select the schema's columns, followed by `extra_columns`."""
    return parsed.filter(F.isnull("reason")).select(*kind.schema.names, *extra_columns)
