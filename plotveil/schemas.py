"""Explicit schemas. Schema inference is never used, so all-null columns are never dropped."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_BOOLEAN = BooleanType()
_INT = IntegerType()
_LONG = LongType()
_STRING = StringType()
_TIMESTAMP = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _derive_schema(schema: StructType, **overrides: DataType | None) -> StructType:
    """Return a copy of the schema with columns retyped, appended or, if set to None, dropped."""
    columns = {field.name: field.dataType for field in schema} | overrides
    return _build_schema(
        **{name: type_ for name, type_ in columns.items() if type_ is not None}
    )


COMMENT = _build_schema(
    id=_LONG,
    author=_STRING,
    distinguished=_STRING,
    text=_STRING,
    gilded=_INT,
    created=_TIMESTAMP,
    permalink=_STRING,
    score=_INT,
    post_id=_LONG,
    contains_spoiler=_BOOLEAN,
    parent_comment_id=_LONG,
    subreddit=_STRING,
    subreddit_id=_LONG,
)

POST = _build_schema(
    id=_LONG,
    title=_STRING,
    url=_STRING,
    selftext=_STRING,
    author=_STRING,
    created=_TIMESTAMP,
    gilded=_INT,
    flair_text=_STRING,
    permalink=_STRING,
    score=_LONG,
    over_18=_BOOLEAN,
    spoiler=_BOOLEAN,
    subreddit=_STRING,
    subreddit_id=_LONG,
)

# Exports store `created` as an ISO 8601 string, which is not always a valid date.
EXPORT = _derive_schema(COMMENT, created=_STRING)

EXAMPLE = _build_schema(
    text=_STRING, spoiler=_BOOLEAN, permalink=_STRING, created=_TIMESTAMP
)

INDEXED_EXAMPLE = StructType([*_build_schema(id=_LONG, split=_STRING), *EXAMPLE])

REJECT = _build_schema(file_name=_STRING, line=_STRING, reason=_STRING)

IDS = _build_schema(id=_LONG)

ACTIVITY = _build_schema(
    month=_STRING, subreddit=_STRING, n_comments=_LONG, n_positives=_LONG
)

CORPUS_COUNTS = _build_schema(
    month=_STRING,
    subreddit=_STRING,
    n_accepted=_LONG,
    n_comments=_LONG,
    n_marked=_LONG,
    n_positives=_LONG,
    n_pool=_LONG,
)

DOWNLOAD = _build_schema(
    kind=_STRING,
    download=_STRING,
    size_bytes=_LONG,
    file_name=_STRING,
    packing=_STRING,
    outcome=_STRING,
    problem=_STRING,
    unpacked_bytes=_LONG,
    crc32=_LONG,
)

MODEL = _build_schema(slot=_INT, n_true=_LONG, n_false=_LONG)

PREDICTION = _build_schema(
    id=_LONG, label=_BOOLEAN, probability=DoubleType(), predicted=_BOOLEAN
)

_DUMP_LINE = _build_schema(line_id=_LONG, file_name=_STRING, line=_STRING)

SNAPSHOT_TABLES = {
    "comment_lines": _DUMP_LINE,
    "post_lines": _DUMP_LINE,
    "forum_comments": _derive_schema(COMMENT, contains_spoiler=None),
    "forum_posts": POST,
    "exported_comments": _derive_schema(EXPORT, export_name=_STRING),
    "comment_html": _build_schema(id=_LONG, html=_STRING),
    "index_pages": _build_schema(
        page_id=_LONG, kind=_STRING, url=_STRING, fetched=_TIMESTAMP, html=_STRING
    ),
    "stored_files": _build_schema(
        file_path=_STRING, size_bytes=_LONG, modified=_TIMESTAMP
    ),
    "allowlist": _build_schema(line_no=_LONG, line=_STRING),
    "documents": _build_schema(doc_id=_LONG, text=_STRING),
}
