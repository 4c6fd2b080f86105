"""Factories for synthetic forum test data: rows, dump lines and tables."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plotveil import schemas

# Sentinel value that omits a field from a dump line.
MISSING = object()


def parse_utc_timestamp(text: str) -> datetime:
    """Parse an ISO date or datetime string as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_base36(number: int) -> str:
    """Encode an id in lowercase base 36, the format used in the dumps."""
    return np.base_repr(number, 36).lower()


def make_comment(comment_id: int, text: str | None = None, **overrides) -> dict:
    """Build a typed comment that by default passes every rule and has text unique to its id."""
    return {
        "id": comment_id,
        "author": "reader",
        "text": f"remark{comment_id}" if text is None else text,
        "gilded": 0,
        "created": parse_utc_timestamp("2018-06-15"),
        "score": 5,
        "post_id": 1,
        "contains_spoiler": False,
        "subreddit": "books",
        "subreddit_id": 7,
    } | overrides


def make_post(post_id: int, **overrides) -> dict:
    """Build a typed post that has no spoiler warning by default."""
    return {
        "id": post_id,
        "title": "A title",
        "url": "https://example.org/",
        "selftext": "",
        "created": parse_utc_timestamp("2018-06-14"),
        "gilded": 0,
        "permalink": f"/p/{post_id}",
        "score": 1,
        "over_18": False,
        "spoiler": False,
        "subreddit": "books",
    } | overrides


def exported(comment_id: int, text: str | None = None, **overrides) -> dict:
    """Build a comment in the export format."""
    defaults = {"created": "2018-06-15T00:00:00Z", "export_name": "first"}
    return make_comment(comment_id, text) | defaults | overrides


def _to_json_line(record: dict) -> str:
    return json.dumps(
        {key: value for key, value in record.items() if value is not MISSING}
    )


def make_comment_line(comment_id: int = 1, **overrides) -> str:
    """Build the JSON dump line for a comment that passes every rule by default."""
    defaults = {
        "id": to_base36(comment_id),
        "author": "reader",
        "body": f"remark{comment_id}",
        "gilded": 0,
        "created_utc": int(parse_utc_timestamp("2018-06-15").timestamp()),
        "link_id": "t3_1",
        "parent_id": "t3_1",
        "score": 5,
        "subreddit": "books",
        "subreddit_id": "t5_7",
    }
    return _to_json_line(defaults | overrides)


def make_post_line(post_id: int = 1, **overrides) -> str:
    """Build the JSON dump line for a post that has no spoiler warning by default."""
    defaults = {
        "id": to_base36(post_id),
        "title": "A title",
        "url": "https://example.org/",
        "created_utc": int(parse_utc_timestamp("2018-06-14").timestamp()),
        "permalink": f"/p/{post_id}",
        "subreddit": "books",
    }
    return _to_json_line(defaults | overrides)


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing dict keys become nulls."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = (
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    )
    return spark.createDataFrame(_to_arrow_table(records, schema), schema)


def comments(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of labelled comments."""
    return table(spark, rows, schemas.COMMENT)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = df.select(*(columns or ["*"])).toArrow().to_pylist()
    values = (tuple(row.values()) for row in rows)
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def ids(df: DataFrame) -> list[int]:
    """Collect the `id` column as a sorted list."""
    return [row_id for (row_id,) in to_sorted_tuples(df, "id")]


def evaluate_expression(
    spark: SparkSession, column: Column, texts: Sequence[str | None]
) -> dict:
    """Evaluate an expression over the `text` column and map each input text to its result."""
    df = table(spark, ((text,) for text in texts), "text string")
    # Force a shuffle so the expression is evaluated as in a real job, not by the optimizer.
    results = (
        df.repartition(2).select("text", column.alias("result")).toArrow().to_pydict()
    )
    return dict(zip(results["text"], results["result"], strict=True))


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write lines to a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_lines(folder: Path | str) -> list[str]:
    """Read the lines of all non-hidden files in a directory, in file name order."""
    files = sorted(path for path in Path(folder).iterdir() if path.name[0] not in "._")
    return [line for path in files for line in path.read_text("utf-8").split("\n")[:-1]]


def write_snapshot(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet snapshot. Tables that are not provided are written empty."""
    for name, schema in schemas.SNAPSHOT_TABLES.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_forum(folder: Path) -> tuple[str, str, str]:
    """Write comment dumps, post dumps and an allowlist, and return their paths.

    The June dump has positives 1 to 10 and negatives 11 to 50, all in `books`. The July dump has
    two comments with the same text, a positive outside the allowlist, and a malformed line.
    """
    june = [make_comment_line(n, body=f"**So** >!end {n}!<") for n in range(1, 11)]
    june += [make_comment_line(n) for n in range(11, 51)]
    july_fields = {"created_utc": int(parse_utc_timestamp("2018-07-01").timestamp())}
    july = [make_comment_line(n, body=">!copied!<", **july_fields) for n in (51, 52)]
    july += [
        make_comment_line(53, body=">!elsewhere!<", subreddit="others", **july_fields),
        '{"id":',
    ]
    write_lines(folder / "comments/RC_2018-06", june)
    write_lines(folder / "comments/RC_2018-07", july)
    write_lines(folder / "submissions/RS_2018-06", [make_post_line(1)])
    allowlist_path = write_lines(folder / "allowlist.txt", ["books"])
    return f"{folder}/comments", f"{folder}/submissions", allowlist_path
