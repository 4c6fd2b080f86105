"""Timestamp, date and month helpers. Results are in UTC regardless of the session time zone."""

import calendar
import re
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_LAST_EPOCH_SECOND = 253_402_300_799  # 9999-12-31T23:59:59Z

_ISO_TIMESTAMP = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
    r"(?=(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z)"
)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert integer epoch seconds to a timestamp; return null outside the years 1970 to 9999."""
    return F.when(seconds.between(0, _LAST_EPOCH_SECOND), F.timestamp_seconds(seconds))


def from_iso_timestamp(text: Column | str) -> Column:
    """Parse `YYYY-MM-DDThh:mm:ss[.ffffff]` followed by `Z` or an offset; return null if invalid."""
    wall_clock = F.concat(F.regexp_extract(text, _ISO_TIMESTAMP, 0), F.lit("Z"))
    offset = F.when(F.endswith(text, F.lit("Z")), "+00:00").otherwise(
        F.right(text, F.lit(6))
    )
    offset_hhmm = F.translate(offset, ":", "").try_cast("long")
    offset_minutes = (offset_hhmm / 100).cast("long") * 60 + offset_hhmm % 100
    micros = F.unix_micros(wall_clock.try_cast("timestamp"))
    return F.timestamp_micros(micros - offset_minutes * 60_000_000)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / 86_400)
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as `YYYY-MM`."""
    return F.substring(utc_date(timestamp).cast("string"), 1, 7)


def month_ordinal(month: Column | str) -> Column:
    """Convert a `YYYY-MM` month to an integer such that consecutive months differ by one."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast(
        "int"
    )


def month_start(month: str) -> datetime:
    """Return the start of a `YYYY-MM` month in UTC; raise ValueError for any other format."""
    if not re.fullmatch(r"(?!0000)[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"a month must be given as YYYY-MM, not {month!r}")
    return datetime(int(month[:4]), int(month[5:]), 1, tzinfo=UTC)


def in_month(timestamp: Column, month: str) -> Column:
    """Return whether a timestamp is in a month, as a range predicate that allows Parquet pushdown."""
    start = month_start(month)
    seconds_in_month = calendar.monthrange(start.year, start.month)[1] * 86_400
    start_epoch = int(start.timestamp())
    return (timestamp >= F.timestamp_seconds(F.lit(start_epoch))) & (
        timestamp < F.timestamp_seconds(F.lit(start_epoch + seconds_in_month))
    )
