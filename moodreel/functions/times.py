"""Timestamp parsing, formatting and bucketing. All functions use UTC regardless of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600

# Spark's parser is case-insensitive and accepts other time zones, so validate the exact format first.
_FEED_TIME = r"\A[A-Za-z]{3} ([A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d \+0000 (?!0000)\d{4})\z"
_MESSAGE_TIME = r"\A((?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\z"


def parse_feed_time(text: Column) -> Column:
    """Read a time like 'Mon May 20 03:00:01 +0000 2019', ignoring the weekday. Anything else gives null."""
    return F.try_to_timestamp(
        F.regexp_extract(text, _FEED_TIME, 1), F.lit("MMM dd HH:mm:ss Z yyyy")
    )


def parse_message_time(text: Column) -> Column:
    """Read a time like '2019-05-20 03:00:01'. Anything else gives null."""
    with_zone = F.concat(F.regexp_extract(text, _MESSAGE_TIME, 1), F.lit("Z"))
    return F.try_to_timestamp(with_zone, F.lit("yyyy-MM-dd HH:mm:ssX"))


def format_message_time(timestamp: Column) -> Column:
    """Write an instant like '2019-05-20 03:00:01'."""
    return _to_utc_ntz(timestamp).cast("string")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(timestamp).cast("date")


def floor_time(timestamp: Column, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of length `seconds`."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, seconds))


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to timezone-aware UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def in_hours(timestamp: Column, hour_starts: Iterable[datetime]) -> Column:
    """Return whether the timestamp falls within any of the given hours.

    Range filters on the raw column allow predicate pushdown, whereas comparing the truncated hour would require
    a full scan. Adjacent hours are merged into a single range.
    """
    starts = {as_utc(start) for start in hour_starts}
    ends = {start + timedelta(hours=1) for start in starts}
    ranges = zip(sorted(starts - ends), sorted(ends - starts))
    return reduce(
        or_,
        ((timestamp >= start) & (timestamp < end) for start, end in ranges),
        F.lit(False),
    )


def _to_utc_ntz(timestamp: Column) -> Column:
    return F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.lit("1970-01-01").cast("timestamp_ntz")
    )
