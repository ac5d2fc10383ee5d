"""Parse, offset and compare timestamps in UTC."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_trunc, floor, lit, unix_seconds, when

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

# The feed's only timestamp format is yyyy-MM-dd HH:mm:ss. Year 0000 is invalid.
_FEED_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_time(text: Column) -> Column:
    """Parse a feed timestamp, returning null if the format or value is invalid.

    A regex check followed by a cast takes about half as long as parsing with a datetime pattern.
    """
    return when(text.rlike(_FEED_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return date_trunc("hour", timestamp)


def add_seconds(timestamp: Column, seconds: int) -> Column:
    """Add a fixed number of seconds to ``timestamp``."""
    return timestamp + lit(timedelta(seconds=seconds))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, with each truncated to epoch seconds. May be negative."""
    return unix_seconds(end) - unix_seconds(start)


def period_number(epoch_seconds: Column, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned, fixed-length period containing ``epoch_seconds``."""
    return floor(epoch_seconds / period_seconds)


def as_utc(value: datetime | date) -> datetime:
    """Convert to an aware UTC datetime, treating naive datetimes as UTC and dates as midnight."""
    if not isinstance(value, datetime):
        return datetime(value.year, value.month, value.day, tzinfo=UTC)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
