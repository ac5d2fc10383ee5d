"""Helpers for the sets of transaction dates that determine what jobs read and rewrite.

Set size is bounded by the number of calendar dates, regardless of row count.
"""

from collections.abc import Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, collect_set, lit, struct, unix_date

DATE_COLUMN = "transaction_date"

# A transaction date; None represents rows with a null date.
Day = date | None


def is_in_dates(date_col: Column, dates: Collection[Day]) -> Column:
    """Check whether ``date_col`` is in ``dates``.

    The expression references ``date_col`` only once, since it may involve timestamp parsing.
    """
    iso_dates = sorted(value.isoformat() for value in dates if value is not None)
    if None not in dates:
        return date_col.isin(iso_dates)
    return (
        coalesce(date_col.isin(iso_dates), lit(True))
        if iso_dates
        else date_col.isNull()
    )


def collect_epoch_days(date_col: Column | str = DATE_COLUMN) -> Column:
    """Aggregate distinct dates, including null, into epoch-day structs for :func:`to_days`."""
    return collect_set(struct(unix_date(date_col)))


def to_days(rows: Iterable[Row]) -> set[Day]:
    """Convert rows that each hold a nullable epoch day to a set of dates.

    Dates are collected as integers because Spark's conversion to Python shifts some ancient dates.
    """
    return {to_day(epoch_day) for (epoch_day,) in rows}


def to_day(epoch_day: int | None) -> Day:
    """Convert a number of days since 1970-01-01 to a date, preserving None."""
    return None if epoch_day is None else date(1970, 1, 1) + timedelta(epoch_day)


def get_distinct_dates(df: DataFrame) -> set[Day]:
    """Return the distinct transaction dates in ``df``."""
    return to_days(df.agg(collect_epoch_days()).first()[0])
