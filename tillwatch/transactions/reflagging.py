"""Recompute fraud flags for selected dates after late-arriving data or a threshold change."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_union, col, to_date, when

from tillwatch.functions.dates import (
    DATE_COLUMN,
    Day,
    collect_epoch_days,
    is_in_dates,
    to_days,
)
from tillwatch.functions.times import add_seconds
from tillwatch.operators.layout import FileLayout
from tillwatch.sources.folders import DatePartitionedFolder
from tillwatch.transactions.rules import DEFAULT_THRESHOLDS, RuleLimits, flag


def flag_dates(
    clean_df: DataFrame,
    dates: Collection[Day],
    limits: RuleLimits = DEFAULT_THRESHOLDS,
    layout: FileLayout | None = None,
) -> DataFrame:
    """Flag only the rows in ``dates``, with the same results as a full run over ``clean_df``.

    Rows from other dates are used only if they fall in the lookback window of a target date.
    """
    is_target_date = is_in_dates(col(DATE_COLUMN), dates)
    is_in_lookback = is_in_dates(_last_affected_date(limits), dates)
    return flag(
        clean_df.filter(is_target_date | is_in_lookback), limits, layout
    ).filter(is_target_date)


def reflag_into(
    flagged_folder: DatePartitionedFolder,
    clean_folder: DatePartitionedFolder,
    dates: Collection[Day],
    limits: RuleLimits,
) -> None:
    """Recompute flags for ``dates`` from the clean folder and overwrite those flagged partitions."""
    if dates:
        clean_df = clean_folder.read(include_previous_days(dates))
        flagged_folder.replace_dates(
            flag_dates(clean_df, dates, limits, clean_folder.layout(dates))
        )


def include_previous_days(dates: Collection[Day]) -> set[Day]:
    """Return ``dates`` plus the day before each, to cover the rules' lookback window."""
    return {
        *dates,
        *(day - timedelta(days=1) for day in dates if day and day > date.min),
    }


def get_affected_dates(
    batch_df: DataFrame, limits: RuleLimits = DEFAULT_THRESHOLDS
) -> set[Day]:
    """Return the dates that a newly cleaned batch adds rows to or whose flags it may change."""
    return to_days(batch_df.agg(affected_day_numbers(limits)).first()[0])


def affected_day_numbers(limits: RuleLimits = DEFAULT_THRESHOLDS) -> Column:
    """Return the epoch-day aggregate behind :func:`get_affected_dates`, for use as a write metric."""
    last_date = when(col(DATE_COLUMN) == date.max, date.max).otherwise(
        _last_affected_date(limits)
    )
    return array_union(collect_epoch_days(), collect_epoch_days(last_date))


def _last_affected_date(limits: RuleLimits) -> Column:
    return to_date(add_seconds(col("txn_timestamp"), limits.lookback_seconds))
