"""Backfill and compaction jobs that rewrite date partitions in place."""

from datetime import date

from pyspark.sql import SparkSession

from tillwatch.functions.dates import Day
from tillwatch.operators.layout import TARGET_FILE_BYTES
from tillwatch.sources.files import Location
from tillwatch.sources.folders import DatePartitionedFolder
from tillwatch.sources.workspace import freeing_scratch
from tillwatch.transactions.reflagging import flag_dates, include_previous_days
from tillwatch.transactions.rules import RuleLimits


@freeing_scratch()
def backfill(
    spark: SparkSession, flagged_path: str, first: date, last: date, limits: RuleLimits
) -> set[Day]:
    """Reflag ``first`` through ``last`` with new thresholds and return the dates that had rows.

    The rule windows still look back into the day before ``first``. Only the two flag columns
    change, and partitions outside the range are not rewritten.
    """
    if first > last:
        raise ValueError(f"the range {first} to {last} is empty")
    folder = DatePartitionedFolder(spark, flagged_path)
    folder.recover()
    dates: set[Day] = {day for day in folder.dates() if day and first <= day <= last}
    if dates:
        reflagged_df = flag_dates(
            folder.read(include_previous_days(dates)), dates, limits
        )
        folder.rewrite_dates(reflagged_df, folder.layout(dates))
    return dates


def compact(
    spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES
) -> set[Day]:
    """Compact a folder's small files between its writer's runs and return the rewritten dates.

    Rejects folders written by Spark's streaming file sink, which the cleaning stream does not use.
    """
    if Location(spark, f"{path}/_spark_metadata").exists():
        raise ValueError(
            f"{path} belongs to a stream, whose log would go on naming the old files"
        )
    return DatePartitionedFolder(spark, path).compact(target_bytes)
