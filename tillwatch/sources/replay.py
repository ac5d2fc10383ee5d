"""Replay stored history in arrival order to backfill or test incremental jobs.

All splits are disjoint and exhaustive: each input row belongs to exactly one batch.
"""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, unix_seconds

from tillwatch.functions.times import HOUR, as_utc, period_number
from tillwatch.sources.files import Location
from tillwatch.sources.workspace import new_folder


def get_arrival_cutoffs(raw_df: DataFrame, num_batches: int) -> list[datetime]:
    """Return hour-aligned cutoffs that split the arrival range evenly; the last is after all rows."""
    hours = _compute_boundaries(
        raw_df, period_number(unix_seconds("landed_at"), HOUR), num_batches
    )
    return [datetime.fromtimestamp(hour * HOUR, UTC) for hour in hours]


def get_hour_cutoffs(hours: Sequence[datetime], num_batches: int) -> list[datetime]:
    """Return cutoffs that split sorted landing hours evenly; the last is after all of them."""
    hours = hours or [datetime.now(UTC)]
    last_hours = (
        hours[(len(hours) * i - 1) // num_batches] for i in range(1, num_batches + 1)
    )
    return [last_hour + timedelta(hours=1) for last_hour in last_hours]


def split_by_arrival(raw_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split ``raw_df`` into ``num_batches`` batches of whole landing hours, oldest first."""
    return _split_at_boundaries(
        raw_df, col("landed_at"), get_arrival_cutoffs(raw_df, num_batches)[:-1]
    )


def split_by_position(
    df: DataFrame, position: Column, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into batches by ascending ``position``, which must be a non-null integer."""
    return _split_at_boundaries(
        df, position, _compute_boundaries(df, position, num_batches)[:-1]
    )


def split_off_last_day(raw_df: DataFrame) -> list[DataFrame]:
    """Split into two batches: rows before the latest landing date, and rows on that date."""
    last_date = raw_df.agg(to_date(F.max("landed_at"))).first()[0]
    return _split_at_boundaries(
        raw_df, col("landed_at"), [as_utc(last_date or datetime.now(UTC))]
    )


def deliver_batches(raw_df: DataFrame, folder: str, num_batches: int) -> Iterator[int]:
    """Stage ``raw_df`` as Parquet and move one batch per iteration into a stream's input folder."""
    spark = raw_df.sparkSession
    cutoff_flags = [
        (col("landed_at") >= cutoff).cast("int")
        for cutoff in get_arrival_cutoffs(raw_df, num_batches)
    ]
    staging_dir = Location(spark, new_folder(spark, "deliveries"))
    raw_df.withColumn("delivery", sum(cutoff_flags)).write.partitionBy(
        "delivery"
    ).parquet(staging_dir.path)
    target_dir = Location(spark, folder)
    target_dir.make_folder()
    for batch_id in range(num_batches):
        batch_dir = staging_dir / f"delivery={batch_id}"
        if batch_dir.exists():
            batch_dir.move_to(target_dir / f"delivery-{batch_id}")
        yield batch_id


def _compute_boundaries(df: DataFrame, position: Column, num_batches: int) -> list[int]:
    """Return the exclusive upper bounds of ``num_batches`` equal ranges covering ``position``."""
    min_pos, max_pos = (
        bound or 0 for bound in df.agg(F.min(position), F.max(position)).first()
    )
    return [
        min_pos + (max_pos + 1 - min_pos) * i // num_batches
        for i in range(1, num_batches + 1)
    ]


def _split_at_boundaries(
    df: DataFrame, position: Column, boundaries: list
) -> list[DataFrame]:
    batches = []
    for start, end in pairwise([None, *boundaries, None]):
        batch_df = df if start is None else df.filter(position >= start)
        batches.append(batch_df if end is None else batch_df.filter(position < end))
    return batches
