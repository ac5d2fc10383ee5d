"""Trailing windows with a fixed lookback time.

A plain range window puts all rows of a key into one task. Here each key's timeline is split into
periods that are windowed independently. Rows near the end of a period are copied into the next as
overlap rows, marked with ``_lent = 1``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    timestamp_seconds,
    to_date,
    unix_seconds,
    when,
    xxhash64,
)

from tillwatch.functions.dates import to_day
from tillwatch.functions.times import DAY, HOUR, period_number
from tillwatch.operators.layout import FILE_COLUMN, MEASURED, FileLayout, Layout
from tillwatch.operators.skew import get_skew_threshold, estimate_large_groups
from tillwatch.sources.workspace import ScratchTable

SECOND_COLUMN = "epoch_second"

# Approximate size of one transaction in Parquet.
_STORED_ROW_BYTES = 50


@dataclass(frozen=True)
class TrailingSum:
    """The sum of ``value`` from ``seconds`` before a row through its own second, inclusive."""

    value: Column
    seconds: int


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sums: Mapping[str, TrailingSum],
    layout: Layout = None,
) -> DataFrame:
    """Add a column for each trailing sum in ``sums``, partitioned by ``keys``.

    For a row with a null timestamp, the window is exactly its key's rows with null timestamps.

    Full rows are read, shuffled and sorted once. Before that, this call eagerly scans the keys,
    timestamps and values to find the periods in which a key has too many rows for one task, even if
    they all fall in one second, and computes their totals. Those periods are salted.

    With a ``layout``, the same shuffle also partitions the rows for writing by the date of
    ``time_col``.
    """
    lookback = max(spec.seconds for spec in sums.values())
    period_length = _choose_period_length(lookback, within_dates=layout is not None)
    input_exprs = {SECOND_COLUMN: unix_seconds(time_col)} | {
        name: spec.value for name, spec in sums.items()
    }
    periods_df = _assign_periods(df.withColumns(input_exprs), period_length, lookback)
    group_keys = ["_period", *keys]

    # Scale splits with the period so their data outweighs the per-second totals copied to each.
    rows_per_split = get_skew_threshold(df.sparkSession) * ceil(period_length / DAY)
    stats = _collect_skew_stats(
        periods_df,
        group_keys,
        list(sums),
        rows_per_split,
        count_days=layout == MEASURED,
    )
    if stats.metrics["crowded_seconds"]:
        totals = stats.rows.filter("_shares > 1").select(
            *group_keys, SECOND_COLUMN, "_shares", *sums
        )
        periods_df = _salt_skewed_groups(periods_df, totals, group_keys, list(sums))
        group_keys = [*group_keys, "_share"]
    else:
        stats.discard()
    if layout == MEASURED:
        bytes_by_date = {
            to_day(day): n * _STORED_ROW_BYTES for day, n in stats.metrics["days"]
        }
        layout = FileLayout.for_sizes(df.sparkSession, bytes_by_date)
    if layout is not None:
        day = to_date(timestamp_seconds(col("_period") * period_length))
        periods_df = layout.gather(periods_df, day, xxhash64(*group_keys))
        group_keys = [*group_keys, FILE_COLUMN]

    window = Window.partitionBy(*group_keys).orderBy(SECOND_COLUMN)
    totals = {
        name: _trailing_sum(name, spec.seconds, window) for name, spec in sums.items()
    }
    return periods_df.withColumns(totals).filter("_lent = 0").select(*df.columns, *sums)


def with_timeline_windows(
    per_second_df: DataFrame,
    keys: Sequence[str],
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add per-key window columns from ``build_columns``, looking back at most ``lookback`` seconds.

    ``per_second_df`` must have a bounded number of rows per key and ``SECOND_COLUMN``, so that the
    period length limits the size of each window partition.
    """
    window = Window.partitionBy("_period", *keys).orderBy(SECOND_COLUMN)
    periods_df = _assign_periods(
        per_second_df, _choose_period_length(lookback), lookback
    )
    return (
        periods_df.withColumns(dict(build_columns(window)))
        .filter("_lent = 0")
        .drop("_period", "_lent")
    )


def count_trailing_distinct(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, lookback: int
) -> DataFrame:
    """Count distinct ``value_col`` values exactly over the last ``lookback`` seconds, inclusive.

    The timeline is split into periods of ``lookback`` seconds. The result has ``keys``,
    ``time_col``, ``distinct_count`` and ``row_count`` for every second in which a value first
    appears in a period; the count cannot increase at any other time. ``row_count`` is the number of
    rows with those values in the period.

    No sets are collected: each value adds 1 on entering the window and subtracts 1 on leaving it.
    """
    second = col(SECOND_COLUMN)
    intervals_df = _build_presence_intervals(df, keys, time_col, value_col, lookback)

    def build_event(event_time: Column, delta: Column, row_count: Column) -> Column:
        return struct(
            event_time.alias(SECOND_COLUMN),
            delta.alias("_change"),
            row_count.alias("row_count"),
        )

    entry_time = col("_enters")
    exit_time = col("_leaves")
    zero = lit(0).cast("long")
    stays_in_window = coalesce(entry_time <= exit_time, lit(False))
    # A value may be in the window at the start of the period, may leave it, and may re-enter it.
    events = array(
        build_event(
            when(exit_time.isNotNull(), col("_period") * lookback), lit(1), zero
        ),
        build_event(when(~stays_in_window, exit_time), lit(-1), zero),
        build_event(entry_time, (~stays_in_window).cast("int"), col("_rows")),
    )
    window = Window.partitionBy(*keys, "_period").orderBy(SECOND_COLUMN)
    return (
        intervals_df.select(*keys, "_period", inline(events))
        .filter(second.isNotNull())
        .groupBy(*keys, "_period", SECOND_COLUMN)
        .agg(F.sum("_change").alias("_change"), F.sum("row_count").alias("row_count"))
        .withColumn("distinct_count", F.sum("_change").over(window))
        .filter(col("row_count") > 0)
        .select(
            *keys,
            timestamp_seconds(second).alias(time_col),
            "distinct_count",
            "row_count"
        )
    )


def _build_presence_intervals(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, lookback: int
) -> DataFrame:
    """Compute each value's window entry and exit times per period.

    ``_enters`` is its first occurrence in the period, and ``_leaves`` is when its rows from the
    previous period expire. A period is as long as the window, so a value that enters remains until
    the period ends.
    """
    second = col(SECOND_COLUMN)
    is_overlap = col("_lent") == 1
    return (
        df.select(*keys, value_col, unix_seconds(time_col).alias(SECOND_COLUMN))
        .withColumn("_lent", explode(lit([0, 1])))
        .groupBy(
            *keys,
            value_col,
            (period_number(second, lookback) + col("_lent")).alias("_period")
        )
        .agg(
            F.min(when(~is_overlap, second)).alias("_enters"),
            F.max(when(is_overlap, second + lookback + 1)).alias("_leaves"),
            count_if(~is_overlap).alias("_rows"),
        )
    )


def _choose_period_length(lookback: int, within_dates: bool = False) -> int:
    """Return a period length that keeps overlap small and is a divisor or multiple of one day."""
    min_length = max(lookback, min(4 * lookback, DAY)) if within_dates else 4 * lookback
    period_length = 3 * HOUR
    while period_length < min_length:
        period_length *= 2
    return period_length


def _assign_periods(df: DataFrame, period_length: int, lookback: int) -> DataFrame:
    """Add ``_period``, copying rows needed by the next period into it with ``_lent = 1``."""
    second = col(SECOND_COLUMN)
    period = period_number(second, period_length)
    offsets = when(
        period_number(second + lookback, period_length) > period, lit([0, 1])
    ).otherwise(lit([0]))
    return df.withColumn("_lent", explode(offsets)).withColumn(
        "_period", period + col("_lent")
    )


def _collect_skew_stats(
    df: DataFrame,
    group_keys: Sequence[str],
    sum_cols: Sequence[str],
    rows_per_split: int,
    count_days: bool,
) -> ScratchTable:
    """Compute per-second totals and split counts (``_shares``) for the skewed groups.

    With ``count_days``, also count the rows per day. All statistics reuse one shuffle of counts.
    ``sum_cols`` are among its grouping keys so that no branch prunes a column, which would make
    Spark scan the input again.
    """
    counts_df = df.groupBy(*group_keys, SECOND_COLUMN, *sum_cols).agg(
        count("*").alias("_rows")
    )
    group_hash = xxhash64(*group_keys)
    row_count = col("_rows")
    skewed_keys_df = broadcast(
        estimate_large_groups(counts_df, group_hash, rows_per_split, row_count)
    )
    stats_df = (
        counts_df.join(skewed_keys_df, group_hash == col("_group"))
        .groupBy(*group_keys, SECOND_COLUMN, "_shares")
        .agg(*(F.sum(col(name) * row_count).alias(name) for name in sum_cols))
    )
    metrics = {"crowded_seconds": count("_shares")}
    if count_days:
        by_day = counts_df.groupBy(period_number(col(SECOND_COLUMN), DAY).alias("_day"))
        daily_counts_df = by_day.agg(
            struct("_day", F.sum(row_count)).alias("_size")
        ).select("_size")
        stats_df = stats_df.unionByName(daily_counts_df, allowMissingColumns=True)
        metrics["days"] = collect_list("_size")
    return ScratchTable(stats_df, **metrics)


def _salt_skewed_groups(
    df: DataFrame,
    totals_df: DataFrame,
    group_keys: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Distribute the rows of each skewed group across its splits, with the salt in ``_share``.

    These rows have their ``sum_cols`` set to null, so their overlap copies can be dropped. The
    group's per-second totals are instead replicated to every split, which gives the same sums as
    the unsalted group.
    """
    is_skewed = xxhash64(*group_keys) == col("_group")
    num_splits = col("_shares")
    skewed_keys_df = broadcast(
        totals_df.select(xxhash64(*group_keys).alias("_group"), num_splits).distinct()
    )
    totals_df = totals_df.withColumn(
        "_share", explode(sequence(lit(0), num_splits - 1))
    )
    # The partition ID spreads even duplicate rows and, unlike a random salt, is stable on retry.
    salt = {
        "_share": pmod(
            spark_partition_id() + F.hash(SECOND_COLUMN).cast("long"), num_splits
        )
    }
    masked_cols = {name: when(num_splits.isNull(), col(name)) for name in sum_cols}
    filtered_df = df.join(skewed_keys_df, is_skewed, "left").filter(
        num_splits.isNull() | (col("_lent") == 0)
    )
    return filtered_df.withColumns(salt | masked_cols).unionByName(
        totals_df, allowMissingColumns=True
    )


def _trailing_sum(value_col: str, lookback: int, window: WindowSpec) -> Column:
    # Spark recomputes a sliding frame for every row; subtracting two running totals takes one pass.
    running_sum = F.sum(value_col).over(
        window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_sum = F.sum(value_col).over(
        window.rangeBetween(Window.unboundedPreceding, -lookback - 1)
    )
    return running_sum - coalesce(
        when(col(SECOND_COLUMN).isNotNull(), expired_sum), lit(0)
    )
