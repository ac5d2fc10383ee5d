"""Tests for trailing time windows against a brute-force reference."""

from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.builders import MIDNIGHT, at, make_df
from tests.comparison import (
    assert_same_rows,
    get_max_task_share,
    get_physical_plan,
    collect_sorted_rows,
)
from tillwatch.functions.times import DAY, WEEK
from tillwatch.operators import trailing
from tillwatch.operators.layout import MEASURED, FileLayout
from tillwatch.operators.skew import find_skewed_groups
from tillwatch.operators.trailing import (
    TrailingSum,
    count_trailing_distinct,
    with_trailing_sums,
)

SCHEMA = "key string, time timestamp, value long"


def make_sample_rows(window_seconds: int) -> list[tuple]:
    """Build rows near multiples of the window length from midnight, with tied and null timestamps."""
    rng = Random(window_seconds)
    offsets = [
        step * window_seconds + delta for step in range(-9, 9) for delta in (-1, 0, 1)
    ]
    times = [None] * 5 + [at(offset, MIDNIGHT) for offset in offsets]
    keys = ["hot"] * 6 + ["a", "b", None]
    return [
        (rng.choice(keys), rng.choice(times), rng.randint(-5, 9)) for _ in range(300)
    ]


def get_window_values(
    rows: list[tuple], key, window_end, window_seconds: int
) -> list[int]:
    def is_in_window(row_time) -> bool:
        if None in (window_end, row_time):
            return window_end is row_time
        return 0 <= (window_end - row_time).total_seconds() <= window_seconds

    return [
        value
        for row_key, row_time, value in rows
        if row_key == key and is_in_window(row_time)
    ]


@pytest.mark.parametrize("reach", [0, 300, WEEK])
def test_trailing_sums_match_brute_force(spark, whole_and_divided, reach):
    rows = make_sample_rows(reach)
    sums = {
        "total": TrailingSum(col("value"), reach),
        "rows": TrailingSum(lit(1), reach // 5),
    }
    expected = [
        (
            *row,
            sum(get_window_values(rows, *row[:2], reach)),
            len(get_window_values(rows, *row[:2], reach // 5)),
        )
        for row in rows
    ]
    result = with_trailing_sums(make_df(spark, rows, SCHEMA), ["key"], "time", sums)
    assert_same_rows(collect_sorted_rows(result), expected)


@pytest.mark.parametrize("time", [MIDNIGHT, None])
def test_duplicate_rows_are_distributed_across_tasks(spark, divided, time):
    duplicates_df = spark.range(240, numPartitions=24).select(
        lit("hot").alias("key"), lit(time and str(time)).cast("timestamp").alias("time")
    )
    counts_df = with_trailing_sums(
        duplicates_df, ["key"], "time", {"rows": TrailingSum(lit(1), 60)}
    )
    assert collect_sorted_rows(counts_df) == [("hot", time, 240)] * 240
    assert get_max_task_share(counts_df) < 0.4


@pytest.mark.parametrize(("second", "periods"), [(-301, 1), (-300, 2)])
def test_skew_at_period_end_carries_into_next_period(spark, second, periods):
    schema = "key string, epoch_second long, value long"
    df = make_df(spark, [("hot", DAY + second, 1)] * 100, schema)
    periods_df = trailing._assign_periods(df, DAY, 300)
    skew_stats = trailing._collect_skew_stats(
        periods_df, ["_period", "key"], ["value"], 3, count_days=False
    )
    assert (
        collect_sorted_rows(skew_stats.rows.select("value", "_shares"))
        == [(100, 34)] * periods
    )


@pytest.mark.parametrize("reach", [300, DAY])
@pytest.mark.parametrize("files", [2, None])
def test_layout_limits_files_per_date_and_preserves_sums(
    spark, whole_and_divided, reach, files
):
    rows = make_sample_rows(reach)
    sums = {"total": TrailingSum(col("value"), reach)}
    dates = {None, *(MIDNIGHT.date() + timedelta(offset) for offset in range(-10, 10))}
    layout = FileLayout(dict.fromkeys(dates, files)) if files else MEASURED
    result = with_trailing_sums(
        make_df(spark, rows, SCHEMA), ["key"], "time", sums, layout
    )
    result_rows = collect_sorted_rows(result.withColumn("task", spark_partition_id()))
    expected = [(*row, sum(get_window_values(rows, *row[:2], reach))) for row in rows]
    assert_same_rows([row[:-1] for row in result_rows], expected)
    partition_dates = {
        (partition_id, time and time.date())
        for _, time, _, _, partition_id in result_rows
    }
    assert max(Counter(day for _, day in partition_dates).values()) == (files or 1)
    assert max(partition_id for partition_id, _ in partition_dates) < 8


def test_layout_uses_single_shuffle_and_keeps_unlisted_dates(spark):
    df = make_df(spark, make_sample_rows(300), SCHEMA)
    sums = {"rows": TrailingSum(lit(1), 300)}
    partitioned_df = with_trailing_sums(
        df, ["key"], "time", sums, FileLayout({MIDNIGHT.date(): 3})
    )
    assert get_physical_plan(partitioned_df).count("- Exchange") == 1
    assert collect_sorted_rows(partitioned_df) == collect_sorted_rows(
        with_trailing_sums(df, ["key"], "time", sums)
    )


def test_distinct_counts_are_exact_and_include_peak(spark):
    rng = Random(0)
    times = [at(rng.randrange(90)) for _ in range(150)]
    rows = [(rng.choice("ab"), time, rng.randrange(9)) for time in times]
    counts = collect_sorted_rows(
        count_trailing_distinct(
            make_df(spark, rows, SCHEMA), ["key"], "time", "value", 10
        )
    )
    expected = {
        (key, time): len(set(get_window_values(rows, key, time, 10)))
        for key, time, _ in rows
    }
    assert all(
        distinct_count == expected[key, time] for key, time, distinct_count, _ in counts
    )
    assert max(distinct_count for _, _, distinct_count, _ in counts) == max(
        expected.values()
    )
    assert sum(row_count for *_, row_count in counts) == len(rows)


def test_sampling_detects_skewed_group_and_estimates_size(spark, divided):
    group_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    ((skewed_key, num_splits),) = find_skewed_groups(
        spark.range(300_000), group_key, 5000
    ).collect()
    assert skewed_key == -1 and 15 <= num_splits <= 25
    assert find_skewed_groups(spark.range(300_000), col("id") % 1000, 5000) is None
