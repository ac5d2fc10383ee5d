"""Tests for timestamp, amount, date and text column expressions."""

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tillwatch.functions.amounts import (
    HALF_CENT,
    to_decimal_amount,
    parse_amount,
    round_to_cents,
)
from tillwatch.functions.dates import collect_epoch_days, is_in_dates, to_days
from tillwatch.functions.text import comparable_name
from tillwatch.functions.times import as_utc, parse_time, period_number

INFINITY = float("inf")


def apply_to_values(spark, column_fn, values, data_type: str) -> dict:
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(collect_sorted_rows(df.select("value", column_fn(col("value")))))


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    invalid_values = [
        *[
            "2025-02-29 10:00:00",
            "2025-01-02 24:00:00",
            "2025-01-02 23:59:60",
            "2025-1-2 3:04:05",
        ],
        *[
            "2025-01-02",
            "2025-01-02T10:00:00",
            "2025-01-02 10:00:00.5",
            "2025-01-02 10:00:00Z",
        ],
        *[
            " 2025-01-02 10:00:00",
            "2025-01-02 10:00:00\n",
            "0000-01-01 00:00:00",
            "now",
            "",
            None,
        ],
    ]
    expected = dict.fromkeys(invalid_values) | {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "1969-12-31 00:00:00": datetime(1969, 12, 31),
    }
    assert apply_to_values(spark, parse_time, expected, "string") == expected


def test_parse_amount_accepts_decimal_and_scientific_notation(spark):
    expected = dict.fromkeys(["1,250.00", "n/a", "5d", "0x1p3", "1e", " ", None]) | {
        " 5.0 ": 5.0,
        "2.5e3": 2500.0,
        "-.5": -0.5,
        "Inf": INFINITY,
        "-Infinity": -INFINITY,
    }
    assert apply_to_values(spark, parse_amount, expected, "string") == expected


def test_round_to_cents_rounds_decimal_representation_half_up(spark):
    rng = Random(0)
    amounts = [round(10 ** rng.uniform(-3, 12), rng.randint(0, 5)) for _ in range(5000)]
    amounts += [1.005, 2.675, 12.345, 0.004, 0.004999999999999999, 0.005]
    expected = {
        amount: float(Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for amount in amounts
    } | {INFINITY: INFINITY, 1e308: 1e308}
    assert apply_to_values(spark, round_to_cents, expected, "double") == expected
    assert all(
        (amount >= HALF_CENT) == (rounded > 0) for amount, rounded in expected.items()
    )


def test_decimal_amounts_sum_without_floating_point_error(spark):
    df = make_df(spark, [(0.1,), (0.2,), (-0.3,)], "amount double")
    assert df.agg(F.sum(to_decimal_amount(col("amount")))).first()[0] == 0


def test_comparable_name_lowercases_trims_and_preserves_accents(spark):
    expected = {
        "  ÅBY ": "åby",
        "Aby": "aby",
        "ΩΜΕΓΑ": "ωμεγα",
        "\tElm": "\telm",
        " ": None,
    }
    assert apply_to_values(spark, comparable_name, expected, "string") == expected


def test_period_number_floors_negative_epoch_seconds(spark):
    expected = {-61: -2, -60: -1, -1: -1, 0: 0, 59: 0, 60: 1}
    assert (
        apply_to_values(
            spark, lambda seconds: period_number(seconds, 60), expected, "long"
        )
        == expected
    )


def test_date_sets_support_null_and_extreme_dates(spark):
    dates = {None, date.min, date(1582, 10, 10), date(2025, 1, 6), date.max}
    df = make_df(spark, [(day,) for day in [*dates, date(2025, 1, 7)]], "day date")
    filtered_df = df.filter(is_in_dates(col("day"), dates))
    assert to_days(filtered_df.agg(collect_epoch_days("day")).first()[0]) == dates
    assert df.filter(is_in_dates(col("day"), [])).isEmpty()


def test_naive_datetimes_and_dates_are_treated_as_utc():
    midnight = datetime(2025, 1, 6, tzinfo=UTC)
    non_utc_time = datetime(2025, 1, 6, 2, tzinfo=timezone(timedelta(hours=2)))
    assert (
        as_utc(date(2025, 1, 6))
        == as_utc(datetime(2025, 1, 6))
        == as_utc(non_utc_time)
        == midnight
    )
