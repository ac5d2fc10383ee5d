"""Tests for the five fraud rules, their time windows and their precedence."""

from datetime import date, timedelta
from random import Random

import pytest

from tests.builders import MIDNIGHT, at, cleaned, make_txn, write_tables
from tests.comparison import collect_in_id_order, get_physical_plan, collect_sorted_rows
from tests.costs import measured
from tillwatch.operators.layout import MEASURED
from tillwatch.transactions.layers import clean_rows, load_flagged_rows
from tillwatch.transactions.reflagging import (
    get_affected_dates,
    flag_dates,
    include_previous_days,
)
from tillwatch.transactions.rules import RuleLimits, flag, with_activity

HIGH = "HIGH_VALUE_TRANSACTION"
NIGHT = "OFF_HOURS_TRANSACTION"
ROUND = "ROUND_AMOUNT"
FAST = "HIGH_VELOCITY"
FAILING = "MULTIPLE_FAILURES"


def reasons(spark, rows, **thresholds) -> list[str | None]:
    return collect_in_id_order(
        flag(cleaned(spark, rows), RuleLimits(**thresholds)), "flag_reason"
    )


def test_amount_thresholds_are_exclusive(spark):
    expected = {
        100_000.0: None,
        101_000.0: ROUND,
        101_000.01: None,
        1_000_000.004: ROUND,
        1_000_000.01: HIGH,
        2_000_000.0: ROUND,
        float("inf"): HIGH,
    }
    rows = [make_txn(amount=amount, account_from=str(amount)) for amount in expected]
    assert reasons(spark, rows) == list(expected.values())


def test_off_hours_rule_applies_from_1am_until_5am(spark):
    rows = [make_txn(at(second, MIDNIGHT)) for second in (3599, 3600, 17999, 18000)] + [
        make_txn(None)
    ]
    assert reasons(spark, rows) == [None, NIGHT, NIGHT, None, None]


def test_last_matching_rule_takes_precedence(spark):
    two_am = at(7200, MIDNIGHT)
    rows = [
        make_txn(two_am, amount=1_000_001.0, account_from="W"),
        make_txn(two_am, amount=2e6),
    ]
    rows += [make_txn(two_am, amount=2e6, account_from="Y") for _ in range(6)]
    rows += [
        make_txn(two_am, amount=2e6, account_from="Z", status="failed")
        for _ in range(6)
    ]
    assert reasons(spark, rows) == [NIGHT, ROUND, *[FAST] * 6, *[FAILING] * 6]


def test_window_includes_both_bounds_and_timestamp_ties(spark):
    clean_df = cleaned(
        spark, [make_txn(at(second - 30, MIDNIGHT)) for second in (0, 60, 60, 121)]
    )
    assert collect_in_id_order(with_activity(clean_df), "recent_count") == [1, 3, 3, 1]


def test_multiple_failures_rule_flags_subsequent_success(spark):
    rows = [make_txn(at(second), status="failed") for second in (0, 60, 120, 180)]
    rows += [make_txn(at(300)), make_txn(at(301))]
    assert reasons(spark, rows) == [None, None, None, FAILING, FAILING, None]


def test_null_timestamps_share_a_separate_window_unless_disabled(spark):
    rows = [make_txn(None) for _ in range(6)] + [
        make_txn(),
        make_txn(None, account_from="Z"),
    ]
    assert reasons(spark, rows) == [*[FAST] * 6, None, None]
    assert reasons(spark, rows, count_untimed=False) == [None] * 8


def test_thresholds_are_configurable(spark):
    rows = [make_txn(at(0), amount=51.0), make_txn(at(4000)), make_txn(at(4000 + 7200))]
    thresholds = {"high_value": 50, "high_velocity": 1, "velocity_seconds": 7199}
    assert reasons(spark, rows, **thresholds) == [HIGH, FAST, None]


@pytest.mark.parametrize("limits", [{"velocity_seconds": -1}, {"round_multiple": 0}])
def test_rejects_invalid_thresholds(limits):
    with pytest.raises(ValueError):
        RuleLimits(**limits)


def test_flag_dates_matches_full_run_regardless_of_input_order(
    spark, whole_and_divided
):
    rng = Random(0)
    timestamps = [None, *(at(second, MIDNIGHT) for second in range(-900, 900, 20))]
    rows = [
        make_txn(
            rng.choice(timestamps), status=rng.choice(["success"] * 4 + ["failed"])
        )
        for _ in range(100)
    ]
    expected_df = flag(cleaned(spark, rows)).filter(
        "not transaction_date <=> '2025-01-06'"
    )
    actual_df = flag_dates(cleaned(spark, rows[::-1]), {MIDNIGHT.date(), None})
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_late_row_affects_next_date_only_within_lookback_window(spark):
    today = MIDNIGHT.date() - timedelta(1)
    tomorrow = MIDNIGHT.date()
    assert get_affected_dates(
        cleaned(spark, [make_txn(at(-301, MIDNIGHT)), make_txn(None)])
    ) == {today, None}
    assert get_affected_dates(cleaned(spark, [make_txn(at(-300, MIDNIGHT))])) == {
        today,
        tomorrow,
    }
    assert include_previous_days({tomorrow, date.min, None}) == {
        today,
        tomorrow,
        date.min,
        None,
    }


def test_both_windows_share_one_shuffle_and_one_sort(spark, typical_tables):
    plan = get_physical_plan(load_flagged_rows(spark, typical_tables))
    assert [
        plan.count(operator)
        for operator in ("Exchange", "Sort ", "Window ", "FileScan")
    ] == [1] * 4


@pytest.mark.parametrize("layout", [None, MEASURED])
def test_feed_is_scanned_twice_regardless_of_skew(
    spark, tmp_path, whole_and_divided, layout
):
    rows = [make_txn(at(i % 2), status="failed") for i in range(3000)]
    clean_df = clean_rows(spark, write_tables(tmp_path, raw_transactions=rows))
    with measured(spark) as metrics:
        flagged_table = flag(clean_df, layout=layout).toArrow()
    assert set(flagged_table["flag_reason"].to_pylist()) == {"MULTIPLE_FAILURES"}
    assert 6000 <= metrics.read <= 6000 + 10
