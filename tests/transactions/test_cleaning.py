"""Tests for validating and normalising raw transactions."""

from datetime import date, datetime

from tests.builders import NOON, cleaned, raw, make_txn
from tests.comparison import collect_in_id_order, get_physical_plan, collect_sorted_rows
from tillwatch.quality.expectations import count_rows_per_step
from tillwatch.transactions.cleaning import clean, preview, get_rejected_rows
from tillwatch.transactions.layers import clean_rows

INVALID_CASES = [
    ({"transaction_id": None}, "missing_field"),
    ({"customer_id": ""}, "missing_field"),
    ({"account_from": None, "status": "lost"}, "missing_field"),
    ({"account_to": ""}, "missing_field"),
    ({"amount": None}, "missing_field"),
    ({"amount": float("nan")}, "missing_field"),
    ({"amount": 0.004}, "amount_not_positive"),
    ({"amount": float("-inf"), "account_to": "A"}, "amount_not_positive"),
    ({"account_to": "A", "channel": None}, "same_account"),
    ({"status": " success"}, "invalid_status"),
    ({"status": None, "channel": "kiosk"}, "invalid_status"),
    ({"channel": None}, "invalid_channel"),
]


def test_each_row_is_valid_or_rejected_by_first_failed_check(spark):
    invalid_rows = [
        make_txn(city=f"{i:02d}", **fields)
        for i, (fields, _) in enumerate(INVALID_CASES)
    ]
    raw_df = raw(spark, [*invalid_rows, make_txn(city="fine")])
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            get_rejected_rows(raw_df).select("city", "reject_reason")
        )
    ]
    assert reasons == [reason for _, reason in INVALID_CASES]
    assert collect_sorted_rows(clean(raw_df).select("city")) == [("fine",)]
    assert collect_sorted_rows(count_rows_per_step(raw_df)) == [
        (0, "raw", 13, 0),
        (1, "required_fields", 7, 6),
        (2, "positive_amount", 5, 2),
        (3, "different_accounts", 4, 1),
        (4, "valid_status", 2, 2),
        (5, "valid_channel", 1, 1),
    ]


def test_lowercases_codes_and_preserves_ids_and_city(spark):
    timestamp = datetime(2025, 1, 6, 23, 59, 59)
    codes = {"transaction_type": " Payment", "channel": "ATM", "status": "Failed"}
    row = make_txn(
        timestamp,
        transaction_id="T",
        account_to="a",
        amount=1.005,
        city=" Elm",
        **codes,
    )
    (result,) = collect_sorted_rows(cleaned(spark, [row]).drop("landed_at"))
    assert result[:6] == ("T", timestamp, "C1", "A", "a", 1.01)
    assert result[6:] == (" payment", "atm", "failed", " Elm", date(2025, 1, 6), 23)


def test_keeps_duplicates_unparseable_timestamps_and_infinite_amounts(spark):
    duplicate = make_txn()
    clean_df = cleaned(
        spark, [duplicate, duplicate, make_txn("soon"), make_txn(amount=float("inf"))]
    )
    assert collect_in_id_order(clean_df, "txn_timestamp") == [NOON, NOON, None, NOON]
    assert collect_in_id_order(clean_df, "transaction_hour") == [12, 12, None, 12]


def test_preview_is_independent_of_input_order(spark):
    rows = [make_txn(amount=float(i)) for i in range(1, 9)]
    assert collect_in_id_order(preview(cleaned(spark, rows[::-1]), 3), "amount") == [
        1,
        2,
        3,
    ]


def test_cleaning_plan_has_single_pushed_filter_and_no_shuffle(spark, typical_tables):
    plan = get_physical_plan(clean_rows(spark, typical_tables).select("amount"))
    assert plan.count("Filter (") == 1
    assert "PushedFilters: [IsNotNull(transaction_id)" in plan
    assert "Exchange" not in plan and "city" not in plan
