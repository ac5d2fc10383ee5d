"""Tests for data quality reports. The malformed uploads are synthetic test data."""

from datetime import date

from tests.builders import NOON, at, make_txn
from tillwatch.functions.times import DAY, HOUR
from tillwatch.sources.landing import CSV_HEADER

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
HEADER = ",".join(CSV_HEADER)
LINE = 't,,C,A,B,5,,web,failed,"Elm, ""Old"""'


def test_column_profiles(given):
    cities = ["elm", "elm", "Elm", "Elm", "", None, "🌳🌳🌳🌳"]
    given([make_txn(None, transaction_id="t", city=city) for city in cities])(
        "profile_columns",
        "column_name null_count empty_count distinct_count min_length max_length"
        " top_value top_count",
        ("city", 1, 1, 4, 0, 4, "Elm", 2),
        ("txn_timestamp", 7, 0, 0, None, None, None, 0),
        ("transaction_id", 0, 0, 1, 1, 1, "t", 7),
        ("customer_id", 0, 0, 1, 2, 2, "C1", 7),
        ("account_from", 0, 0, 1, 1, 1, "A", 7),
        ("account_to", 0, 0, 1, 1, 1, "B", 7),
        ("transaction_type", 0, 0, 1, 7, 7, "payment", 7),
        ("channel", 0, 0, 1, 3, 3, "web", 7),
        ("status", 0, 0, 1, 7, 7, "success", 7),
    )


def test_audit_landed_files(given):
    malformed_csv = (
        f'﻿{HEADER.upper()}\r\n{LINE}\r\n \r\n{LINE},\r\nt,,C,A,B,"1,000"\r\nt,,,,,,,,,'
    )
    uploads = [
        ("b", malformed_csv),
        ("a", malformed_csv),
        ("headless", f"{LINE}\n{LINE}"),
    ]
    uploads += [("bare", HEADER), ("bare too", HEADER), ("empty", "")]
    given(landing_files=uploads)(
        "audit_landed_files",
        "file_path header_ok data_lines short_lines long_lines bad_amounts copy_of",
        ("a", True, 4, 1, 1, 1, None),
        ("b", True, 4, 1, 1, 1, "a"),
        ("headless", False, 1, 0, 0, 0, None),
        ("bare", True, 0, 0, 0, 0, None),
        ("bare too", True, 0, 0, 0, 0, None),
        ("empty", False, 0, 0, 0, 0, None),
    )


def test_line_with_a_million_fields_parses_as_one_row(given):
    expect = given(
        landing_files=[("wide.csv", f"{HEADER}\n{LINE}" + ',x,"y"' * 499_995)]
    )
    for query_name in ("read_landed_files", "clean_landed_files", "stream_clean_files"):
        expect(query_name, "transaction_id amount city", ("t", 5.0, 'Elm, "Old"'))
    expect("audit_landed_files", "data_lines long_lines bad_amounts", (1, 1, 0))


def test_classifies_duplicate_transaction_ids(given):
    late_arrival = {"landed_at": at(DAY)}
    rows = [
        make_txn(transaction_id=txn_id, city=None)
        for txn_id in ("again", "settled", "changed", "once")
    ]
    rows.append(rows[0] | late_arrival | {"status": "SUCCESS", "city": ""})
    rows += [rows[1] | {"status": "pending"}] * 2
    rows.append(rows[2] | late_arrival | {"status": "pending", "amount": 11.0})
    given(rows)(
        "repeated_transaction_ids",
        "transaction_id row_count version_count repeat_kind first_landed_at last_landed_at",
        ("again", 2, 1, "redelivery", NOON, at(DAY)),
        ("settled", 3, 2, "status_change", NOON, NOON),
        ("changed", 2, 2, "conflict", NOON, at(DAY)),
    )


def test_landing_freshness_rounds_lags_down(given):
    rows = [make_txn(at(offset), landed_at=at(0.9)) for offset in (-3601, -3600, 0, 1)]
    given([*rows, make_txn("yesterday", channel="kiosk", landed_at=at(2 * HOUR))])(
        "landing_freshness",
        "landing_hour row_count untimed_count late_count early_count max_lag_seconds",
        (NOON, 4, 0, 1, 1, 3601),
        (at(HOUR), 0, 0, 0, 0, None),
        (at(2 * HOUR), 1, 1, 0, 0, None),
    )


def test_reference_integrity(given):
    rows = [
        make_txn(),
        make_txn(at(DAY), customer_id="C2", account_to="b"),
        make_txn(None, customer_id="c1"),
    ]
    rows += [make_txn(account_from="B", account_to="A"), make_txn(account_from="Z")]
    given(
        rows,
        customer_master=[
            {"customer_id": "C1"},
            {"customer_id": "C2", "is_active": False},
        ],
        account_master=[
            ("A", "C1", None, None, TUESDAY),
            ("B", None, None, None, None),
        ],
    )(
        "reference_integrity",
        "transaction_date txn_count unknown_customer inactive_customer unknown_payer unknown_payee"
        " not_owner before_opening",
        (MONDAY, 3, 0, 0, 1, 0, 0, 1),
        (TUESDAY, 1, 0, 1, 0, 1, 1, 0),
        (None, 1, 1, 0, 0, 0, 1, 0),
    )


def test_layers_reconcile_by_landing_date(given):
    pending = make_txn(status="pending", amount=1.005)
    settled = pending | {"status": "failed", "amount": 2.0, "landed_at": at(DAY)}
    given(
        [
            pending,
            make_txn(),
            make_txn(amount=0.004),
            settled,
            settled,
            make_txn(at(2 * DAY), status="?"),
        ]
    )(
        "reconcile_layers",
        "landing_date raw_rows rejected_rows clean_rows superseded_rows current_rows clean_volume"
        " current_volume",
        (MONDAY, 3, 1, 2, 1, 1, 11.01, 10.0),
        (TUESDAY, 2, 0, 2, 1, 1, 4.0, 2.0),
        (date(2025, 1, 8), 1, 1, 0, 0, 0, 0.0, 0.0),
    )
