"""Tests for flag and rule reports, including boundary cases for each threshold."""

from datetime import date

from tests.builders import NOON, at, make_txn
from tillwatch.functions.times import DAY, HOUR
from tillwatch.transactions.rules import REASONS

HIGH, OFF, ROUND, FAST, FAILING = REASONS.values()
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


def make_account_txns(account: str, offsets: list[int], **fields) -> list[dict]:
    return [
        make_txn(
            at(offset),
            transaction_id=f"{account}{offset}",
            account_from=account,
            **fields,
        )
        for offset in offsets
    ]


# 26 valid rows, of which 6 are flagged. Accounts G and Y miss their rule's window by one second.
ROWS = [
    *make_account_txns("F", [0, 1, 2, 3, 4, 60]),
    *make_account_txns("G", [0, 1, 2, 3, 4, 61]),
    *make_account_txns("X", [0, 100, 200, 300], status="failed"),
    *make_account_txns("Y", [0, 100, 200, 301], status="failed"),
    *[make_txn(None, transaction_id="large", account_from="L", amount=1_000_000.5)] * 2,
    make_txn(transaction_id="round", account_from="R", amount=1_000_000.0),
    make_txn(transaction_id="modest", account_from="R", amount=100_000.0),
    make_txn(
        at(-7 * HOUR - 1),
        transaction_id="all three",
        account_from="N",
        amount=2_000_000.0,
    ),
    make_txn(at(-7 * HOUR), transaction_id="dawn", account_from="N"),
    make_txn(amount=5_000_000.0, channel="kiosk"),
]


def test_fraud_summary(given):
    columns = "total_count flagged_count clean_count flag_rate"
    given(ROWS)("fraud_summary", columns, (26, 6, 20, 23.08))
    given(ROWS[-1:])("fraud_summary", columns, (0, 0, 0, None))


def test_flag_breakdown_gives_ties_the_same_rank(given):
    expected = (HIGH, 2, 1), (ROUND, 2, 1), (FAST, 1, 3), (FAILING, 1, 3)
    given(ROWS)("flag_breakdown", "flag_reason flagged_count reason_rank", *expected)


def test_rule_hits_include_unreported_matches(given):
    given(ROWS)(
        "rule_hits",
        "transaction_id rule_name is_reported",
        *[("large", HIGH, True)] * 2,
        ("F60", FAST, True),
        ("X300", FAILING, True),
        ("round", ROUND, True),
        ("all three", HIGH, False),
        ("all three", OFF, False),
        ("all three", ROUND, True),
    )


def test_rule_overlap(given):
    given(ROWS)(
        "rule_overlap",
        f"{' '.join(REASONS)} txn_count account_count total_volume",
        (False, False, False, False, False, 20, 6, 100_190.0),
        (True, False, False, False, False, 2, 1, 2_000_001.0),
        (False, False, True, False, False, 1, 1, 1_000_000.0),
        (True, True, True, False, False, 1, 1, 2_000_000.0),
        (False, False, False, True, False, 1, 1, 10.0),
        (False, False, False, False, True, 1, 1, 10.0),
    )


def test_threshold_sweep(given):
    sweeps = {
        HIGH: [
            (250_000, 4, 3, 2),
            (500_000, 4, 3, 2),
            (1_000_000, 3, 2, 2),
            (2_000_000, 0, 0, 0),
        ],
        ROUND: [
            (10_000, 3, 2, 2),
            (50_000, 3, 2, 2),
            (100_000, 2, 2, 1),
            (500_000, 2, 2, 1),
        ],
        FAST: [(3, 6, 2, 6), (5, 1, 1, 1), (8, 0, 0, 0), (12, 0, 0, 0)],
        FAILING: [(1, 6, 2, 6), (2, 4, 2, 4), (3, 1, 1, 1), (5, 0, 0, 0)],
    }
    expected = [(rule, *row) for rule, rule_rows in sweeps.items() for row in rule_rows]
    columns = "rule_name rule_limit hit_count account_count sole_hit_count"
    given(ROWS)("threshold_sweep", columns, *expected)


REVIEWS = [
    (1, "large", at(60), False),
    (2, "large", at(60), True),
    (3, "large", at(90), None),
    (4, "round", at(200), False),
    (5, "round", at(100), True),
    (6, "G61", at(100), True),
    (7, "dawn", at(100), False),
    (8, "F60", at(100), None),
    (9, "no such id", at(100), True),
]


def test_rule_backtest_counts_latest_verdict_once_per_transaction(given):
    given(ROWS, fraud_reviews=REVIEWS)(
        "rule_backtest",
        "rule_name true_positives false_positives false_negatives true_negatives"
        " precision_rate recall_rate",
        (HIGH, 1, 0, 1, 2, 1.0, 0.5),
        (ROUND, 0, 1, 2, 1, 0.0, 0.0),
        *((rule, 0, 0, 2, 2, None, 0.0) for rule in (OFF, FAST, FAILING)),
        ("ANY", 1, 1, 1, 1, 0.5, 0.5),
    )


def test_review_backlog(given):
    given(ROWS, fraud_reviews=REVIEWS)(
        "review_backlog",
        "transaction_date flag_reason flagged_count waiting_count undecided_count confirmed_count"
        " cleared_count mean_wait_seconds",
        (None, HIGH, 1, 0, 0, 1, 0, 60.0),
        (MONDAY, ROUND, 2, 1, 0, 0, 1, 100.0),
        (MONDAY, FAST, 1, 0, 1, 0, 0, 40.0),
        (MONDAY, FAILING, 1, 1, 0, 0, 0, None),
    )


def test_top_flagged_accounts_returns_ten_per_day_and_breaks_ties_by_id(given):
    rows = [make_txn(account_from=payer, amount=200_000.0) for payer in "zzabcdefghiZ"]
    rows += [
        make_txn(account_from="z"),
        make_txn(at(DAY)),
        make_txn(None, amount=200_000.0),
    ]
    given(rows)(
        "top_flagged_accounts",
        "transaction_date daily_rank account_from txn_count flagged_count flagged_volume",
        (MONDAY, 1, "z", 3, 2, 400_000.0),
        *(
            (MONDAY, rank, payer, 1, 1, 200_000.0)
            for rank, payer in enumerate("Zabcdefgh", 2)
        ),
    )


def test_subtotals_distinguish_null_type_from_total(given):
    rows = [
        make_txn(amount=200_000.0),
        make_txn(None, transaction_type="", customer_id="C2"),
    ]
    payment = (1, 200_000.0, 1, 1)
    untyped = (1, 10.0, 0, 1)
    total = (2, 200_010.0, 1, 2)
    expected = [
        (channel_bit + type_bit + status_bit, channel, txn_type, status, *metrics)
        for channel_bit, channel in [(0, "web"), (4, None)]
        for type_bit, txn_type, metrics in [
            (0, "payment", payment),
            (0, None, untyped),
            (2, None, total),
        ]
        for status_bit, status in [(0, "success"), (1, None)]
    ]
    metrics = "txn_count total_volume flagged_count customer_count"
    columns = f"total_level channel transaction_type status {metrics}"
    given(rows)("channel_type_status_totals", columns, *expected)


def test_weekday_hour_activity_includes_empty_buckets(given):
    rows = [
        make_txn(amount=1.0),
        make_txn(amount=2.0),
        make_txn(at(HOUR - 1), amount=4.0, status="failed"),
    ]
    rows += [
        make_txn(at(7 * DAY), amount=90.0),
        make_txn(at(HOUR)),
        make_txn("2025-01-05 01:00:00"),
        make_txn(None),
    ]
    buckets = {
        (day, hour): (0, 0, 0, None) for day in range(1, 8) for hour in range(24)
    }
    buckets |= {
        (1, 12): (4, 1, 0, 3.0),
        (1, 13): (1, 0, 0, 10.0),
        (7, 1): (1, 0, 1, 10.0),
    }
    columns = (
        "weekday_no transaction_hour txn_count failed_count flagged_count median_amount"
    )
    given(rows)(
        "weekday_hour_activity",
        columns,
        *(key + metrics for key, metrics in buckets.items()),
    )


def test_daily_trend_uses_calendar_day_windows(given):
    volumes = {-7: 700_000.0, -6: 70.0, -1: 7.0, 0: 14.0}
    rows = [make_txn(at(days * DAY), amount=amount) for days, amount in volumes.items()]
    given([*rows, make_txn(channel="atm", amount=21.0), make_txn(None)])(
        "daily_trend",
        "channel transaction_date previous_day_volume avg_volume_7d month_to_date_volume"
        " flag_share_7d",
        ("web", date(2024, 12, 30), 0.0, 100_000.0, 700_000.0, 1.0),
        ("web", date(2024, 12, 31), 700_000.0, 100_010.0, 700_070.0, 1 / 2),
        ("web", date(2025, 1, 5), 0.0, 100_011.0, 7.0, 1 / 3),
        ("web", MONDAY, 7.0, 13.0, 21.0, 0.0),
        ("atm", MONDAY, 0.0, 3.0, 21.0, 0.0),
    )


def test_monthly_segment_report_uses_dimension_attributes(given):
    rows = [
        make_txn(amount=200_000.0),
        make_txn(at(DAY), customer_id="C2"),
        make_txn(at(-6 * DAY)),
        make_txn(None),
    ]
    tiers = {"C1": "Plus", "C2": "basic", "C3": "plus"}
    update = {
        "update_id": 1,
        "customer_id": "C2",
        "changed_at": NOON,
        "is_deleted": False,
    }
    given(
        [*rows, make_txn(customer_id="C3", account_from="a")],
        customer_master=[
            {"customer_id": customer_id, "account_tier": tiers[customer_id]}
            for customer_id in tiers
        ],
        customer_updates=[
            update | {"account_tier": "PLUS"},
            update | {"update_id": 2, "customer_id": "C3", "is_deleted": True},
        ],
        account_master=[("A", "C1", "Wallet", "xyz", None)],
        bank_holidays=[(TUESDAY, None)] * 2,
    )(
        "monthly_segment_report",
        "year month account_tier account_type currency txn_count customer_count total_volume"
        " flagged_count holiday_txn_count",
        (2025, 1, "plus", "wallet", "XYZ", 2, 2, 200_010.0, 1, 1),
        (2024, 12, "plus", "wallet", "XYZ", 1, 1, 10.0, 0, 0),
        (2025, 1, None, None, None, 1, 1, 10.0, 0, 0),
    )


def test_weekly_report_compares_only_with_previous_calendar_week(given):
    flagged_fields = {"amount": 200_000.0, "city": " ELM"}
    rows = [make_txn(at(days * DAY), **flagged_fields) for days in (-1, 0, 6, 14)] + [
        make_txn(None, **flagged_fields)
    ]
    weeks = [
        (date(2024, 12, 30), 1, 0),
        (MONDAY, 2, 1),
        (date(2025, 1, 20), 1, 0),
        (None, 1, None),
    ]
    items = ("total", None), ("reason", ROUND), ("channel", "web"), ("city", "elm")
    given(rows)(
        "publish_weekly_report",
        "week_start section item txn_count flagged_volume flagged_accounts previous_flagged",
        *(
            (week, *item, n, n * 2e5, 1, previous)
            for week, n, previous in weeks
            for item in items
        ),
    )
