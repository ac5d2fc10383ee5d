"""Tests for payment pattern queries, including boundary cases for each threshold."""

from datetime import date

from tests.builders import MIDNIGHT, NOON, at, make_txn
from tillwatch.functions.times import DAY, HOUR, WEEK

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


def make_payment(
    name: str, route: str, second: int | None, amount: float = 10.0, **fields
) -> dict:
    """Build a payment whose payer and payee account IDs are the two characters of ``route``."""
    accounts = dict(zip(["account_from", "account_to"], route))
    timestamp = None if second is None else at(second)
    return make_txn(timestamp, transaction_id=name, amount=amount, **accounts, **fields)


def test_city_hops(given):
    visits = [
        (0, "Åby"),
        (1, " åBY "),
        (2, " "),
        (3601, "Elm"),
        (7202, "Oak"),
        (7202, "Aby"),
    ]
    rows = [
        make_payment(f"t{n}", "AB", offset, city=city)
        for n, (offset, city) in enumerate(visits)
    ]
    given([*rows, make_txn(customer_id="C2", city="Ash"), make_txn(None, city="Ash")])(
        "city_hops",
        "transaction_id city previous_transaction_id previous_city gap_seconds",
        ("t3", "elm", "t1", "åby", 3600),
        ("t5", "aby", "t4", "oak", 0),
    )


def test_double_payments(given):
    matching = [
        make_payment(txn_id, "AB", offset)
        for txn_id, offset in zip("aabcd", [0, 0, 0, 60, 121])
    ]
    non_matching = [
        make_payment("e", "AC", 1),
        make_payment("f", "AB", 2, 10.01),
        make_payment("g", "AB", 90, status="failed"),
    ]
    columns = "transaction_id previous_transaction_id gap_seconds"
    given(matching + non_matching)(
        "double_payments", columns, ("b", "a", 0), ("c", "b", 60)
    )


def test_new_payee_payments(given):
    large_amount = 100_000.01
    rows = [
        make_payment("opening", "AB", 0),
        make_payment("too soon", "AC", WEEK - 1, large_amount),
        make_payment("found", "AD", WEEK, large_amount),
        make_payment("later by id", "AD", WEEK, large_amount),
        make_payment("too small", "AE", WEEK, 100_000.0),
        make_payment("known payee", "AB", WEEK, large_amount),
        make_payment("also found", "AF", WEEK + 1, large_amount),
    ]
    columns = "transaction_id known_payees"
    given(rows)("new_payee_payments", columns, ("found", 2), ("also found", 4))


def test_amount_outliers(given):
    # These ten amounts have a mean of 100 and a sample standard deviation of 2.
    baseline = [97.0, 97.0, 103.0, 103.0] + [100.0] * 6
    history_by_payer = {
        "A": (baseline, 28),
        "C": (baseline[:9], 1),
        "D": (baseline, 29),
        "E": ([100.0] * 10, 1),
    }
    rows = [make_payment("within four", "AB", 0, 107.99)]
    for payer, (amounts, days_ago) in history_by_payer.items():
        rows += [
            make_txn(at(-days_ago * DAY), account_from=payer, amount=amount)
            for amount in amounts
        ]
        rows.append(make_payment(payer, f"{payer}B", 1, 108.02))
    columns = "transaction_id baseline_count baseline_mean baseline_stddev z_score"
    given(rows)("amount_outliers", columns, ("A", 10, 100.0, 2.0, 4.01))


def test_daily_flows_net_to_exactly_zero(given):
    rows = [
        make_payment("a", "AB", 0, 0.1),
        make_payment("a", "AB", 0, 0.1),
        make_payment("b", "AB", 1, 0.2),
    ]
    rows += [
        make_payment("c", "BA", DAY, 0.3),
        make_payment("corrupt", "AB", 0, 1e15),
        make_payment("untimed", "AB", None),
    ]
    given(rows)(
        "account_daily_flows",
        "account_id transaction_date inflow outflow net_flow running_net",
        ("A", MONDAY, 0.0, 0.3, -0.3, -0.3),
        ("B", MONDAY, 0.3, 0.0, 0.3, 0.3),
        ("A", TUESDAY, 0.3, 0.0, 0.3, 0.0),
        ("B", TUESDAY, 0.0, 0.3, -0.3, 0.0),
    )


def test_pending_aging_is_as_of_latest_landing_time_of_any_row(given):
    pending = {"status": "pending", "landed_at": at(-HOUR)}
    ages = [-5, DAY - 1, DAY, 3 * DAY - 1, 3 * DAY, WEEK - 1, WEEK]
    rows = [make_txn(at(-age), **pending) for age in ages] + [
        make_txn(None, **pending)
    ] * 2
    rows += [
        make_payment("done", "AB", 0, **pending),
        make_payment("done", "AB", -DAY),
        make_txn(channel="kiosk"),
    ]
    given(rows)(
        "pending_aging",
        "age_band pending_count pending_volume oldest_txn_at",
        ("under_1d", 2, 20.0, at(1 - DAY)),
        ("1d_to_3d", 2, 20.0, at(1 - 3 * DAY)),
        ("3d_to_7d", 2, 20.0, at(1 - WEEK)),
        ("7d_or_more", 1, 10.0, at(-WEEK)),
        ("unknown", 1, 10.0, None),
    )


def test_fan_in_requires_five_payers_within_one_hour(given):
    def make_burst(payee: str, payers: str, last_offset: int) -> list[dict]:
        timestamps = [
            at(offset - 10, MIDNIGHT) for offset in (0, 1, 2, 20, last_offset)
        ]
        return [
            make_txn(ts, account_from=payer, account_to=payee)
            for payer, ts in zip(payers, timestamps)
        ]

    rows = (
        make_burst("X", "abcde", 3600)
        + make_burst("Y", "abcde", 3601)
        + make_burst("Z", "abcdd", 30)
    )
    columns = "account_to transaction_date peak_payers peak_at payment_count"
    given(rows)("fan_in_bursts", columns, ("X", TUESDAY, 5, at(3590, MIDNIGHT), 2))


def test_payment_circles_finds_only_same_day_cycles(given):
    rows = [
        make_payment("1", "BC", 3, 7.0),
        make_payment("2", "BC", 4, 8.0),
        make_payment("3", "CA", 2, 20.0),
    ]
    rows += [
        make_payment("4", "AB", 1, 30.0),
        make_payment("5", "AC", 0),
        make_payment("6", "CB", 0),
        make_payment("7", "BA", DAY),
    ]
    columns = (
        "transaction_date account_a account_b account_c payment_count circled_amount"
    )
    given(rows)("payment_circles", columns, (MONDAY, "A", "B", "C", 4, 15.0))


def test_fraud_rings(given):
    rows = [
        make_payment("1", "BA", None, 101_000.0),
        make_payment("2", "AB", 0, 2e6),
        make_payment("3", "CB", 0, 1e6 + 0.01),
    ]
    rows += [
        make_payment("4", "CD", 0, 1e5),
        make_payment("5", "CE", 0, 2e6, status="failed"),
    ]
    given([*rows, make_payment("6", "ED", 0, 1e6)])(
        "fraud_rings",
        "account_id ring_id ring_size link_count",
        *[
            ("A", "A", 3, 1),
            ("B", "A", 3, 2),
            ("C", "A", 3, 1),
            ("D", "D", 2, 1),
            ("E", "D", 2, 1),
        ],
    )


def test_funds_are_traced_through_strictly_later_large_payments(given):
    large_amount = 100_000.01
    rows = [
        make_payment("fraud", "AB", 0),
        make_payment("1", "BC", 1, large_amount),
        make_payment("2", "CD", 2, large_amount),
    ]
    rows += [
        make_payment("same second", "CE", 1, large_amount),
        make_payment("too small", "CF", 9, 100_000.0),
    ]
    rows += [make_payment("later fraud", "AD", 50), make_payment("cleared", "AG", 0)]
    verdicts = [
        ("fraud", True),
        ("later fraud", True),
        ("cleared", True),
        ("cleared", False),
    ]
    reviews = [
        (n, txn_id, NOON, is_fraud) for n, (txn_id, is_fraud) in enumerate(verdicts)
    ]
    expected = ("B", NOON, True), ("C", at(1), False), ("D", at(2), True)
    columns = "account_id reached_at is_direct"
    given(rows, fraud_reviews=reviews)("trace_fraud_funds", columns, *expected)


def test_flow_ranks_sum_to_one_with_extreme_amounts(given):
    rows = [
        make_payment(txn_id, route, 0, 1e308)
        for txn_id, route in zip("123", ["AB", "AB", "AC"])
    ]
    rows += [
        make_payment("4", "BA", None),
        make_payment("5", "CA", 0),
        make_payment("6", "AD", 0, float("inf")),
    ]
    # Weighted PageRank: B and C link only to A, and edge A->B has twice the weight of A->C.
    hub_rank = 1 / 3
    for _ in range(14):
        hub_rank = 0.05 + 0.85 * (1 - hub_rank)
    contribs = {"A": 1 - hub_rank, "B": hub_rank * 2 / 3, "C": hub_rank / 3}
    ranks = [(account, 0.05 + 0.85 * contrib) for account, contrib in contribs.items()]
    given(rows)("account_flow_rank", "account_id flow_rank", *ranks)


def test_customer_update_takes_effect_at_its_timestamp(given):
    update = {
        "update_id": 1,
        "customer_id": "C1",
        "changed_at": NOON,
        "is_deleted": False,
    }
    deletion = update | {"update_id": 2, "changed_at": at(10), "is_deleted": True}
    rows = [make_payment(str(offset), "AB", offset) for offset in (-1, 0, 9, 10, None)]
    given(
        [*rows, make_payment("stranger", "AB", 0, customer_id="c1")],
        customer_master=[{"customer_id": "C1", "account_tier": "basic", "city": "Oak"}],
        customer_updates=[
            update | {"account_tier": "plus", "is_active": True},
            deletion,
        ],
    )(
        "tier_at_transaction_time",
        "transaction_id customer_known account_tier home_city is_active",
        ("-1", True, "basic", "Oak", None),
        *((txn_id, True, "plus", None, True) for txn_id in ("0", "9")),
        *((txn_id, False, None, None, None) for txn_id in ("10", "None", "stranger")),
    )
