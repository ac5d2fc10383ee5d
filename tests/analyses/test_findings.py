"""Example-based tests for the analyses and their boundary conditions."""

from collections import Counter
from datetime import date

import pytest

from tests.builders import at, cleaned, make_df, make_txn
from tests.comparison import collect_in_id_order, collect_sorted_rows
from tillwatch.fraud import patterns, summaries, takeovers, tuning
from tillwatch.functions.times import DAY, HOUR, WEEK
from tillwatch.network import mules
from tillwatch.network.structure import detect_payment_communities
from tillwatch.quality.drift import compute_amount_psi
from tillwatch.schemas import CUSTOMER_UPDATE_SCHEMA
from tillwatch.transactions.rules import RuleLimits, flag


def test_new_case_starts_only_when_gap_exceeds_30_minutes(spark):
    rows = [
        make_txn(at(second), amount=2e6 + second) for second in (0, 1800, 3600, 5401)
    ]
    cases_df = summaries.bundle_cases(flag(cleaned(spark, rows)))
    assert collect_sorted_rows(
        cases_df.select("case_start", "flagged_count", "top_reason")
    ) == [
        (at(0), 3, "ROUND_AMOUNT"),
        (at(5401), 1, "HIGH_VALUE_TRANSACTION"),
    ]


def test_split_payment_total_must_exceed_threshold_by_one_cent(spark):
    amounts = {
        0: 333_333.33,
        1: 333_333.33,
        2: 333_333.34,
        DAY: 0.01,
        DAY + 1: 333_333.32,
    }
    transactions_df = cleaned(
        spark,
        [make_txn(at(second), amount=amount) for second, amount in amounts.items()],
    )
    result_df = patterns.find_split_payments(transactions_df).select(
        "txn_timestamp", "piece_count", "window_total"
    )
    assert collect_sorted_rows(result_df) == [(at(DAY), 4, 1_000_000.01)]


def test_failure_streak_has_unbounded_lookback(spark):
    statuses = {
        -WEEK: "failed",
        -DAY: "failed",
        -5: "pending",
        0: "failed",
        300: "success",
    }
    rows = [make_txn(at(second), status=status) for second, status in statuses.items()]
    result_df = patterns.find_successes_after_failures(
        cleaned(spark, [*rows, make_txn(at(300))])
    )
    assert collect_sorted_rows(
        result_df.select("failure_count", "first_failure_at")
    ) == [(3, at(-WEEK))]


@pytest.mark.parametrize(("count_untimed", "changed"), [(True, 5), (False, 0)])
def test_late_null_timestamp_row_changes_flags_only_with_count_untimed(
    spark, count_untimed, changed
):
    transactions_df = cleaned(
        spark, [make_txn(None) for _ in range(5)] + [make_txn(None, landed_at=at(HOUR))]
    )
    thresholds = RuleLimits(count_untimed=count_untimed)
    assert tuning.find_late_flag_changes(transactions_df, thresholds).count() == changed


def test_pass_through_excludes_outflow_before_first_inflow(spark):
    rows = [make_txn(at(0), account_to="mule", amount=200_000.0)]
    rows += [
        make_txn(at(second), account_from="mule", amount=90_000.0)
        for second in (-1, 0, 1)
    ]
    result_df = mules.find_pass_throughs(cleaned(spark, rows)).select(
        "account_id", "inflow", "outflow"
    )
    assert collect_sorted_rows(result_df) == [("mule", 200_000.0, 180_000.0)]


def test_dormancy_requires_prior_payment_and_one_week_of_inactivity(spark):
    rows = [
        make_txn(at(second), amount=200_000.0) for second in (0, WEEK - 1, 2 * WEEK - 1)
    ]
    result_df = takeovers.find_payments_after_dormancy(
        cleaned(spark, [*rows, make_txn(at(9 * WEEK))])
    )
    assert collect_in_id_order(result_df, "previous_payment_at") == [at(WEEK - 1)]


def test_profile_edit_detection_is_case_insensitive(spark):
    updates = [
        {"update_id": day, "customer_id": "C1", "changed_at": at(day * DAY)}
        | {"city": city, "is_deleted": False}
        for day, city in enumerate(["Elm", " ELM", "Oak", "oak"])
    ]
    rows = [
        make_txn(at(second), amount=200_000.0)
        for second in (DAY, 2 * DAY, 5 * DAY, 5 * DAY + 1)
    ]
    updates_df = make_df(spark, updates, CUSTOMER_UPDATE_SCHEMA)
    result_df = takeovers.find_payments_after_profile_edits(
        cleaned(spark, rows), updates_df
    )
    assert collect_in_id_order(result_df, "txn_timestamp") == [at(2 * DAY), at(5 * DAY)]


def test_detects_drift_when_amounts_switch_to_cents(spark):
    scales = {at(0): 1, at(DAY): 1, at(2 * DAY): 100}
    rows = [
        make_txn(time, amount=scale * n * 5.0)
        for time, scale in scales.items()
        for n in range(200)
    ]
    stable_row, drifted_row = collect_sorted_rows(
        compute_amount_psi(cleaned(spark, rows))
    )
    assert stable_row == ("web", date(2025, 1, 7), 199, 199, 0.0, False)
    assert drifted_row[1:4] == (date(2025, 1, 8), 199, 398) and drifted_row[-1]


def test_communities_report_internal_share_and_flag_rate(spark):
    edge_counts = Counter({"ab": 4, "bc": 4, "ca": 1, "cx": 1, "xy": 5, "yz": 5})
    rows = [
        make_txn(
            at(day * DAY),
            account_from=payer,
            account_to=payee,
            amount=2e6 if payer == "c" else 9,
        )
        for day, (payer, payee) in enumerate(edge_counts.elements())
    ]
    result_df = detect_payment_communities(flag(cleaned(spark, rows)))
    community_columns = [
        "community_id",
        "community_size",
        "txn_count",
        "internal_share",
        "flag_rate",
    ]
    assert collect_sorted_rows(result_df.select("account_id", *community_columns)) == [
        *((account, "a", 3, 10, 0.9, 20.0) for account in "abc"),
        *((account, "x", 3, 10, 1.0, 0.0) for account in "xyz"),
    ]
