"""Tests that validate approximate aggregations and sampling against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from tests.builders import at, cleaned, make_df, make_txn
from tests.comparison import collect_sorted_rows
from tillwatch.fraud.reviews import draw_stratified_sample
from tillwatch.functions.times import DAY
from tillwatch.reports.estimates import (
    QUANTILES,
    ActiveCustomerSketches,
    estimate_amount_quantiles,
    find_heavy_hitter_accounts,
)

STRATIFIED_SCHEMA = "transaction_date date, flag_reason string, transaction_id string"


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    """Build 40 days of data with gaps, duplicates, null timestamps, infinite amounts and hot keys."""
    rng = Random(0)
    timestamps = [None, *(at(day * DAY) for day in range(40) if day % 9)]
    rows = [
        make_txn(
            rng.choice(timestamps),
            customer_id=f"C{rng.randrange(20_000)}",
            account_from=f"A{int(rng.paretovariate(0.5))}",
            account_to=f"B{int(rng.expovariate(0.02))}",
            amount=(
                float("inf") if rng.random() < 0.003 else rng.lognormvariate(7, 2) + 1
            ),
            transaction_type=rng.choice(["payment"] * 9 + [None]),
            channel=rng.choice(["web"] * 99 + ["atm"]),
        )
        for _ in range(30_000)
    ]
    path = str(tmp_path_factory.mktemp("estimates") / "clean")
    cleaned(spark, rows + rows[::5]).write.parquet(path)
    return spark.read.parquet(path)


def test_estimates_active_customers_from_compact_daily_sketches(spark, clean, tmp_path):
    sketch_store = ActiveCustomerSketches(spark, str(tmp_path))
    sketch_store.summarise(clean.filter("transaction_date <= '2025-01-25'"))
    sketch_store.summarise(
        clean.filter("transaction_date >= '2025-01-25' or transaction_date is null")
    )
    daily_customers = defaultdict(list)
    activity_df = clean.select("channel", "transaction_date", "customer_id").dropna()
    for channel, day, customer_id in collect_sorted_rows(activity_df):
        daily_customers[channel, day].append(customer_id)

    results = collect_sorted_rows(sketch_store.estimate())
    assert {row[:2]: row[2] for row in results} == {
        key: len(ids) for key, ids in daily_customers.items()
    }
    for channel, day, _, *estimates in results:
        for estimate, window_days in zip(estimates, (1, 7, 28)):
            daily_ids = (
                daily_customers.get((channel, day - timedelta(lag)), [])
                for lag in range(window_days)
            )
            assert estimate == pytest.approx(
                len(set().union(*daily_ids)), rel=0.05, abs=2
            )
    assert all(
        len(row.customers) < 10_000 for row in sketch_store.sketches.read().collect()
    )


def test_quantiles_are_observed_amounts_within_rank_tolerance(clean):
    groups = defaultdict(list)
    for channel, txn_type, amount in collect_sorted_rows(
        clean.select("channel", "transaction_type", "amount")
    ):
        groups[channel, txn_type].append(amount)
    results = collect_sorted_rows(estimate_amount_quantiles(clean))
    assert {row[:2]: row[2] for row in results} == {
        key: len(values) for key, values in groups.items()
    }
    for channel, txn_type, size, *estimates in results:
        amounts = sorted(groups[channel, txn_type])
        tolerance = 0.0005 * size + 1
        for amount, quantile in zip(estimates, QUANTILES.values()):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )


def test_finds_all_heavy_hitter_payers_and_payees(clean):
    pairs = collect_sorted_rows(clean.select("account_from", "account_to"))
    exact_counts = Counter(
        key for pair in pairs for key in zip(("payer", "payee"), pair)
    )
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(find_heavy_hitter_accounts(clean))
    }
    assert set(heavy_hitters) >= {
        key for key, count in exact_counts.items() if count >= 0.005 * len(pairs)
    }
    for key, (estimate, total) in heavy_hitters.items():
        assert total == len(pairs) and exact_counts[key] >= 0.004 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_sample_depends_on_seed_not_row_order_or_duplicates(spark):
    rows = [(None, None, f"T{n}") for n in range(50)] + [
        (None, "ROUND_AMOUNT", "T0")
    ] * 3
    sample = collect_sorted_rows(
        draw_stratified_sample(make_df(spark, rows, STRATIFIED_SCHEMA), seed=1)
    )
    shuffled_df = make_df(spark, rows[::-1] + rows[:9], STRATIFIED_SCHEMA).repartition(
        3
    )
    assert (
        collect_sorted_rows(draw_stratified_sample(shuffled_df, seed=1))
        == sample
        != collect_sorted_rows(draw_stratified_sample(shuffled_df, seed=2))
    )

    flagged_row, *unflagged_rows = sample
    assert flagged_row == (None, "ROUND_AMOUNT", 1, "T0", 1, 1.0)
    assert sorted(row[2] for row in unflagged_rows) == list(range(1, 21))
    assert len({row[3] for row in unflagged_rows}) == 20
    assert {row[4:] for row in unflagged_rows} == {(50, 2.5)}


def test_duplicates_do_not_increase_sampling_probability(spark):
    txn_ids = ["often"] * 10 + ["a", "b", "c"]
    rows = [
        (at(day * DAY).date(), None, txn_id)
        for day in range(1000)
        for txn_id in txn_ids
    ]
    sample_df = draw_stratified_sample(
        make_df(spark, rows, STRATIFIED_SCHEMA), per_stratum=1
    )
    sample_counts = dict(
        collect_sorted_rows(sample_df.groupBy("transaction_id").count())
    )
    assert sample_counts == pytest.approx(dict.fromkeys(txn_ids, 250), abs=55)
