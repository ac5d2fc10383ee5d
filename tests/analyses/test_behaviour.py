"""Tests for payer behaviour features, with and without skew handling."""

from random import Random

from tests.builders import at, cleaned, make_df, make_txn
from tests.comparison import collect_sorted_rows
from tests.costs import measured
from tillwatch.functions.times import DAY
from tillwatch.models.behaviour import with_behaviour_features
from tillwatch.operators.skew import GROUP_ROWS_SETTING
from tillwatch.schemas import ACCOUNT_SCHEMA
from tillwatch.session import overriding


def test_unskewed_path_shuffles_once_and_matches_skewed_path(spark):
    rng = Random(1)
    timestamps = [
        None,
        *(at(day * DAY + second) for day in range(40) for second in (0, 600, 601)),
    ]
    rows = [
        make_txn(
            rng.choice(timestamps),
            account_from=rng.choice(["A", "A", "C", f"rare{rng.randrange(40)}"]),
            account_to=f"B{rng.randrange(30)}",
            amount=rng.uniform(0.1, 5000),
            status=rng.choice(["success", "failed"]),
        )
        for _ in range(1000)
    ]
    transactions_df = cleaned(spark, rows)
    accounts_df = make_df(
        spark, [{"account_id": "A", "customer_id": "C1"}], ACCOUNT_SCHEMA
    )
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        baseline_rows = collect_sorted_rows(
            with_behaviour_features(transactions_df, accounts_df)
        )
    assert len(baseline_rows) == len(rows) and metrics.shuffled < 1.1 * len(rows)
    with overriding(spark, {GROUP_ROWS_SETTING: "20"}):
        assert (
            collect_sorted_rows(with_behaviour_features(transactions_df, accounts_df))
            == baseline_rows
        )
