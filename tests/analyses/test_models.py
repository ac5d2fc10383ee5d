"""Tests for the ML jobs, covering holdout accuracy and data leakage."""

from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest

from tests.builders import NOON, at, cleaned, make_df, make_txn, write_tables
from tests.comparison import collect_in_id_order, collect_sorted_rows
from tests.costs import measured
from tillwatch.fraud.reviews import get_latest_verdicts
from tillwatch.functions.times import DAY, HOUR
from tillwatch.models import fraud_model, queries
from tillwatch.models.behaviour import with_behaviour_features
from tillwatch.models.evaluation import compute_roc_auc
from tillwatch.models.forecast import forecast_week
from tillwatch.models.segments import assign_segments, build_customer_features
from tillwatch.schemas import (
    ACCOUNT_SCHEMA,
    CUSTOMER_SCHEMA,
    HOLIDAY_SCHEMA,
    REVIEW_SCHEMA,
)
from tillwatch.session import overriding
from tillwatch.sources.tables import read_table
from tillwatch.sources.workspace import materialize


def compute_pairwise_auc(labelled_scores: list[tuple[float, bool]]) -> float:
    """Compute ROC AUC by comparing every fraud score with every non-fraud score."""
    fraud_scores = np.array(
        [[score] for score, is_fraud in labelled_scores if is_fraud], float
    )
    non_fraud_scores = np.array(
        [score for score, is_fraud in labelled_scores if not is_fraud], float
    )
    return (fraud_scores > non_fraud_scores).mean() + (
        fraud_scores == non_fraud_scores
    ).mean() / 2


def test_features_are_point_in_time_correct(spark):
    rows = [
        make_txn(at(-DAY), amount=100.0),
        make_txn(at(-600), status="failed", account_to="Y"),
    ]
    rows += [make_txn(amount=1000.0, customer_id="C2"), make_txn(None)]
    future_rows = [
        make_txn(at(1), amount=9e9, status="failed"),
        make_txn(at(DAY), account_to="Y"),
    ]
    accounts_df = make_df(
        spark, [{"account_id": "A", "customer_id": "C1"}], ACCOUNT_SCHEMA
    )
    feature_columns = [
        "burst_count",
        "burst_failures",
        "week_count",
        "is_new_payee",
        "by_other",
    ]
    features_df = materialize(
        with_behaviour_features(cleaned(spark, rows + future_rows), accounts_df)
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            features_df.select("transaction_id", *feature_columns)
        )[:4]
    ] == [
        (1, 0, 0, True, False),
        (1, 1, 1, True, False),
        (2, 1, 1, False, True),
        (None, None, None, None, False),
    ]
    assert collect_in_id_order(features_df, "log_excess")[2] == pytest.approx(
        np.log(10), abs=0.001
    )


def test_model_auc_beats_rules_on_holdout_data(spark, typical_tables):
    scored_df = queries.fraud_model_scores(spark, typical_tables)
    verdicts_df = get_latest_verdicts(
        read_table(spark, typical_tables, "fraud_reviews")
    )
    labelled_df = scored_df.join(verdicts_df, "transaction_id")
    scorers = ["fraud_score", "is_flagged"]
    pairwise_aucs = {
        name: compute_pairwise_auc(
            collect_sorted_rows(labelled_df.select(name, "is_fraud"))
        )
        for name in scorers
    }
    assert pairwise_aucs["fraud_score"] >= pairwise_aucs["is_flagged"] + 0.05
    assert all(
        day >= date(2025, 1, 3) and 0 <= score <= 1
        for _, day, _, score in collect_sorted_rows(scored_df)
    )
    reported_aucs = dict(
        collect_sorted_rows(
            compute_roc_auc(labelled_df, scorers).select("scorer", "auc")
        )
    )
    assert reported_aucs == pytest.approx(pairwise_aucs, abs=1e-12)


def test_training_excludes_reviews_and_transactions_after_cutoff(spark, tmp_path):
    old_txn = make_txn(at(-2 * DAY))
    late_reviewed_txn = make_txn(at(-2 * DAY), amount=float("inf"))
    new_txn = make_txn()
    reviews = [
        (1, old_txn["transaction_id"], at(-DAY), False),
        (2, late_reviewed_txn["transaction_id"], datetime(2025, 1, 6), True),
        (3, new_txn["transaction_id"], at(-DAY), True),
    ]
    dimension_dfs = make_df(spark, [], ACCOUNT_SCHEMA), make_df(
        spark, [], CUSTOMER_SCHEMA
    )
    transactions_df = cleaned(spark, [old_txn, late_reviewed_txn, new_txn])
    model_path = tmp_path / "model"
    labelled_df = fraud_model.with_labels(
        transactions_df, make_df(spark, reviews, REVIEW_SCHEMA), NOON.date()
    )
    features_df = materialize(fraud_model.build_features(labelled_df, *dimension_dfs))
    assert collect_in_id_order(features_df, "label") == [0, None, None]
    assert not fraud_model.train(features_df, str(model_path))
    assert not model_path.exists()
    assert (
        collect_in_id_order(fraud_model.score(features_df, None), "fraud_score")
        == [0.5] * 3
    )


def test_injected_anomalies_missed_by_rules_score_highest(spark, tmp_path):
    rng = Random(0)
    rows = [
        make_txn(
            at(day * DAY + rng.randrange(-4 * HOUR, 6 * HOUR)),
            account_from=f"A{payer}",
            amount=rng.uniform(60, 140),
        )
        for day in range(20)
        for payer in range(40)
    ]
    rows.append(
        make_txn(
            at(9 * DAY), transaction_id="large", account_from="A1", amount=90_000.5
        )
    )
    rows.append(
        make_txn(
            at(9 * DAY + 11 * HOUR),
            transaction_id="late",
            account_from="A2",
            amount=99.0,
        )
    )
    rows.append(make_txn(None, account_from="A3", amount=99.0))
    scores = queries.anomaly_scores(
        spark, write_tables(tmp_path, raw_transactions=rows)
    ).collect()
    top_anomalies = sorted(scores, key=lambda row: -row.anomaly_score)[:2]
    assert [row.transaction_id for row in top_anomalies] == ["large", "late"]
    assert (
        top_anomalies[0].top_aspect.startswith("amount")
        and top_anomalies[1].top_aspect == "hour"
    )
    assert len(scores) == len(rows)


def test_segments_are_compact_and_match_nearest_centroid(spark, typical_tables):
    results = np.array(
        [
            row[1:]
            for row in collect_sorted_rows(
                queries.customer_segments(spark, typical_tables)
            )
        ]
    )
    features, labels = np.c_[np.log(results[:, :2]), results[:, 2:4]], results[
        :, 4
    ].astype(int)
    features = (features - features.mean(0)) / features.std(0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.65 * (features**2).sum()


def test_customers_with_identical_features_share_a_segment(spark):
    amounts = {"C1": 1.7e308, "C2": 1.7e308, "C3": 5.0, "C4": 5.0, "C5": float("inf")}
    rows = [
        make_txn(None, customer_id=customer_id, amount=amount)
        for customer_id, amount in amounts.items()
    ] * 2
    result_df = assign_segments(build_customer_features(cleaned(spark, rows)))
    segments = dict(collect_sorted_rows(result_df.select("customer_id", "segment")))
    assert segments["C1"] == segments["C2"] != segments["C3"] == segments["C4"]
    assert "C5" not in segments


def test_forecast_beats_seasonal_naive_baseline(spark, typical_tables):
    rows = collect_sorted_rows(queries.hourly_volume_forecast(spark, typical_tables))
    actual, last_week, forecast = np.array([row[2:] for row in rows]).T
    assert (
        len({row[:2] for row in rows}) == len(rows) == 4 * 168 and forecast.min() >= 0
    )
    assert ((forecast - actual) ** 2).sum() < ((last_week - actual) ** 2).sum()


def test_forecast_learns_seasonality_and_holidays_without_leakage(spark):
    holidays = [NOON.date() + timedelta(days) for days in (-12, 1)]
    history = [at(day * DAY) for day in range(-28, 0)]
    rows = [
        make_txn(time)
        for time in history
        for _ in range(5 if time.date() in holidays else 20)
    ]
    rows += [make_txn() for _ in range(500)] + [make_txn(None)]
    holidays_df = make_df(spark, [(day, None) for day in holidays * 2], HOLIDAY_SCHEMA)
    result = collect_sorted_rows(
        forecast_week(cleaned(spark, rows), holidays_df, NOON.date())
    )
    expected = {("web", at(day * DAY)): 5 if day == 1 else 20 for day in range(7)}
    active_hours = {row[:2]: row[-1] for row in result if row[-1] > 0.1}
    assert active_hours == pytest.approx(expected, rel=0.02)


def test_auc_distinguishes_scores_at_ninth_decimal_place(spark, whole_and_divided):
    labelled_scores = [(0.5 + i // 2 * 1e-9, i % 3 == 0 or i > 150) for i in range(200)]
    auc_df = compute_roc_auc(
        make_df(spark, labelled_scores, "score double, is_fraud boolean"), ["score"]
    )
    assert auc_df.first().auc == pytest.approx(
        compute_pairwise_auc(labelled_scores), abs=1e-12
    )


@pytest.mark.parametrize(
    "days", [range(-3, 0), range(-70, -56)], ids=["three days", "long ago"]
)
def test_forecast_handles_short_or_stale_history(spark, days):
    rows = [make_txn(at(day * DAY)) for day in days for _ in range(20)] + [
        make_txn("1970-01-01 00:00:00")
    ]
    result = collect_sorted_rows(
        forecast_week(
            cleaned(spark, rows), make_df(spark, [], HOLIDAY_SCHEMA), NOON.date()
        )
    )
    active_hours = {row[:2]: row[-1] for row in result if row[-1] > 0.1}
    assert active_hours == pytest.approx(
        {("web", at(n * DAY)): 20 for n in range(7)}, rel=0.05
    )


def test_date_filter_is_pushed_below_home_city_join(spark):
    rows = [make_txn(at(-DAY)) for _ in range(1000)] + [
        make_txn(),
        make_txn(city="Oak"),
    ]
    customers_df = make_df(
        spark, [{"customer_id": "C1", "city": "Elm"}], CUSTOMER_SCHEMA
    )
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        features_df = fraud_model.build_features(
            cleaned(spark, rows), make_df(spark, [], ACCOUNT_SCHEMA), customers_df
        )
        filtered_df = features_df.filter(features_df.transaction_date >= NOON.date())
        assert collect_sorted_rows(filtered_df.select("is_away")) == [(False,), (True,)]
    assert metrics.shuffled < 1100
