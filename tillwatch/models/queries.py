"""Machine learning jobs that train and apply models on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.models import anomalies, fraud_model, segments
from tillwatch.models.behaviour import with_behaviour_features
from tillwatch.models.forecast import forecast_week
from tillwatch.sources.tables import read_table
from tillwatch.sources.workspace import materialize, new_folder, materialize_scoped
from tillwatch.transactions.layers import clean_rows, current_rows, load_flagged_rows
from tillwatch.transactions.state import current_state


def fraud_model_scores(
    spark: SparkSession, data_dir: str, start: date = date(2025, 1, 3)
) -> DataFrame:
    """Train on verdicts given before ``start`` and score transactions on or after it.

    ``is_flagged`` is the result of the five fraud rules. A quality report compares it with the model.
    """
    run_dir = new_folder(spark, "fraud-model")
    reviews = read_table(spark, data_dir, "fraud_reviews")
    in_scoring_period = col("transaction_date") >= start
    model_path = f"{run_dir}/model"

    def prepare_features() -> DataFrame:
        return fraud_model.build_features(
            fraud_model.with_labels(
                current_state(clean_rows(spark, data_dir)), reviews, start
            ),
            read_table(spark, data_dir, "account_master"),
            read_table(spark, data_dir, "customer_master"),
        ).filter(in_scoring_period | col("label").isNotNull())

    flags = (
        load_flagged_rows(spark, data_dir)
        .filter("is_flagged")
        .select("transaction_id", "is_flagged")
    )
    with materialize_scoped(prepare_features) as features:
        is_trained = fraud_model.train(features.rows, model_path)
        scored = materialize(
            fraud_model.score(
                features.rows.filter(in_scoring_period),
                model_path if is_trained else None,
            )
            .join(flags.distinct(), "transaction_id", "left")
            .fillna({"is_flagged": False})
            .select("transaction_id", "transaction_date", "is_flagged", "fraud_score")
        )
    fraud_model.report_quality(scored, reviews, f"{run_dir}/quality")
    return scored


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unsupervised behaviour model and compute an anomaly score for each transaction."""
    accounts = read_table(spark, data_dir, "account_master")
    features = materialize_scoped(
        lambda: with_behaviour_features(current_rows(spark, data_dir), accounts)
    ).rows
    return anomalies.score_anomalies(features, anomalies.fit_rarity_scores(features))


def customer_segments(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster customers into at most five segments of similar behaviour."""
    features = segments.build_customer_features(current_rows(spark, data_dir))
    return segments.assign_segments(features, seed=seed)


def hourly_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 1, 6),
    half_life_days: float = 14,
) -> DataFrame:
    """Forecast each channel's hourly transaction count for the week from ``start``."""
    holidays = read_table(spark, data_dir, "bank_holidays")
    return forecast_week(clean_rows(spark, data_dir), holidays, start, half_life_days)
