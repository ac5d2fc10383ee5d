"""Logistic regression fraud classifier trained on analyst verdicts."""

import logging
from collections.abc import Iterable
from datetime import date
from functools import cache

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, lit, log1p, when

from tillwatch.fraud.reviews import get_latest_verdicts
from tillwatch.functions.text import comparable_name
from tillwatch.functions.times import as_utc
from tillwatch.models.behaviour import ACCOUNT_TYPES, with_behaviour_features
from tillwatch.models.evaluation import compute_roc_auc
from tillwatch.operators.joins import lookup
from tillwatch.sources.tables import store_run
from tillwatch.sources.workspace import ScratchTable
from tillwatch.transactions.cleaning import (
    CHANNELS,
    STATUSES,
    TRANSACTION_TYPES,
    drop_null_timestamps,
)
from tillwatch.transactions.rules import row_rules

log = logging.getLogger(__name__)

# Fallback score for all transactions when no model could be trained.
NEUTRAL_SCORE = 0.5


def with_labels(transactions: DataFrame, reviews: DataFrame, cutoff: date) -> DataFrame:
    """Add ``label`` from the latest verdict before ``cutoff``: 1 for fraud, 0 for legitimate.

    Transactions on or after the cutoff get a null label, and reviews from then on are ignored.
    """
    verdicts = get_latest_verdicts(reviews.filter(col("reviewed_at") < as_utc(cutoff)))
    label = when(col("transaction_date") < cutoff, col("is_fraud").cast("double"))
    return (
        transactions.join(verdicts, "transaction_id", "left")
        .withColumn("label", label)
        .drop("is_fraud")
    )


def build_features(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build point-in-time model features for each transaction with a non-null timestamp."""
    home_cities = customers.select(
        "customer_id", comparable_name(col("city")).alias("home_city")
    )
    is_away = comparable_name(col("city")) != col("home_city")
    # Join home cities last so that the caller's filters can be pushed below the lookup.
    enriched = lookup(
        with_behaviour_features(drop_null_timestamps(transactions), accounts),
        home_cities,
        ["customer_id"],
    )
    features = enriched.withColumn("is_away", is_away).drop("city", "home_city")
    return features.drop("txn_timestamp", "customer_id", "account_from", "account_to")


def train(features: DataFrame, model_path: str) -> bool:
    """Fit a model on the labelled rows from :func:`build_features` and save it to a new directory.

    Returns False without saving a model unless both classes are present.
    """
    labelled = features.filter(col("label").isNotNull()).drop("transaction_id")
    with ScratchTable(labelled, frauds=count_if(col("label") == 1)) as training_set:
        fraud_count = training_set.metrics["frauds"]
        log.info(
            "%d verdicts to learn from, %d of fraud",
            training_set.row_count,
            fraud_count,
        )
        if fraud_count in (0, training_set.row_count):
            return False
        # With so few features, iteratively reweighted least squares converges in a few iterations.
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=0.01, tol=1e-3
        )
        regression.fit(training_set.rows.select(_build_feature_vector(), "label")).save(
            model_path
        )
    return True


def score(features: DataFrame, model_path: str | None) -> DataFrame:
    """Add ``fraud_score`` to :func:`build_features` output, using a neutral score if there is no model."""
    if model_path is None:
        return features.withColumn("fraud_score", lit(NEUTRAL_SCORE))
    model = GeneralizedLinearRegressionModel.load(model_path).setPredictionCol(
        "fraud_score"
    )
    return model.transform(features.select("*", _build_feature_vector())).drop(
        "features"
    )


def report_quality(
    scored: DataFrame, reviews: DataFrame, report_path: str
) -> DataFrame:
    """Store and log the ROC AUC of ``fraud_score`` and ``is_flagged`` on reviewed transactions."""
    reviewed = scored.join(get_latest_verdicts(reviews), "transaction_id")
    report = store_run(
        compute_roc_auc(reviewed, ["fraud_score", "is_flagged"]), report_path
    )
    auc_by_scorer = dict(report.select("scorer", "auc").collect())
    log.info("area under the ROC curve on later verdicts: %s", auc_by_scorer)
    return report


@cache
def _build_feature_vector() -> Column:
    # Both very small and very large amounts are risky. Thresholds capture this; a linear term cannot.
    features = [
        *_encode_thresholds(
            "amount", (10 ** (half_decades / 2) for half_decades in range(3, 14))
        ),
        *_encode_thresholds("log_excess", (-3, -1.5, 1, 2, 3)),
        *_encode_thresholds("burst_count", (1, 2, 4)),
        *_encode_thresholds("burst_failures", (0, 1, 3)),
        F.log("burst_count"),
        log1p("week_count"),
        *_one_hot_encode("channel", CHANNELS),
        *_one_hot_encode("status", STATUSES),
        *_one_hot_encode("transaction_type", TRANSACTION_TYPES),
        *_one_hot_encode("account_type", ACCOUNT_TYPES),
        *row_rules().values(),
        *map(col, ("is_new_payee", "by_other", "is_away")),
    ]
    feature_array = array(
        *(coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    )
    return array_to_vector(feature_array).alias("features")


def _encode_thresholds(column: str, thresholds: Iterable[float]) -> list[Column]:
    return [col(column) > threshold for threshold in thresholds]


def _one_hot_encode(column: str, categories: Iterable[str]) -> list[Column]:
    return [col(column) == category for category in categories]
