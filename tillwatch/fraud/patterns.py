"""Detect suspicious patterns that span multiple transactions.

Inputs are deduplicated to one row per transaction by ``transactions.state``, so a redelivered
record is never counted as a second payment. Rows with a null timestamp cannot be ordered and are
excluded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    explode,
    lit,
    nanvl,
    sqrt,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from tillwatch.functions.amounts import to_decimal_amount, is_finite
from tillwatch.functions.text import comparable_name
from tillwatch.functions.times import DAY, HOUR, WEEK, seconds_between
from tillwatch.operators.joins import lookup
from tillwatch.operators.ranking import get_top_n_per_group
from tillwatch.operators.sequences import (
    with_window_measures,
    last_before,
    min_before,
    sum_before,
)
from tillwatch.operators.trailing import TrailingSum, with_trailing_sums
from tillwatch.sources.workspace import materialize
from tillwatch.transactions.cleaning import drop_null_timestamps
from tillwatch.transactions.rules import DEFAULT_THRESHOLDS
from tillwatch.transactions.statuses import is_failed, is_successful

_TIME_ORDER_COLUMNS = ["txn_timestamp", "transaction_id"]
_ACCOUNT_PAIR_KEYS = ["account_from", "account_to"]


def find_successes_after_failures(
    transactions: DataFrame, min_failures: int = 3, within_seconds: int = 300
) -> DataFrame:
    """Find successful payments made shortly after consecutive failures on the same account."""
    columns = ["transaction_id", "account_from", "txn_timestamp", "amount"]
    attempts = with_window_measures(
        drop_null_timestamps(transactions)
        .filter(is_failed() | is_successful())
        .select(*columns, "status"),
        ["account_from"],
        _TIME_ORDER_COLUMNS,
        run_no=sum_before(is_successful().cast("int")),
        follows_failure=last_before(is_failed()),
    )
    # Consecutive failures and the success that ends them share a run_no (prior success count).
    failure_time = when(is_failed(), col("txn_timestamp"))
    failure_runs = (
        attempts.filter(is_failed() | col("follows_failure"))
        .groupBy("account_from", "run_no")
        .agg(
            F.max(when(is_successful(), struct(*columns))).alias("success"),
            F.count(failure_time).alias("failure_count"),
            F.min(failure_time).alias("first_failure_at"),
            F.max(failure_time).alias("last_failure_at"),
        )
    )
    return failure_runs.filter(
        (col("failure_count") >= min_failures)
        & (
            seconds_between("last_failure_at", "success.txn_timestamp")
            <= within_seconds
        )
    ).select("success.*", "failure_count", "first_failure_at")


def find_split_payments(
    payments: DataFrame,
    threshold: float = DEFAULT_THRESHOLDS.high_value,
    min_payments: int = 3,
    within_seconds: int = DAY,
) -> DataFrame:
    """Find payments at or below ``threshold`` whose rolling payer-payee total exceeds it."""
    columns = ["transaction_id", *_ACCOUNT_PAIR_KEYS, "txn_timestamp", "amount"]
    candidates = materialize(
        drop_null_timestamps(payments)
        .filter(col("amount") <= threshold)
        .select(columns)
    )
    trailing_sums = {
        "piece_count": TrailingSum(lit(1), within_seconds),
        "window_total": TrailingSum(to_decimal_amount(col("amount")), within_seconds),
    }
    total = col("window_total")
    is_split = (col("piece_count") >= min_payments) & (
        total > to_decimal_amount(lit(threshold))
    )
    split_payments = with_trailing_sums(
        candidates, _ACCOUNT_PAIR_KEYS, "txn_timestamp", trailing_sums
    ).filter(is_split)
    return split_payments.withColumn("window_total", total.cast("double"))


def find_city_changes(transactions: DataFrame, within_seconds: int = HOUR) -> DataFrame:
    """Find transactions made shortly after the customer's previous one but in a different city."""
    city = comparable_name(col("city")).alias("city")
    locations = drop_null_timestamps(transactions).select(
        "transaction_id", "customer_id", "txn_timestamp", city
    )
    lagged_df = with_window_measures(
        locations.filter(col("city").isNotNull()),
        ["customer_id"],
        _TIME_ORDER_COLUMNS,
        previous=last_before(struct(*_TIME_ORDER_COLUMNS, "city")),
    )
    return lagged_df.select(
        *locations.columns,
        col("previous.transaction_id").alias("previous_transaction_id"),
        col("previous.city").alias("previous_city"),
        seconds_between("previous.txn_timestamp", "txn_timestamp").alias("gap_seconds"),
    ).filter(
        (col("city") != col("previous_city")) & (col("gap_seconds") <= within_seconds)
    )


def find_duplicate_payments(payments: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Find payments with the same payer, payee and amount as a recent one, but a different ID."""
    duplicate_keys = [*_ACCOUNT_PAIR_KEYS, "amount"]
    lagged_df = with_window_measures(
        drop_null_timestamps(payments).select(*duplicate_keys, *_TIME_ORDER_COLUMNS),
        duplicate_keys,
        _TIME_ORDER_COLUMNS,
        previous=last_before(struct(*_TIME_ORDER_COLUMNS)),
    )
    return lagged_df.select(
        "transaction_id",
        col("previous.transaction_id").alias("previous_transaction_id"),
        *duplicate_keys,
        "txn_timestamp",
        seconds_between("previous.txn_timestamp", "txn_timestamp").alias("gap_seconds"),
    ).filter(col("gap_seconds") <= within_seconds)


def find_large_first_payments(
    payments: DataFrame, threshold: float = 100_000, min_history_seconds: int = WEEK
) -> DataFrame:
    """Find large first payments to a payee from accounts with an established payment history."""
    columns = ["transaction_id", *_ACCOUNT_PAIR_KEYS, "txn_timestamp", "amount"]
    first_payments = get_top_n_per_group(
        drop_null_timestamps(payments),
        _ACCOUNT_PAIR_KEYS,
        _TIME_ORDER_COLUMNS,
        1,
        "payment_no",
    ).select(columns)
    # Each first payment increments the payee count. Large ones also emit a zero-increment row that
    # sorts first within its timestamp, so its running count includes only strictly earlier payees.
    payee_increments = when(col("amount") > threshold, lit([0, 1])).otherwise(lit([1]))
    history = with_window_measures(
        first_payments.withColumn("added", explode(payee_increments)),
        ["account_from"],
        ["txn_timestamp", "added"],
        known_payees=sum_before(col("added")),
        paying_since=min_before(col("txn_timestamp")),
    )
    is_established = (
        seconds_between("paying_since", "txn_timestamp") >= min_history_seconds
    )
    return history.filter((col("added") == 0) & is_established).select(
        *columns, "known_payees"
    )


def find_amount_outliers(
    payments: DataFrame,
    baseline_days: int = 28,
    min_baseline_count: int = 10,
    min_z_score: float = 4,
) -> DataFrame:
    """Find payments whose z-score against the account's preceding days exceeds ``min_z_score``."""
    join_keys = ["account_from", "transaction_date"]
    valid_df = drop_null_timestamps(payments).filter(is_finite(col("amount")))
    valid_df = valid_df.select("transaction_id", *join_keys, "amount")

    def compute_z_score(amount_col: str):
        deviation = col(amount_col) - col("baseline_mean")
        return nanvl(try_divide(deviation, col("baseline_stddev")), lit(0.0))

    # Only days whose maximum payment is an outlier need to be joined back.
    baselines = _compute_baselines(valid_df, baseline_days, min_baseline_count).filter(
        compute_z_score("high") > min_z_score
    )
    return (
        lookup(valid_df, baselines.drop("high"), join_keys, "inner")
        .withColumn("z_score", compute_z_score("amount"))
        .filter(col("z_score") > min_z_score)
    )


def _compute_baselines(
    payments: DataFrame, baseline_days: int, min_count: int
) -> DataFrame:
    """Compute each account's daily maximum and statistics over the preceding ``baseline_days``.

    Daily variances are pooled around the overall mean. Subtracting sums of squares would cause
    catastrophic cancellation for large, nearly equal amounts.
    """
    daily_stats = payments.groupBy("account_from", "transaction_date").agg(
        F.count("*").alias("n"),
        avg("amount").alias("mean"),
        var_pop("amount").alias("variance"),
        F.min("amount").alias("low"),
        F.max("amount").alias("high"),
    )
    window = (
        Window.partitionBy("account_from")
        .orderBy(unix_date("transaction_date"))
        .rangeBetween(-baseline_days, -1)
    )
    count = col("baseline_count")
    mean = col("baseline_mean")
    sum_squared_deviations = aggregate(
        "days",
        lit(0.0),
        lambda acc, day: acc + day["n"] * (day["variance"] + (day["mean"] - mean) ** 2),
    )
    return (
        daily_stats.select(
            "account_from",
            "transaction_date",
            "high",
            F.sum("n").over(window).alias("baseline_count"),
            F.sum(col("n") * col("mean")).over(window).alias("total"),
            (F.min("low").over(window) < F.max("high").over(window)).alias("varies"),
            collect_list(struct("n", "mean", "variance")).over(window).alias("days"),
        )
        .filter((count >= min_count) & col("varies"))
        .withColumn("baseline_mean", col("total") / count)
        .withColumn(
            "baseline_stddev", sqrt(try_divide(sum_squared_deviations, count - 1))
        )
        .drop("total", "varies", "days")
    )
