"""Behavioural model features derived from the history preceding each transaction."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    least,
    lit,
    log,
    try_divide,
    unix_date,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from tillwatch.functions.amounts import CORRUPT_AMOUNT_THRESHOLD
from tillwatch.functions.text import comparable_name
from tillwatch.operators.joins import lookup
from tillwatch.operators.skew import find_skewed_groups, get_skew_threshold
from tillwatch.operators.trailing import TrailingSum, with_trailing_sums
from tillwatch.sources.workspace import materialize
from tillwatch.transactions.cleaning import drop_null_timestamps
from tillwatch.transactions.statuses import is_failed

ACCOUNT_TYPES = ("everyday", "savings", "wallet", "business")

BURST_SECONDS = 600
BASELINE_DAYS = 28

_PAYER_DAY_KEYS = ["account_from", "transaction_date"]
_ACCOUNT_PAIR_KEYS = ["account_from", "account_to"]


def with_behaviour_features(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add point-in-time features using only ``accounts`` and transactions up to each row's time.

    - ``log_amount``, and ``log_excess``, its difference from the payer's mean over preceding days
    - ``burst_count``, ``burst_failures``: the payer's total and failed transaction counts in the
      last ten minutes, including this transaction
    - ``week_count``: the payer's transaction count over the previous seven days
    - ``is_new_payee``: whether the payer had not paid this payee on any earlier date
    - ``account_type``, and ``by_other``, whether someone other than the account owner paid

    A feature is null if the timestamp or history it needs is missing.

    Each payer's rows are shuffled once, to a single task. Only skewed payers are split across
    tasks, with their rows joined back to their aggregates.
    """
    log_amount = col("log_amount")
    day = col("transaction_date")
    capped_amount = least("amount", lit(CORRUPT_AMOUNT_THRESHOLD))
    materialized = materialize(
        transactions.drop("landed_at").withColumn("log_amount", log(capped_amount))
    )
    burst_sums = {
        "burst_count": TrailingSum(lit(1), BURST_SECONDS),
        "burst_failures": TrailingSum(is_failed().cast("int"), BURST_SECONDS),
    }
    account_lookup = accounts.select(
        col("account_id").alias("account_from"),
        col("customer_id").alias("owner"),
        comparable_name(col("account_type")).alias("account_type"),
    )
    payer_hash = xxhash64("account_from")
    skewed_payers = find_skewed_groups(
        materialized, payer_hash, get_skew_threshold(materialized.sparkSession)
    )
    if skewed_payers is None:
        enriched = _add_features_with_windows(materialized, account_lookup, burst_sums)
    else:
        non_skewed, skewed = (
            materialized.join(skewed_payers, payer_hash == col("_group"), how)
            for how in ("anti", "semi")
        )
        enriched = _add_features_with_windows(
            non_skewed, account_lookup, burst_sums
        ).unionByName(_add_features_with_joins(skewed, account_lookup, burst_sums))
    derived_cols = {
        **{name: when(day.isNotNull(), col(name)) for name in burst_sums},
        "log_excess": log_amount - col("usual_log_amount"),
        "is_new_payee": col("first_paid_on") == day,
        "by_other": (col("owner") != col("customer_id")).eqNullSafe(True),
    }
    return enriched.withColumns(derived_cols).drop(
        "usual_log_amount", "first_paid_on", "owner"
    )


def _add_features_with_windows(
    df: DataFrame, account_lookup: DataFrame, burst_sums: Mapping[str, TrailingSum]
) -> DataFrame:
    """Add burst counts, payer baselines, first payment dates and account details in one shuffle."""

    def rolling_sum(value: Column, order_col: str, start: int, end: int) -> Column:
        # Spark recomputes a sliding frame for every row; subtracting running totals takes one pass.
        window = Window.partitionBy("account_from").orderBy(order_col)
        sum_to_end, sum_before_start = (
            zeroifnull(
                F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, bound))
            )
            for bound in (end, start - 1)
        )
        return when(col(order_col).isNotNull(), sum_to_end - sum_before_start)

    order_cols = {
        "_second": unix_seconds("txn_timestamp"),
        "_day": unix_date("transaction_date"),
    }
    value_cols = {name: burst.value for name, burst in burst_sums.items()} | {
        "_amount": _scaled_log_amount()
    }
    burst_cols = {
        name: rolling_sum(col(name), "_second", -burst_sums[name].seconds, 0)
        for name in burst_sums
    }
    total, count = (
        rolling_sum(term, "_day", -BASELINE_DAYS, -1)
        for term in (col("_amount"), lit(1))
    )
    history_cols = {
        "week_count": rolling_sum(lit(1), "_day", -7, -1),
        "usual_log_amount": try_divide(total, count) / 1000,
        "first_paid_on": F.min("transaction_date").over(
            Window.partitionBy(_ACCOUNT_PAIR_KEYS)
        ),
    }
    return (
        df.join(account_lookup, "account_from", "left")
        .withColumns(order_cols | value_cols)
        .withColumns(burst_cols)
        .withColumns(history_cols)
        .select(*df.columns, *burst_cols, *history_cols, "owner", "account_type")
    )


def _add_features_with_joins(
    df: DataFrame, account_lookup: DataFrame, burst_sums: Mapping[str, TrailingSum]
) -> DataFrame:
    """Add the same features as :func:`_add_features_with_windows`, splitting payers over tasks."""
    first_payment_dates = df.groupBy(_ACCOUNT_PAIR_KEYS).agg(
        F.min("transaction_date").alias("first_paid_on")
    )
    enriched = with_trailing_sums(df, ["account_from"], "txn_timestamp", burst_sums)
    enriched = lookup(enriched, _compute_payer_baselines(df), _PAYER_DAY_KEYS)
    # There are few skewed payers, so their accounts are small enough to broadcast.
    payers = broadcast(df.select("account_from").distinct())
    payer_accounts = broadcast(account_lookup.join(payers, "account_from", "semi"))
    return lookup(
        lookup(enriched, first_payment_dates, _ACCOUNT_PAIR_KEYS),
        payer_accounts,
        ["account_from"],
    )


def _scaled_log_amount() -> Column:
    # Integer thousandths sum exactly, so the features do not depend on row order.
    return (1000 * col("log_amount")).cast("long")


def _compute_payer_baselines(df: DataFrame) -> DataFrame:
    """Compute trailing baselines per payer and date. One row per day bounds each payer's window."""
    scaled_sum = F.sum(_scaled_log_amount()).alias("thousandths")
    daily = (
        drop_null_timestamps(df)
        .groupBy(_PAYER_DAY_KEYS)
        .agg(F.count("*").alias("rows"), scaled_sum)
    )
    window = Window.partitionBy("account_from").orderBy("day_no")
    week_window = window.rangeBetween(-7, -1)
    baseline_window = window.rangeBetween(-BASELINE_DAYS, -1)
    mean_log_amount = (
        F.sum("thousandths").over(baseline_window)
        / F.sum("rows").over(baseline_window)
        / 1000
    )
    return daily.withColumn("day_no", unix_date("transaction_date")).select(
        *_PAYER_DAY_KEYS,
        coalesce(F.sum("rows").over(week_window), lit(0)).alias("week_count"),
        mean_log_amount.alias("usual_log_amount"),
    )
