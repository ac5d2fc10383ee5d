"""Detect account takeover signals: large payments after dormancy or a profile edit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, struct

from tillwatch.functions.text import comparable_name
from tillwatch.functions.times import DAY, WEEK, add_seconds, seconds_between
from tillwatch.operators.asof import join_as_of
from tillwatch.operators.ranking import get_max_row_per_group
from tillwatch.operators.sequences import with_window_measures, last_before
from tillwatch.transactions.cleaning import drop_null_timestamps


def find_payments_after_dormancy(
    payments: DataFrame, threshold: float = 100_000, dormancy_seconds: int = WEEK
) -> DataFrame:
    """Find large payments made at least ``dormancy_seconds`` after the account's last payment."""
    order_by = ["txn_timestamp", "transaction_id"]
    valid_df = drop_null_timestamps(payments).select(
        "transaction_id", "account_from", "txn_timestamp", "amount"
    )
    previous_time = last_before(col("txn_timestamp"))
    lagged_df = with_window_measures(
        valid_df, ["account_from"], order_by, previous_payment_at=previous_time
    )
    idle_seconds = seconds_between("previous_payment_at", "txn_timestamp")
    return lagged_df.filter(
        (col("amount") > threshold) & (idle_seconds >= dormancy_seconds)
    )


def find_payments_after_profile_edits(
    payments: DataFrame,
    change_log: DataFrame,
    threshold: float = 100_000,
    within_seconds: int = 3 * DAY,
) -> DataFrame:
    """Find large payments made shortly after an edit to the customer's name or home city.

    ``change_log`` is the output of ``warehouse.customers.read_change_log``. ``edited_at``,
    ``name_changed`` and ``city_changed`` describe the last edit before the payment.
    """
    large_payments = drop_null_timestamps(payments).filter(col("amount") > threshold)
    large_payments = large_payments.select(
        "transaction_id", "customer_id", "txn_timestamp", "amount"
    )
    joined_df = join_as_of(
        large_payments,
        _find_profile_edits(change_log),
        ["customer_id"],
        "txn_timestamp",
        "changed_at",
    )
    return joined_df.filter(
        col("txn_timestamp") <= add_seconds(col("edited_at"), within_seconds)
    )


def _find_profile_edits(change_log: DataFrame) -> DataFrame:
    """Find records that change a customer's name or city, ignoring case and surrounding spaces."""
    deduplicated_df = get_max_row_per_group(
        change_log, ["customer_id", "changed_at"], ["update_id"]
    )
    name, city = (
        comparable_name(col(field)).alias(field) for field in ("full_name", "city")
    )
    lagged_df = with_window_measures(
        deduplicated_df.filter(~col("is_deleted")).select(
            "customer_id", "changed_at", name, city
        ),
        ["customer_id"],
        ["changed_at"],
        previous=last_before(struct("full_name", "city")),
    )
    return (
        lagged_df.filter(col("previous").isNotNull())
        .select(
            "customer_id",
            "changed_at",
            col("changed_at").alias("edited_at"),
            (~equal_null("full_name", "previous.full_name")).alias("name_changed"),
            (~equal_null("city", "previous.city")).alias("city_changed"),
        )
        .filter(col("name_changed") | col("city_changed"))
    )
