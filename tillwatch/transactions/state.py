"""Deduplicate redeliveries and status updates to get each transaction's current state."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.functions.amounts import CORRUPT_AMOUNT_THRESHOLD, to_decimal_amount
from tillwatch.operators.ranking import get_max_row_per_group
from tillwatch.schemas import FEED_SCHEMA
from tillwatch.transactions.cleaning import drop_null_timestamps
from tillwatch.transactions.statuses import is_pending, is_successful

_TIE_BREAKERS = FEED_SCHEMA.names[1:]


def current_state(clean: DataFrame) -> DataFrame:
    """Deduplicate cleaned rows to one per ``transaction_id``. Requires a ``landed_at`` column.

    Rows are ranked by final status over pending, then latest arrival, then highest feed column
    values. ``city`` is the last tie-breaker, so jobs that don't use it drop it first to shuffle less.
    """
    precedence = [~is_pending(), "landed_at"]
    tie_breakers = [name for name in _TIE_BREAKERS if name in clean.columns]
    return get_max_row_per_group(
        clean, ["transaction_id"], [*precedence, *tie_breakers]
    )


def payments(clean: DataFrame) -> DataFrame:
    """Return deduplicated successful transactions, without the ``city`` column."""
    # Pending rows can be filtered out early because they never outrank a successful row.
    settled_df = clean.filter(~is_pending()).drop("city")
    return current_state(settled_df).filter(is_successful())


def get_bookable_payments(payments_df: DataFrame) -> DataFrame:
    """Return the payments eligible for a statement, with ``amount`` as an exact decimal.

    Payments with a null timestamp or a corrupt amount are excluded.
    """
    amount = col("amount")
    return (
        drop_null_timestamps(payments_df)
        .filter(amount < CORRUPT_AMOUNT_THRESHOLD)
        .withColumn("amount", to_decimal_amount(amount))
    )


def get_pending_transactions(clean: DataFrame) -> DataFrame:
    """Return the current row for each transaction that has no final status yet."""
    settled_ids_df = clean.filter(~is_pending()).select("transaction_id").distinct()
    return current_state(clean.filter(is_pending())).join(
        settled_ids_df, "transaction_id", "anti"
    )
