"""Money mule detection: fan-in, pass-through and circular payment patterns within a day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    count,
    count_distinct,
    struct,
    to_date,
)

from tillwatch.functions.times import DAY, HOUR
from tillwatch.operators.graphs.cycles import find_three_cycles
from tillwatch.operators.joins import lookup
from tillwatch.operators.trailing import count_trailing_distinct
from tillwatch.transactions.cleaning import drop_null_timestamps
from tillwatch.transactions.state import get_bookable_payments


def find_fan_in_peaks(
    payments: DataFrame, min_payers: int = 5, within_seconds: int = HOUR
) -> DataFrame:
    """Find accounts and dates with at least ``min_payers`` distinct payers in a sliding window."""
    if within_seconds <= 0 or DAY % within_seconds:
        raise ValueError("within_seconds must divide a day")
    payer_counts = count_trailing_distinct(
        drop_null_timestamps(payments),
        ["account_to"],
        "txn_timestamp",
        "account_from",
        within_seconds,
    )
    first_peak = F.min(struct(-col("distinct_count"), "txn_timestamp"))
    return (
        payer_counts.groupBy(
            "account_to", to_date("txn_timestamp").alias("transaction_date")
        )
        .agg(
            F.max("distinct_count").alias("peak_payers"),
            first_peak["txn_timestamp"].alias("peak_at"),
            F.sum("row_count").alias("payment_count"),
        )
        .filter(col("peak_payers") >= min_payers)
    )


def find_pass_throughs(
    payments: DataFrame, inflow_threshold: int = 100_000, margin_percent: int = 10
) -> DataFrame:
    """Find accounts and dates where outflow matches a large inflow to within ``margin_percent``.

    Outflow only includes payments at or after the day's first receipt. Sums are exact to the cent.
    """
    bookable = get_bookable_payments(payments)
    account_day_keys = ["account_id", "transaction_date"]
    inflow = col("inflow")
    outflow = col("outflow")
    large_inflows = (
        bookable.withColumnRenamed("account_to", "account_id")
        .groupBy(account_day_keys)
        .agg(
            F.min("txn_timestamp").alias("first_in_at"),
            F.sum("amount").alias("inflow"),
            count_distinct("account_from").alias("payer_count"),
        )
        .filter(inflow > inflow_threshold)
    )
    return (
        lookup(
            bookable.withColumnRenamed("account_from", "account_id"),
            large_inflows,
            account_day_keys,
            "inner",
        )
        .filter(col("txn_timestamp") >= col("first_in_at"))
        .groupBy(large_inflows.columns)
        .agg(
            F.sum("amount").alias("outflow"),
            count_distinct("account_to").alias("payee_count"),
        )
        .filter(F.abs(outflow - inflow) * 100 <= inflow * margin_percent)
        .select(
            *account_day_keys,
            "first_in_at",
            inflow.cast("double"),
            outflow.cast("double"),
            "payer_count",
            "payee_count",
        )
    )


def find_payment_cycles(payments: DataFrame) -> DataFrame:
    """Find same-day payment cycles of three accounts, each listed from its smallest account id.

    ``circled_amount`` is the smallest leg total: the most that could have completed the cycle.
    """
    edges = (
        drop_null_timestamps(payments)
        .withColumnsRenamed({"account_from": "src", "account_to": "dst"})
        .groupBy("transaction_date", "src", "dst")
        .agg(count("*").alias("payments"), F.sum("amount").alias("amount"))
    )
    cycles = find_three_cycles(edges, ["transaction_date"])
    start_index = array_position("legs.src", array_min("legs.src")).cast("int") - 1
    return cycles.select(
        "transaction_date",
        *(
            col("legs.src")[(start_index + i) % 3].alias(f"account_{suffix}")
            for i, suffix in enumerate("abc")
        ),
        sum(col("legs.payments")[i] for i in range(3)).alias("payment_count"),
        array_min("legs.amount").alias("circled_amount"),
    )
