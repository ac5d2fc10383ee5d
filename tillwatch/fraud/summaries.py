"""Aggregate the flagging job's output into summaries and alert cases for analysts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    desc,
    element_at,
    lag,
    lit,
    try_divide,
    unix_seconds,
)

from tillwatch.functions.amounts import sum_where
from tillwatch.functions.times import period_number, seconds_between
from tillwatch.operators.ranking import get_top_n_per_group
from tillwatch.transactions.cleaning import preview, drop_null_timestamps
from tillwatch.transactions.rules import REASONS


def headline(flagged: DataFrame) -> DataFrame:
    """Return one row with the total, flagged and unflagged counts and the percentage flagged."""
    total_count = F.count("*")
    flagged_count = count_if("is_flagged")
    return flagged.agg(
        total_count.alias("total_count"),
        flagged_count.alias("flagged_count"),
        (total_count - flagged_count).alias("clean_count"),
        F.round(try_divide(flagged_count * 100, total_count), 2).alias("flag_rate"),
    )


def reason_counts(flagged: DataFrame) -> DataFrame:
    """Count flagged rows per reported reason, most frequent first. Ties share a rank."""
    by_reason = flagged.filter("is_flagged").groupBy("flag_reason")
    counts = by_reason.agg(F.count("*").alias("flagged_count"))
    # An unpartitioned window is safe here because it holds only one row per rule.
    rank = F.rank().over(Window.orderBy(desc("flagged_count")))
    return counts.withColumn("reason_rank", rank).orderBy("reason_rank", "flag_reason")


def first_flagged(flagged: DataFrame, count: int = 5) -> DataFrame:
    """Return a deterministic preview of the flagged rows with the smallest IDs."""
    columns = ["transaction_id", "amount", "channel", "status", "flag_reason"]
    return preview(flagged.filter("is_flagged").select(columns), count)


def most_flagged_accounts(flagged: DataFrame, count: int = 10) -> DataFrame:
    """Return the top payer accounts per date by flagged row count, breaking ties by lowest ID."""
    totals = (
        drop_null_timestamps(flagged)
        .groupBy("transaction_date", "account_from")
        .agg(
            F.count("*").alias("txn_count"),
            count_if("is_flagged").alias("flagged_count"),
            sum_where(col("is_flagged"), col("amount")).alias("flagged_volume"),
        )
        .filter(col("flagged_count") > 0)
    )
    order_by = [desc("flagged_count"), "account_from"]
    top_accounts = get_top_n_per_group(
        totals, ["transaction_date"], order_by, count, "daily_rank"
    )
    return top_accounts.select("transaction_date", "daily_rank", *totals.columns[1:])


def bundle_cases(flagged: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessionise each account's flagged rows into cases, splitting on gaps over ``gap_seconds``.

    Rows in the same ``gap_seconds`` time bucket always share a case. They are pre-aggregated, so
    each account's window partition holds one row per bucket regardless of its alert count.
    """
    reasons_by_precedence = lit(list(REASONS.values()))
    time_bucket = period_number(unix_seconds("txn_timestamp"), gap_seconds)
    bucket_totals = (
        drop_null_timestamps(flagged.filter("is_flagged"))
        .groupBy("account_from", time_bucket)
        .agg(
            F.min("txn_timestamp").alias("start"),
            F.max("txn_timestamp").alias("end"),
            F.count("*").alias("rows"),
            F.sum("amount").alias("volume"),
            F.max(array_position(reasons_by_precedence, col("flag_reason"))).alias(
                "precedence"
            ),
        )
    )
    account_window = Window.partitionBy("account_from").orderBy("start")
    idle_seconds = seconds_between(lag("end").over(account_window), "start")
    return (
        bucket_totals.withColumn("opens_case", idle_seconds > gap_seconds)
        .withColumn("case_no", count_if("opens_case").over(account_window))
        .groupBy("account_from", "case_no")
        .agg(
            F.min("start").alias("case_start"),
            F.max("end").alias("case_end"),
            F.sum("rows").alias("flagged_count"),
            F.sum("volume").alias("flagged_volume"),
            element_at(reasons_by_precedence, F.max("precedence").cast("int")).alias(
                "top_reason"
            ),
        )
        .drop("case_no")
    )
