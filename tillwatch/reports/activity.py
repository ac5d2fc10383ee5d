"""Transaction activity reports by channel, time and customer segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    lit,
    lower,
    sequence,
    trunc,
    unix_date,
    upper,
    weekday,
    when,
)

from tillwatch.operators.joins import lookup
from tillwatch.operators.medians import compute_exact_medians
from tillwatch.transactions.cleaning import drop_null_timestamps
from tillwatch.transactions.statuses import is_failed


def totals_with_subtotals(flagged: DataFrame) -> DataFrame:
    """Compute a cube of totals over channel, transaction type and status.

    ``total_level`` is the grouping ID: it adds 4, 2 and 1 respectively when these columns are
    rolled up. Rows are pre-aggregated per customer before being expanded into eight grouping sets.
    """
    dimensions = ["channel", "transaction_type", "status"]
    per_customer_df = flagged.groupBy(*dimensions, "customer_id").agg(
        count("*").alias("txn_count"),
        F.sum("amount").alias("total_volume"),
        count_if("is_flagged").alias("flagged_count"),
    )
    measures = ["txn_count", "total_volume", "flagged_count"]
    return (
        per_customer_df.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            *(F.sum(name).alias(name) for name in measures),
            count_distinct("customer_id").alias("customer_count"),
        )
        .select("total_level", *dimensions, *measures, "customer_count")
    )


def week_grid(flagged: DataFrame) -> DataFrame:
    """Compute total, failed and flagged counts and the exact median amount per hour of the week."""
    group_cols = ["weekday_no", "transaction_hour"]
    transactions_df = drop_null_timestamps(flagged).withColumn(
        "weekday_no", weekday("transaction_date") + 1
    )
    counts_df = transactions_df.groupBy(group_cols).agg(
        count("*").alias("txn_count"),
        count_if(is_failed()).alias("failed_count"),
        count_if("is_flagged").alias("flagged_count"),
    )
    weekdays_df = flagged.sparkSession.range(1, 8, numPartitions=1)
    spine_df = weekdays_df.select(
        col("id").cast("int"), explode(sequence(lit(0), lit(23)))
    )
    zero_filled_df = (
        spine_df.toDF(*group_cols).join(counts_df, group_cols, "left").fillna(0)
    )
    return zero_filled_df.join(
        compute_exact_medians(transactions_df, group_cols, "amount", "median_amount"),
        group_cols,
        "left",
    )


def channel_trend(flagged: DataFrame) -> DataFrame:
    """Compute each channel's daily volume with prior-day, rolling 7-day and month-to-date metrics.

    Windows span calendar days, and a date without rows counts as 0.
    """
    daily_df = (
        drop_null_timestamps(flagged)
        .groupBy("channel", "transaction_date")
        .agg(
            F.sum("amount").alias("total_volume"),
            count("*").alias("rows"),
            count_if("is_flagged").alias("flagged"),
        )
        .withColumn("day_no", unix_date("transaction_date"))
    )
    channel_window = Window.partitionBy("channel").orderBy("day_no")
    rolling_7d_window = channel_window.rangeBetween(-6, 0)
    month_to_date_window = Window.partitionBy(
        "channel", trunc("transaction_date", "month")
    ).orderBy("day_no")
    volume = F.sum("total_volume")
    return daily_df.select(
        "channel",
        "transaction_date",
        "total_volume",
        coalesce(volume.over(channel_window.rangeBetween(-1, -1)), lit(0.0)).alias(
            "previous_day_volume"
        ),
        (volume.over(rolling_7d_window) / 7).alias("avg_volume_7d"),
        volume.over(month_to_date_window).alias("month_to_date_volume"),
        (
            F.sum("flagged").over(rolling_7d_window)
            / F.sum("rows").over(rolling_7d_window)
        ).alias("flag_share_7d"),
    )


def summarise_monthly_segments(
    facts_df: DataFrame,
    dates_df: DataFrame,
    customers_df: DataFrame,
    accounts_df: DataFrame,
) -> DataFrame:
    """Aggregate the star schema by month, customer tier, account type and currency.

    Facts are pre-aggregated by date, customer and account before the dimension joins.
    """
    row_count = col("rows")
    aggregated_df = facts_df.groupBy(
        "date_id", "customer_id", col("account_from").alias("account_id")
    ).agg(
        count("*").alias("rows"),
        F.sum("amount").alias("volume"),
        count_if("is_flagged").alias("flagged"),
    )
    calendar_df = dates_df.select("date_id", "year", "month", "is_holiday")
    account_attrs_df = accounts_df.select("account_id", "account_type", "currency")
    joined_df = lookup(
        lookup(aggregated_df, calendar_df, ["date_id"], "inner"),
        account_attrs_df,
        ["account_id"],
    )
    joined_df = lookup(
        joined_df, customers_df.select("customer_id", "account_tier"), ["customer_id"]
    )
    return joined_df.groupBy(
        "year",
        "month",
        lower("account_tier").alias("account_tier"),
        lower("account_type").alias("account_type"),
        upper("currency").alias("currency"),
    ).agg(
        F.sum(row_count).alias("txn_count"),
        count_distinct("customer_id").alias("customer_count"),
        F.sum("volume").alias("total_volume"),
        F.sum("flagged").alias("flagged_count"),
        F.sum(when(col("is_holiday"), row_count).otherwise(0)).alias(
            "holiday_txn_count"
        ),
    )
