"""Business report queries, run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.reports import activity, balances, estimates
from tillwatch.sources.tables import read_table
from tillwatch.sources.workspace import materialize, new_folder
from tillwatch.transactions.cleaning import with_processed_at
from tillwatch.transactions.layers import (
    clean_rows,
    load_flagged_rows,
    load_payments,
    raw_rows,
)
from tillwatch.transactions.state import get_pending_transactions
from tillwatch.warehouse import star
from tillwatch.warehouse.customers import read_customers


def channel_type_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts, volume and flags by channel, type and status, with every subtotal."""
    return activity.totals_with_subtotals(load_flagged_rows(spark, data_dir))


def weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report activity, failures, flags and the median amount by weekday and hour."""
    columns = ["transaction_date", "transaction_hour", "amount", "status", "is_flagged"]
    return activity.week_grid(
        materialize(load_flagged_rows(spark, data_dir).select(columns))
    )


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each channel's daily volume and weekly flag rate."""
    return activity.channel_trend(load_flagged_rows(spark, data_dir))


def monthly_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly activity and flags by customer tier, account type and currency."""
    holidays_df = read_table(spark, data_dir, "bank_holidays")
    # Placeholder rows in the account dimension have no type or currency, so the master suffices.
    return activity.summarise_monthly_segments(
        star.build_facts(with_processed_at(load_flagged_rows(spark, data_dir))),
        star.build_date_dimension(clean_rows(spark, data_dir), holidays_df),
        read_customers(spark, data_dir),
        read_table(spark, data_dir, "account_master"),
    )


def account_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's daily inflow, outflow and running net position."""
    return balances.compute_daily_flows(load_payments(spark, data_dir))


def pending_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pending transactions by channel and age, as of the latest arrival time."""
    latest_arrival = raw_rows(spark, data_dir).agg(F.max("landed_at")).scalar()
    return balances.build_aging_report(
        get_pending_transactions(clean_rows(spark, data_dir).drop("city")),
        latest_arrival,
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 1-day, 7-day and 28-day active customers from stored daily sketches."""
    sketches = estimates.ActiveCustomerSketches(
        spark, new_folder(spark, "active-customers")
    )
    sketches.summarise(clean_rows(spark, data_dir))
    return sketches.estimate()


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per channel and type, as a basis for the high-value threshold."""
    return estimates.estimate_amount_quantiles(clean_rows(spark, data_dir))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter accounts that dominate traffic as payers or payees."""
    return estimates.find_heavy_hitter_accounts(clean_rows(spark, data_dir))
