"""Fraud analysis queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.fraud import patterns, reviews, summaries, takeovers, tuning
from tillwatch.sources.tables import read_table
from tillwatch.transactions.layers import (
    clean_rows,
    current_rows,
    load_flagged_rows,
    load_payments,
)
from tillwatch.transactions.rules import with_activity
from tillwatch.transactions.state import current_state
from tillwatch.warehouse.customers import read_change_log


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total, flagged and unflagged transactions and the flag rate."""
    return summaries.headline(load_flagged_rows(spark, data_dir))


def flag_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged transactions by their reported reason, most frequent first."""
    return summaries.reason_counts(load_flagged_rows(spark, data_dir))


def flagged_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five flagged transactions, ordered by ID."""
    return summaries.first_flagged(load_flagged_rows(spark, data_dir))


def top_flagged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten payer accounts per day by flagged transaction count."""
    return summaries.most_flagged_accounts(load_flagged_rows(spark, data_dir))


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each account's flagged transactions into alert cases."""
    return summaries.bundle_cases(load_flagged_rows(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a seeded review sample stratified by date and flag reason, including unflagged rows."""
    return reviews.draw_stratified_sample(load_flagged_rows(spark, data_dir), seed=seed)


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of flagged transactions awaiting review and the review outcomes."""
    reviews_df = read_table(spark, data_dir, "fraud_reviews")
    return reviews.summarise_backlog(load_flagged_rows(spark, data_dir), reviews_df)


def velocity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the two rolling counts used by the window rules."""
    return with_activity(clean_rows(spark, data_dir)).select(
        "transaction_id",
        "account_from",
        "txn_timestamp",
        "status",
        col("recent_count").alias("txn_count_1min"),
        col("recent_failures").alias("fail_count_5min"),
    )


def rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rule each transaction matches, including those overridden by a later rule."""
    return tuning.explode_rule_hits(clean_rows(spark, data_dir))


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the five rules overlap, to help identify redundant rules."""
    return tuning.overlap(clean_rows(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many alerts each tunable rule would raise at different thresholds."""
    return tuning.sweep_limits(clean_rows(spark, data_dir))


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each rule's precision and recall against the analysts' verdicts."""
    verdicts = reviews.get_latest_verdicts(read_table(spark, data_dir, "fraud_reviews"))
    return tuning.backtest(clean_rows(spark, data_dir), verdicts)


def late_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose flag reason changed after their hourly run due to late data."""
    return tuning.find_late_flag_changes(clean_rows(spark, data_dir))


def failures_then_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful payments right after consecutive failures, a sign of guessed credentials."""
    return patterns.find_successes_after_failures(current_rows(spark, data_dir))


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large sums to one payee split into payments at or below the high-value threshold."""
    return patterns.find_split_payments(load_payments(spark, data_dir))


def city_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who transact in two different cities within an hour."""
    return patterns.find_city_changes(current_state(clean_rows(spark, data_dir)))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments far above the account's baseline amount."""
    return patterns.find_amount_outliers(load_payments(spark, data_dir))


def new_payee_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large payments from an established account to a new payee."""
    return patterns.find_large_first_payments(load_payments(spark, data_dir))


def double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate payments with different transaction IDs."""
    return patterns.find_duplicate_payments(load_payments(spark, data_dir))


def dormant_account_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large payments from accounts that had made no payments for at least a week."""
    return takeovers.find_payments_after_dormancy(load_payments(spark, data_dir))


def payments_after_profile_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large payments within three days of an edit to the customer's name or home city."""
    change_log = read_change_log(spark, data_dir)
    return takeovers.find_payments_after_profile_edits(
        load_payments(spark, data_dir), change_log
    )
