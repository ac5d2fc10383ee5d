"""Network analysis jobs that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.fraud.reviews import get_latest_verdicts
from tillwatch.network import mules, structure
from tillwatch.sources.tables import read_table
from tillwatch.transactions.layers import clean_rows, load_flagged_rows, load_payments
from tillwatch.transactions.state import current_state


def fan_in_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with many distinct payers within an hour, a sign of collection accounts."""
    return mules.find_fan_in_peaks(load_payments(spark, data_dir))


def pass_through_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that receive a large sum and forward nearly all of it on the same day."""
    return mules.find_pass_throughs(load_payments(spark, data_dir))


def payment_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-day payment cycles of three accounts."""
    return mules.find_payment_cycles(load_payments(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into rings connected by successful high-value or round-amount payments."""
    return structure.find_rings(clean_rows(spark, data_dir))


def trace_fraud_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace funds from confirmed fraud through subsequent large payments."""
    verdicts = get_latest_verdicts(read_table(spark, data_dir, "fraud_reviews"))
    return structure.trace_funds(load_payments(spark, data_dir), verdicts)


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by amount-weighted PageRank on the payment graph."""
    return structure.compute_flow_ranks(load_payments(spark, data_dir))


def account_communities(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Detect communities of accounts that mostly pay one another and compute their flag rates."""
    transactions = current_state(load_flagged_rows(spark, data_dir).drop("city"))
    return structure.detect_payment_communities(transactions, seed)
