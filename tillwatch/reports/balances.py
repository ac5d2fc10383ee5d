"""Account cash flow and pending transaction aging reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillwatch.functions.amounts import to_decimal_amount
from tillwatch.functions.times import DAY, seconds_between
from tillwatch.sources.tables import explode_records
from tillwatch.transactions.state import get_bookable_payments

# Aging buckets for pending transactions, each mapped to its exclusive upper bound in days.
AGE_BUCKETS = {"under_1d": 1, "1d_to_3d": 3, "3d_to_7d": 7, "7d_or_more": float("inf")}


def compute_daily_flows(payments_df: DataFrame) -> DataFrame:
    """Compute each account's daily inflow, outflow and running net position, exact to the cent."""
    amount = col("amount")
    zero = to_decimal_amount(lit(0))
    legs = explode_records(
        [
            {"account_id": col("account_to"), "inflow": amount, "outflow": zero},
            {"account_id": col("account_from"), "inflow": zero, "outflow": amount},
        ]
    )
    daily_df = (
        get_bookable_payments(payments_df)
        .select("transaction_date", legs)
        .groupBy("account_id", "transaction_date")
        .agg(F.sum("inflow").alias("inflow"), F.sum("outflow").alias("outflow"))
    )
    net_flow = col("inflow") - col("outflow")
    cumulative_window = Window.partitionBy("account_id").orderBy("transaction_date")
    flow_exprs = {
        "inflow": col("inflow"),
        "outflow": col("outflow"),
        "net_flow": net_flow,
        "running_net": F.sum(net_flow).over(cumulative_window),
    }
    return daily_df.withColumns(
        {name: expr.cast("double") for name, expr in flow_exprs.items()}
    )


def build_aging_report(pending_df: DataFrame, report_time: Column) -> DataFrame:
    """Count and sum pending transactions by channel and age bucket as of ``report_time``."""
    bucket_exprs = [
        when(col("age") < days * DAY, name) for name, days in AGE_BUCKETS.items()
    ]
    return (
        pending_df.withColumn("age", seconds_between("txn_timestamp", report_time))
        .groupBy("channel", coalesce(*bucket_exprs, lit("unknown")).alias("age_band"))
        .agg(
            count("*").alias("pending_count"),
            F.sum("amount").alias("pending_volume"),
            F.min("txn_timestamp").alias("oldest_txn_at"),
        )
    )
