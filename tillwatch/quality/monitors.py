"""Monitors for feed freshness, duplicate IDs, referential integrity and layer reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    sequence,
    struct,
    to_date,
    when,
    zeroifnull,
)

from tillwatch.functions.amounts import round_to_cents, sum_where
from tillwatch.functions.times import HOUR, hour_start, parse_time, seconds_between
from tillwatch.operators.joins import lookup
from tillwatch.schemas import FEED_SCHEMA
from tillwatch.transactions.cleaning import STATUSES, is_clean
from tillwatch.transactions.state import current_state


def compute_hourly_freshness(raw_df: DataFrame, late_seconds: int = HOUR) -> DataFrame:
    """Count total, late and early arrivals per landing hour. Hours with no data get zero counts."""
    lag = col("lag")
    count_exprs = {
        "row_count": count("*"),
        "untimed_count": count_if(lag.isNull()),
        "late_count": count_if(lag > late_seconds),
        "early_count": count_if(lag < 0),
    }
    hourly_df = (
        raw_df.withColumn(
            "lag", seconds_between(parse_time(col("txn_timestamp")), "landed_at")
        )
        .groupBy(hour_start("landed_at").alias("landing_hour"))
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.max(lag).alias("max_lag_seconds")
        )
    )
    return (
        _build_hour_spine(raw_df)
        .join(hourly_df, "landing_hour", "left")
        .fillna(0, list(count_exprs))
    )


def classify_duplicate_ids(clean_df: DataFrame) -> DataFrame:
    """Classify each duplicate transaction ID as a redelivery, a status change or a conflict."""
    distinct_status_count = sum(
        F.max((col("status") == status).cast("long")) for status in STATUSES
    )
    variants_df = clean_df.groupBy(
        [name for name in FEED_SCHEMA.names if name != "status"]
    ).agg(
        count("*").alias("rows"),
        distinct_status_count.alias("statuses"),
        F.min("landed_at").alias("first"),
        F.max("landed_at").alias("last"),
    )
    duplicate_type = (
        when(count("*") > 1, "conflict")
        .when(F.sum("statuses") > 1, "status_change")
        .otherwise("redelivery")
    )
    return (
        variants_df.groupBy("transaction_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("statuses").alias("version_count"),
            duplicate_type.alias("repeat_kind"),
            F.min("first").alias("first_landed_at"),
            F.max("last").alias("last_landed_at"),
        )
        .filter(col("row_count") > 1)
    )


def check_master_data(
    clean_df: DataFrame, customers_df: DataFrame, accounts_df: DataFrame
) -> DataFrame:
    """Count, per date, the rows with an unknown, inactive or mismatched customer or account.

    Rows are pre-aggregated by ID before the joins, reducing a hot key to one row per date.
    """
    date_col = "transaction_date"
    row_count = col("count")
    payers_df = clean_df.groupBy(
        date_col, "customer_id", col("account_from").alias("account_id")
    ).count()
    payers_df = lookup(
        payers_df,
        customers_df.select("customer_id", struct("is_active").alias("customer")),
        ["customer_id"],
    )
    payers_df = lookup(
        payers_df,
        accounts_df.select(
            "account_id", struct("customer_id", "opened_date").alias("account")
        ),
        ["account_id"],
    )
    violations_df = payers_df.groupBy(date_col).agg(
        F.sum(row_count).alias("txn_count"),
        sum_where(col("customer").isNull(), row_count).alias("unknown_customer"),
        sum_where(~col("customer.is_active"), row_count).alias("inactive_customer"),
        sum_where(col("account").isNull(), row_count).alias("unknown_payer"),
        sum_where(col("account.customer_id") != col("customer_id"), row_count).alias(
            "not_owner"
        ),
        sum_where(col(date_col) < col("account.opened_date"), row_count).alias(
            "before_opening"
        ),
    )
    payees_df = clean_df.groupBy(
        date_col, col("account_to").alias("account_id")
    ).count()
    unmatched_df = payees_df.join(accounts_df, "account_id", "anti")
    unknown_payees_df = unmatched_df.groupBy(date_col).agg(
        F.sum(row_count).alias("unknown_payee")
    )
    return lookup(violations_df, unknown_payees_df, [date_col]).select(
        date_col,
        "txn_count",
        "unknown_customer",
        "inactive_customer",
        "unknown_payer",
        zeroifnull("unknown_payee").alias("unknown_payee"),
        "not_owner",
        "before_opening",
    )


def reconcile(raw_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Reconcile counts and volumes per landing date; a row is rejected, superseded or current."""
    landing_date = to_date("landed_at").alias("landing_date")
    landed_totals_df = (
        raw_df.select(
            landing_date, when(is_clean(), round_to_cents(col("amount"))).alias("kept")
        )
        .groupBy("landing_date")
        .agg(
            count("*").alias("raw_rows"),
            count("kept").alias("clean_rows"),
            F.sum("kept").alias("clean_volume"),
        )
    )
    current_totals_df = (
        current_state(clean_df.drop("transaction_type", "channel", "city"))
        .groupBy(landing_date)
        .agg(count("*").alias("current_rows"), F.sum("amount").alias("current_volume"))
    )
    return (
        landed_totals_df.join(current_totals_df, "landing_date", "left")
        .fillna(0)
        .select(
            "landing_date",
            "raw_rows",
            (col("raw_rows") - col("clean_rows")).alias("rejected_rows"),
            "clean_rows",
            (col("clean_rows") - col("current_rows")).alias("superseded_rows"),
            "current_rows",
            "clean_volume",
            "current_volume",
        )
    )


def _build_hour_spine(raw_df: DataFrame) -> DataFrame:
    """Generate one row per hour from the first arrival to the last, exploding a day at a time."""
    first_hour = col("first")
    last_hour = col("last")
    day_start = col("day")
    bounds_df = raw_df.agg(
        hour_start(F.min("landed_at")).alias("first"),
        hour_start(F.max("landed_at")).alias("last"),
    )
    days_df = bounds_df.withColumn(
        "day", explode(sequence(first_hour, last_hour, F.expr("INTERVAL 24 HOURS")))
    )
    day_end = least(day_start + F.expr("INTERVAL 23 HOURS"), last_hour)
    hours = sequence(day_start, day_end, F.expr("INTERVAL 1 HOUR"))
    return days_df.select(explode(hours).alias("landing_hour"))
