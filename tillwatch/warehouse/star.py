"""Star schema table definitions and the transformations that populate them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_format,
    dayofmonth,
    lit,
    month,
    quarter,
    replace,
    weekday,
    year,
    zeroifnull,
)

from tillwatch import schemas
from tillwatch.functions.amounts import sum_where
from tillwatch.schemas import BOOLEAN, DATE, DOUBLE, INT, STRING, TIMESTAMP, schema
from tillwatch.transactions.cleaning import drop_null_timestamps
from tillwatch.transactions.statuses import is_failed, is_successful

# Schemas by table name. Downstream consumers depend on the column order.
TABLES = {
    "dim_date": schema(
        date_id=STRING,
        full_date=DATE,
        day=INT,
        month=INT,
        year=INT,
        quarter=INT,
        day_of_week=STRING,
        is_weekend=BOOLEAN,
        is_holiday=BOOLEAN,
    ),
    "dim_customers": schemas.CUSTOMER_SCHEMA,
    "dim_accounts": schemas.ACCOUNT_SCHEMA,
    "fact_transactions": schema(
        transaction_id=STRING,
        date_id=STRING,
        customer_id=STRING,
        account_from=STRING,
        account_to=STRING,
        amount=DOUBLE,
        transaction_type=STRING,
        channel=STRING,
        status=STRING,
        is_flagged=BOOLEAN,
        flag_reason=STRING,
        processed_at=TIMESTAMP,
        transaction_hour=INT,
        transaction_date=STRING,
    ),
    "agg_daily_summary": schema(
        summary_date=DATE,
        total_transactions=INT,
        total_volume=DOUBLE,
        avg_transaction=DOUBLE,
        max_transaction=DOUBLE,
        successful_count=INT,
        failed_count=INT,
        flagged_count=INT,
        flagged_volume=DOUBLE,
    ),
    "stg_transactions": schema(
        schemas.FEED_SCHEMA,
        txn_timestamp=TIMESTAMP,
        processed_at=TIMESTAMP,
        transaction_date=DATE,
        transaction_hour=INT,
        is_flagged=BOOLEAN,
        flag_reason=STRING,
    ),
}


def date_id(date_col: Column) -> Column:
    """Return the join key between the fact table and the date dimension, such as ``20250131``."""
    return replace(date_col.cast("string"), lit("-"))


def build_date_dimension(clean_df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Build the date dimension, with calendar attributes for each distinct transaction date."""
    date_col = col("full_date")
    dates_df = (
        drop_null_timestamps(clean_df)
        .select(col("transaction_date").alias("full_date"))
        .distinct()
    )
    holiday_dates_df = holidays_df.select("holiday_date").distinct()
    return dates_df.join(
        holiday_dates_df, date_col == col("holiday_date"), "left"
    ).select(
        date_id(date_col).alias("date_id"),
        date_col,
        dayofmonth(date_col).alias("day"),
        month(date_col).alias("month"),
        year(date_col).alias("year"),
        quarter(date_col).alias("quarter"),
        date_format(date_col, "EEEE").alias("day_of_week"),
        (weekday(date_col) >= 5).alias("is_weekend"),
        col("holiday_date").isNotNull().alias("is_holiday"),
    )


def build_account_dimension(clean_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Return the master accounts plus an inferred member for each unmatched payer, so every fact joins."""
    payers_df = clean_df.groupBy(col("account_from").alias("account_id")).agg(
        F.min("customer_id").alias("customer_id"),
        F.min("transaction_date").alias("opened_date"),
    )
    unmatched_df = payers_df.join(master_df, "account_id", "anti")
    return master_df.unionByName(unmatched_df, allowMissingColumns=True)


def build_facts(flagged_df: DataFrame) -> DataFrame:
    """Build fact rows by adding ``date_id`` and casting the date partition column to string."""
    date_col = col("transaction_date")
    facts_df = flagged_df.withColumns(
        {"date_id": date_id(date_col), "transaction_date": date_col.cast("string")}
    )
    return facts_df.select(TABLES["fact_transactions"].names)


def build_daily_summary(flagged_df: DataFrame) -> DataFrame:
    """Aggregate counts, volumes, outcomes and flags by transaction date, across all statuses."""
    return (
        drop_null_timestamps(flagged_df)
        .groupBy(col("transaction_date").alias("summary_date"))
        .agg(
            count("*").alias("total_transactions"),
            F.sum("amount").alias("total_volume"),
            avg("amount").alias("avg_transaction"),
            F.max("amount").alias("max_transaction"),
            count_if(is_successful()).alias("successful_count"),
            count_if(is_failed()).alias("failed_count"),
            count_if("is_flagged").alias("flagged_count"),
            sum_where(col("is_flagged"), col("amount")).alias("flagged_volume"),
        )
        .to(TABLES["agg_daily_summary"])
    )


def compute_restatements(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the refreshed daily summary with each date's change in transaction and flagged counts."""
    previous_counts_df = before_df.select(
        "summary_date",
        col("total_transactions").alias("total_before"),
        col("flagged_count").alias("flagged_before"),
    )
    return after_df.join(previous_counts_df, "summary_date", "left").select(
        *after_df.columns,
        (col("total_transactions") - zeroifnull("total_before")).alias(
            "added_transactions"
        ),
        (col("flagged_count") - zeroifnull("flagged_before")).alias("added_flagged"),
    )
