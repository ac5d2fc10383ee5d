"""Warehouse jobs that load a directory of input tables into a new, isolated database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.dates import to_days
from tillwatch.operators.layout import MEASURED, repartition_by_date
from tillwatch.schemas import CLEAN_SCHEMA
from tillwatch.sources.folders import DatePartitionedFolder
from tillwatch.sources.replay import (
    split_by_arrival,
    split_by_position,
    split_off_last_day,
)
from tillwatch.sources.tables import read_table, store_run
from tillwatch.sources.workspace import freeing_scratch, new_folder
from tillwatch.transactions.cleaning import clean, with_processed_at
from tillwatch.transactions.layers import (
    clean_rows,
    load_flagged_rows,
    raw_rows,
    store_flagged_rows,
)
from tillwatch.transactions.reflagging import affected_day_numbers
from tillwatch.transactions.rules import flag
from tillwatch.warehouse import customers
from tillwatch.warehouse.catalog import Warehouse, new_database_name
from tillwatch.warehouse.current import CurrentTransactions


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load all six warehouse tables, and return their row and column counts."""
    return _new_warehouse(spark).build(
        store_flagged_rows(spark, data_dir).path,
        customers.read_change_log(spark, data_dir),
        read_table(spark, data_dir, "account_master"),
        read_table(spark, data_dir, "bank_holidays"),
    )


def expose_stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the flagged folder as the ``stg_transactions`` view and read it from the catalog."""
    staging_df = _new_warehouse(spark).expose_staging(
        store_flagged_rows(spark, data_dir).path
    )
    return staging_df.drop("processed_at")


@freeing_scratch()
def load_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date-partitioned fact table from the flagged rows."""
    flagged_df = with_processed_at(flag(clean_rows(spark, data_dir), layout=MEASURED))
    return _new_warehouse(spark).load_facts(flagged_df).drop("processed_at")


@freeing_scratch()
def load_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily summary of counts, volumes, outcomes and flags."""
    return _new_warehouse(spark).load_summary(load_flagged_rows(spark, data_dir))


@freeing_scratch()
def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the summary with the last day's batch, showing which dates were restated."""
    batches = split_off_last_day(raw_rows(spark, data_dir))
    history_df, last_day_df = (
        repartition_by_date(clean(raw_df).select(CLEAN_SCHEMA.names))
        for raw_df in batches
    )
    clean_folder = DatePartitionedFolder(
        spark, new_folder(spark, "clean"), CLEAN_SCHEMA
    )
    warehouse = _new_warehouse(spark)
    clean_folder.replace(history_df)
    warehouse.load_summary(flag(clean_folder.read()))
    metrics = clean_folder.append_once(
        last_day_df, "last day", days=affected_day_numbers()
    )
    return warehouse.refresh_summary(clean_folder, to_days(metrics["days"]))


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension for every transaction date."""
    holidays_df = read_table(spark, data_dir, "bank_holidays")
    return _new_warehouse(spark).load_dates(clean_rows(spark, data_dir), holidays_df)


def load_dim_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the account dimension, with inferred members for paying accounts missing from the master data."""
    master_df = read_table(spark, data_dir, "account_master")
    return _new_warehouse(spark).load_accounts(clean_rows(spark, data_dir), master_df)


def load_dim_customers(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Load the customer dimension from the master data, then merge the change log in batches."""
    warehouse = _new_warehouse(spark)
    warehouse.merge_customers(
        customers.to_change_log(read_table(spark, data_dir, "customer_master"))
    )
    updates_df = read_table(spark, data_dir, "customer_updates")
    for batch_df in split_by_position(updates_df, col("update_id"), num_batches):
        warehouse.merge_customers(batch_df)
    return warehouse.table("dim_customers")


def upsert_transactions(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Upsert the feed, in arrival order, into a table of each transaction's current state."""
    table = CurrentTransactions(spark, new_folder(spark, "current"))
    for batch_df in split_by_arrival(raw_rows(spark, data_dir), num_batches):
        table.merge(clean(batch_df))
    table.fold()
    return table.read()


@freeing_scratch()
def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each customer's city, tier and active status."""
    history_df = customers.build_scd2_history(
        customers.read_change_log(spark, data_dir)
    )
    return store_run(history_df, new_folder(spark, "customer-history"))


def tier_at_transaction_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich cleaned rows with the customer's tier, home city and active status as of transaction time."""
    columns = ["transaction_id", "customer_id", "txn_timestamp", "amount"]
    return customers.with_customer_as_of(
        clean_rows(spark, data_dir).select(columns),
        customers.read_change_log(spark, data_dir),
    )


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_database_name(), new_folder(spark, "warehouse"))
