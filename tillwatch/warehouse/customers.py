"""Derive current and point-in-time customer state from the master data and change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tillwatch.operators.asof import join_as_of
from tillwatch.operators.ranking import get_max_row_per_group
from tillwatch.operators.sequences import (
    with_window_measures,
    next_value,
    last_before,
    sum_before,
)
from tillwatch.schemas import CUSTOMER_SCHEMA
from tillwatch.sources.tables import read_table

# A change to any of these columns creates a new version in a customer's SCD Type 2 history.
TRACKED_COLUMNS = ("city", "account_tier", "is_active")


def to_change_log(master_df: DataFrame) -> DataFrame:
    """Convert master rows to change records whose null timestamp and ID sort before all logged changes."""
    return master_df.withColumns(
        {
            "update_id": lit(None).cast("bigint"),
            "changed_at": lit(None).cast("timestamp"),
            "is_deleted": lit(False),
        }
    )


def read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer master data and updates from ``data_dir`` as a single change log."""
    master_df = read_table(spark, data_dir, "customer_master")
    return to_change_log(master_df).unionByName(
        read_table(spark, data_dir, "customer_updates")
    )


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return each customer's latest change, keeping tombstones so older changes cannot undo a delete."""
    return get_max_row_per_group(
        changes_df, ["customer_id"], ["changed_at", "update_id"]
    )


def build_customer_dimension(latest_changes_df: DataFrame) -> DataFrame:
    """Build the customer dimension from each customer's latest change, excluding deleted customers."""
    return latest_changes_df.filter(~col("is_deleted")).select(CUSTOMER_SCHEMA.names)


def get_deleted_customers(changes_df: DataFrame) -> DataFrame:
    """Return the ``customer_id`` of each customer whose latest change is a delete."""
    return get_latest_changes(changes_df).filter("is_deleted").select("customer_id")


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current customer records after applying all changes in ``data_dir``."""
    return build_customer_dimension(
        get_latest_changes(read_change_log(spark, data_dir))
    )


def build_scd2_history(changes_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a customer's ``TRACKED_COLUMNS``.

    ``valid_from`` is null for a master row. ``valid_to`` is exclusive, and null for the current version.
    A delete closes the current version without creating a new one.
    """
    partition_by = ["customer_id"]
    order_by = ["changed_at"]
    state = struct("customer_known", *TRACKED_COLUMNS)
    customer_exists = col("customer_known")
    states_df = with_window_measures(
        _get_customer_states(changes_df),
        partition_by,
        order_by,
        previous=last_before(state),
    )
    transitions_df = with_window_measures(
        states_df.filter(~state.eqNullSafe(col("previous"))).drop("previous"),
        partition_by,
        order_by,
        earlier_periods=sum_before(customer_exists.cast("int")),
        next_turn=next_value(struct("changed_at")),
    )
    return transitions_df.filter(customer_exists).select(
        "customer_id",
        (col("earlier_periods") + 1).cast("int").alias("version_no"),
        *TRACKED_COLUMNS,
        col("changed_at").alias("valid_from"),
        col("next_turn.changed_at").alias("valid_to"),
        col("next_turn").isNull().alias("is_current"),
    )


def with_customer_as_of(transactions_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Add ``customer_known``, ``account_tier``, ``home_city`` and ``is_active`` as of transaction time.

    A change is effective from its timestamp, inclusive. Rows with a null timestamp match no customer.
    """
    states_df = _get_customer_states(changes_df).select(
        "customer_id",
        "changed_at",
        "customer_known",
        "account_tier",
        col("city").alias("home_city"),
        "is_active",
    )
    joined_df = join_as_of(
        transactions_df, states_df, ["customer_id"], "txn_timestamp", "changed_at"
    )
    return joined_df.fillna({"customer_known": False})


def _get_customer_states(changes_df: DataFrame) -> DataFrame:
    """Return each customer's state at each change timestamp, breaking ties by highest ``update_id``."""
    customer_exists = ~col("is_deleted")
    return get_max_row_per_group(
        changes_df, ["customer_id", "changed_at"], ["update_id"]
    ).select(
        "customer_id",
        "changed_at",
        customer_exists.alias("customer_known"),
        *(when(customer_exists, col(name)).alias(name) for name in TRACKED_COLUMNS),
    )
