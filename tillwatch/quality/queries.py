"""Entry points that run the data quality jobs on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.quality import expectations, monitors
from tillwatch.quality.drift import compute_amount_psi
from tillwatch.quality.uploads import audit_uploads
from tillwatch.sources.tables import read_table
from tillwatch.sources.workspace import new_folder
from tillwatch.transactions.layers import clean_rows, raw_rows
from tillwatch.warehouse.customers import read_customers


def clean_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions remaining after each cleaning step."""
    return expectations.count_rows_per_step(raw_rows(spark, data_dir))


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw feed against ten expectations and store the validation report."""
    return expectations.store_validation(
        raw_rows(spark, data_dir), new_folder(spark, "validation")
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed's string columns before cleaning."""
    return expectations.profile_text(raw_rows(spark, data_dir))


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in each channel's daily amounts against the preceding four weeks."""
    return compute_amount_psi(clean_rows(spark, data_dir))


def audit_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the uploads for invalid headers, malformed lines and duplicate files."""
    return audit_uploads(read_table(spark, data_dir, "landing_files"))


def repeated_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and classify the duplicate transaction IDs that remain after cleaning."""
    return monitors.classify_duplicate_ids(clean_rows(spark, data_dir))


def landing_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly feed freshness: outages, late arrivals and future timestamps."""
    return monitors.compute_hourly_freshness(raw_rows(spark, data_dir))


def reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the transactions that conflict with customer and account master data."""
    return monitors.check_master_data(
        clean_rows(spark, data_dir),
        read_customers(spark, data_dir),
        read_table(spark, data_dir, "account_master"),
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and volumes across layers for each landing date."""
    return monitors.reconcile(raw_rows(spark, data_dir), clean_rows(spark, data_dir))
