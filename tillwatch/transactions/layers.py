"""Transaction layers computed on demand from the ``raw_transactions`` table in a data directory.

The analyses accept DataFrames, so they can also run on the persisted layers.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.layout import MEASURED
from tillwatch.schemas import STORED_FLAGGED_SCHEMA
from tillwatch.sources.folders import DatePartitionedFolder
from tillwatch.sources.tables import read_table
from tillwatch.sources.workspace import freeing_scratch, new_folder
from tillwatch.transactions.cleaning import clean, with_processed_at
from tillwatch.transactions.rules import flag
from tillwatch.transactions.state import current_state, payments


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw transactions as delivered."""
    return read_table(spark, data_dir, "raw_transactions")


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows, typed and normalised but not deduplicated."""
    return clean(raw_rows(spark, data_dir))


def load_flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all clean rows with their fraud flags."""
    return flag(clean_rows(spark, data_dir))


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current state, one row per transaction, without the ``city`` column."""
    return current_state(clean_rows(spark, data_dir).drop("city"))


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per successful transaction, without the ``city`` column."""
    return payments(clean_rows(spark, data_dir))


@freeing_scratch()
def store_flagged_rows(spark: SparkSession, data_dir: str) -> DatePartitionedFolder:
    """Write the flagged layer to a new workspace directory, for jobs that read persisted rows."""
    folder = DatePartitionedFolder(
        spark, new_folder(spark, "flagged"), STORED_FLAGGED_SCHEMA
    )
    flagged_df = with_processed_at(flag(clean_rows(spark, data_dir), layout=MEASURED))
    folder.replace(flagged_df.select(STORED_FLAGGED_SCHEMA.names))
    return folder
