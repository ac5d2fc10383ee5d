"""Create the warehouse database in the Spark catalog and load its tables."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillwatch.functions.dates import Day
from tillwatch.operators.layout import COMPRESSION_CODEC
from tillwatch.operators.ranking import upsert
from tillwatch.schemas import BIGINT, CUSTOMER_UPDATE_SCHEMA, INT, STRING, schema
from tillwatch.session import configure, run_concurrently
from tillwatch.sources.files import Location
from tillwatch.sources.folders import DatePartitionedFolder
from tillwatch.sources.snapshots import SnapshotTable
from tillwatch.sources.tables import create_empty_df
from tillwatch.sources.workspace import freeing_scratch
from tillwatch.transactions.reflagging import flag_dates, include_previous_days
from tillwatch.transactions.rules import DEFAULT_THRESHOLDS, RuleLimits
from tillwatch.warehouse import customers, star


def new_database_name() -> str:
    """Generate a unique database name for a job-scoped warehouse."""
    return f"tillwatch_{uuid4().hex[:12]}"


class Warehouse:
    """A database containing the tables in ``star.TABLES``, stored under ``location``.

    The database and tables are created on demand if they do not exist. Every load is idempotent
    and returns its table as read from the catalog. Tables that are merged rather than rebuilt keep
    their state in a separate snapshot, so no data is lost if a load is interrupted while
    overwriting the table.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        self._spark = configure(spark)
        self._database = _quote_identifier(database)
        self._location = unquote(Location(spark, location).uri())
        self._customer_changes = SnapshotTable(
            spark, f"{location}/_customers", CUSTOMER_UPDATE_SCHEMA
        )
        summary_schema = star.TABLES["agg_daily_summary"]
        self._summary = SnapshotTable(spark, f"{location}/_summary", summary_schema)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} "
            f"COMMENT 'Star schema of bank transactions' LOCATION {_quote_literal(self._location)}"
        )

    def table(self, table_name: str) -> DataFrame:
        """Read a warehouse table from the catalog."""
        return self._spark.table(self._qualified(table_name))

    def inventory(self) -> DataFrame:
        """Return ``table_name``, ``row_count`` and ``column_count`` for each warehouse table and view."""
        inventory_df = create_empty_df(
            self._spark, schema(table_name=STRING, row_count=BIGINT, column_count=INT)
        )
        for entry in self._spark.sql(f"SHOW TABLES IN {self._database}").collect():
            if not entry.isTemporary:
                table_df = self.table(entry.tableName)
                stats_df = table_df.agg(
                    lit(entry.tableName), count("*"), lit(len(table_df.columns))
                )
                inventory_df = inventory_df.union(stats_df)
        return inventory_df

    def build(
        self,
        flagged_path: str,
        customer_changes_df: DataFrame,
        accounts_df: DataFrame,
        holidays_df: DataFrame,
    ) -> DataFrame:
        """Load all six tables from the flagged folder and the master data; return the inventory.

        Fact partitions for dates no longer in the folder are retained, and the dimensions still cover them.
        """
        staging_df = self.expose_staging(flagged_path)
        facts_df, *_ = run_concurrently(
            self._spark,
            lambda: self.load_facts(staging_df),
            lambda: self.load_summary(staging_df),
            lambda: self.merge_customers(customer_changes_df),
        )
        typed_facts_df = facts_df.withColumn(
            "transaction_date", col("transaction_date").cast("date")
        )
        run_concurrently(
            self._spark,
            lambda: self.load_dates(typed_facts_df, holidays_df),
            lambda: self.load_accounts(typed_facts_df, accounts_df),
        )
        return self.inventory()

    def expose_staging(self, flagged_path: str) -> DataFrame:
        """Register the ``stg_transactions`` view over the files in the flagged folder.

        Unlike a partitioned table, a view picks up new partitions without a table repair and keeps
        the date column in its declared position. Dropping the view does not delete the files.
        """
        select_list = ", ".join(
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in star.TABLES["stg_transactions"]
        )
        quoted_path = _quote_identifier(
            unquote(Location(self._spark, flagged_path).uri())
        )
        view_name = self._qualified("stg_transactions")
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT {select_list} FROM parquet.{quoted_path}"
        )
        return self.table("stg_transactions")

    def load_facts(self, flagged_df: DataFrame) -> DataFrame:
        """Load the fact table, overwriting only the date partitions present in ``flagged_df``.

        Rows read from the flagged folder are already clustered by date, so the load does not shuffle.
        Pass rows from other sources through ``operators.layout.repartition_by_date`` first.
        """
        return self._overwrite("fact_transactions", star.build_facts(flagged_df))

    def load_dates(self, clean_df: DataFrame, holidays_df: DataFrame) -> DataFrame:
        """Rebuild the date dimension from all cleaned transactions."""
        return self._overwrite(
            "dim_date", star.build_date_dimension(clean_df, holidays_df)
        )

    def load_accounts(self, clean_df: DataFrame, master_df: DataFrame) -> DataFrame:
        """Rebuild the account dimension from the master data and all cleaned transactions."""
        return self._overwrite(
            "dim_accounts", star.build_account_dimension(clean_df, master_df)
        )

    def merge_customers(self, changes_df: DataFrame) -> DataFrame:
        """Merge inserts, updates and deletes into the customer dimension. They may arrive out of order."""
        snapshot = self._customer_changes
        snapshot.commit(
            customers.get_latest_changes(snapshot.read().unionByName(changes_df))
        )
        return self._overwrite(
            "dim_customers", customers.build_customer_dimension(snapshot.read())
        )

    def load_summary(self, flagged_df: DataFrame) -> DataFrame:
        """Upsert the daily summary. ``flagged_df`` must contain all rows for the dates it covers."""
        merged_df = upsert(
            self._summary.read(), star.build_daily_summary(flagged_df), ["summary_date"]
        )
        self._summary.commit(merged_df)
        return self._overwrite("agg_daily_summary", self._summary.read())

    @freeing_scratch()
    def refresh_summary(
        self,
        clean_folder: DatePartitionedFolder,
        dates: Collection[Day],
        limits: RuleLimits = DEFAULT_THRESHOLDS,
    ) -> DataFrame:
        """Recompute the summary for ``dates``, reading only those partitions and the day before each.

        Returns the full summary, with each date's change in transaction and flagged counts.
        """
        before_df = self._summary.read()
        dates = set(dates) - {None}
        after_df = self.load_summary(
            flag_dates(clean_folder.read(include_previous_days(dates)), dates, limits)
        )
        return star.compute_restatements(before_df, after_df)

    def reload_dates(self, flagged_df: DataFrame, holidays_df: DataFrame) -> None:
        """Refresh the fact table, summary and date dimension from complete date partitions."""
        _, summary_df = run_concurrently(
            self._spark,
            lambda: self.load_facts(flagged_df),
            lambda: self.load_summary(flagged_df),
        )
        self.load_dates(
            summary_df.withColumnRenamed("summary_date", "transaction_date"),
            holidays_df,
        )

    @contextmanager
    def fact_files(self) -> Iterator[DatePartitionedFolder]:
        """Yield the fact table's folder for in-place partition rewrites; refresh the catalog on exit."""
        try:
            yield DatePartitionedFolder(
                self._spark, f"{self._location}/fact_transactions"
            )
        finally:
            self._create("fact_transactions")
            self._spark.catalog.refreshTable(self._qualified("fact_transactions"))

    def _overwrite(self, table_name: str, df: DataFrame) -> DataFrame:
        self._create(table_name)
        df.select(star.TABLES[table_name].names).write.insertInto(
            self._qualified(table_name), overwrite=True
        )
        return self.table(table_name)

    def _create(self, table_name: str) -> None:
        qualified_name = self._qualified(table_name)
        if self._spark.catalog.tableExists(qualified_name):
            return
        is_partitioned = table_name == "fact_transactions"
        table_location = Location(self._spark, f"{self._location}/{table_name}")
        # An in-memory catalog loses its metadata between sessions, so re-register any existing files.
        has_files = table_location.exists()
        ddl = f"CREATE TABLE IF NOT EXISTS {qualified_name} ({star.TABLES[table_name].toDDL()}) USING parquet"
        if is_partitioned:
            ddl += f" OPTIONS (partitionOverwriteMode 'dynamic', compression '{COMPRESSION_CODEC}')"
            ddl += " PARTITIONED BY (transaction_date)"
        if has_files:
            ddl += f" LOCATION {_quote_literal(table_location.path)}"
        self._spark.sql(ddl)
        if is_partitioned and has_files:
            self._spark.catalog.recoverPartitions(qualified_name)

    def _qualified(self, table_name: str) -> str:
        return f"{self._database}.{_quote_identifier(table_name)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
