"""Entry points that run the pipeline jobs on a folder of input tables.

Each function runs its job in a new folder of the shared workspace and returns the stored output.
"""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit

from tillwatch.operators.joins import lookup
from tillwatch.operators.layout import (
    TARGET_FILE_BYTES,
    repartition_by_date,
    is_clustered_by_date,
)
from tillwatch.plans import batch, corrections
from tillwatch.plans.end_to_end import run_hourly, run_pipeline
from tillwatch.plans.exports import (
    ALERT_SCHEMA,
    ProfileSync,
    get_alert_outbox,
    export_alerts,
)
from tillwatch.plans.incremental import IncrementalPipeline
from tillwatch.plans.maintenance import backfill, compact
from tillwatch.quality.uploads import audit_uploads, find_invalid_uploads
from tillwatch.reports import weekly
from tillwatch.schemas import BOOLEAN, CLEAN_SCHEMA, FLAGGED_SCHEMA, STRING, schema
from tillwatch.session import run_concurrently
from tillwatch.sources.archive import to_archived_path, restore_uploads
from tillwatch.sources.arrivals import ParquetFolderSource, LandingZone
from tillwatch.sources.folders import DatePartitionedFolder
from tillwatch.sources.landing import (
    land,
    read_landed_hours,
    read_landing_zone,
    read_uploads_with_path,
    read_landing_zone_stream,
)
from tillwatch.sources.replay import (
    split_by_arrival,
    get_arrival_cutoffs,
    get_hour_cutoffs,
    split_by_position,
    split_off_last_day,
)
from tillwatch.sources.tables import create_per_date_df, read_table
from tillwatch.sources.workspace import freeing_scratch, materialize, new_folder
from tillwatch.streaming.rows import CleaningStream
from tillwatch.transactions.cleaning import clean, normalise, preview, with_processed_at
from tillwatch.transactions.layers import (
    clean_rows,
    load_flagged_rows,
    raw_rows,
    store_flagged_rows,
)
from tillwatch.transactions.rules import RuleLimits, flag
from tillwatch.warehouse.catalog import Warehouse, new_database_name
from tillwatch.warehouse.customers import get_deleted_customers

STRICT_THRESHOLDS = RuleLimits(high_value=500_000, high_velocity=3, multiple_failures=2)


def land_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as CSV files partitioned by arrival hour and read them back."""
    landing_path = new_folder(spark, "landing")
    land(raw_rows(spark, data_dir), landing_path)
    return read_landed_hours(spark, landing_path)


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived uploads as CSV files and read them, tolerating malformed lines."""
    return read_landing_zone(spark, _restore_landing_zone(spark, data_dir))


def clean_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job from the uploaded CSV files to the clean folder."""
    path = new_folder(spark, "clean")
    batch.run_file_cleaning(spark, _restore_landing_zone(spark, data_dir), path)
    return batch.get_clean_folder(spark, path).read().select(CLEAN_SCHEMA.names)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job from the main feed to the clean folder."""
    path = new_folder(spark, "clean")
    batch.run_cleaning(raw_rows(spark, data_dir), path)
    return batch.get_clean_folder(spark, path).read().select(CLEAN_SCHEMA.names)


def clean_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five clean transactions, ordered by ID."""
    return preview(clean_rows(spark, data_dir).select(CLEAN_SCHEMA.names))


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that cleaning drops, with their original values and rejection reason."""
    return batch.run_quarantine(
        raw_rows(spark, data_dir), new_folder(spark, "quarantine")
    )


def flag_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning and flagging jobs and return all rows with their flags."""
    _, flagged_path = _write_layers(raw_rows(spark, data_dir))
    return (
        batch.get_flagged_folder(spark, flagged_path)
        .read()
        .select(FLAGGED_SCHEMA.names)
    )


def end_to_end_run(
    spark: SparkSession, data_dir: str, pause_after: str = "clean"
) -> DataFrame:
    """Run, pause and resume the pipeline, then aggregate the fact table by date and flag reason."""
    raw_df = raw_rows(spark, data_dir)
    root = new_folder(spark, "run")
    database = new_database_name()
    run_pipeline(raw_df, root, database, stop_after=pause_after)
    run_pipeline(raw_df, root, database)
    return (
        spark.table(f"{database}.fact_transactions")
        .groupBy("transaction_date", "flag_reason")
        .agg(count("*").alias("txn_count"), F.sum("amount").alias("total_volume"))
    )


def hourly_incremental_run(
    spark: SparkSession, data_dir: str, num_runs: int = 3
) -> DataFrame:
    """Build the flagged folder incrementally, processing the new landing hours in each run."""
    root = new_folder(spark, "incremental")
    pipeline = IncrementalPipeline(spark, root)
    source = ParquetFolderSource(
        spark, f"{data_dir}/raw_transactions.parquet", f"{root}/_feed"
    )
    for cutoff in get_arrival_cutoffs(raw_rows(spark, data_dir), num_runs):
        pipeline.run(source, cutoff)
    return pipeline.flagged.read().select(*FLAGGED_SCHEMA.names, "landing_hour")


def hourly_files_to_warehouse(
    spark: SparkSession, data_dir: str, num_runs: int = 3
) -> DataFrame:
    """Load uploads into the warehouse incrementally and return the facts with daily metrics."""
    landing_zone = LandingZone(
        spark, _restore_landing_zone(spark, data_dir), allow_strays=True
    )
    root = new_folder(spark, "hourly")
    database = new_database_name()
    for cutoff in get_hour_cutoffs(landing_zone.hours(), num_runs):
        run_hourly(
            landing_zone,
            root,
            cutoff,
            database,
            read_table(spark, data_dir, "bank_holidays"),
        )
    summary_df = spark.table(f"{database}.agg_daily_summary")
    dates_df = spark.table(f"{database}.dim_date").join(
        summary_df, expr("full_date = summary_date")
    )
    daily_metrics_df = dates_df.selectExpr(
        "date_id",
        "is_holiday",
        "total_transactions day_transactions",
        "flagged_count day_flagged",
    )
    facts_df = spark.table(f"{database}.fact_transactions").drop("processed_at")
    return lookup(facts_df, daily_metrics_df, ["date_id"])


def backfill_dates(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 12, 30),
    end_date: date = date(2025, 1, 1),
    thresholds: RuleLimits = STRICT_THRESHOLDS,
) -> DataFrame:
    """Write the flagged folder, backfill a date range with new thresholds and return all rows."""
    folder = store_flagged_rows(spark, data_dir)
    backfill(spark, folder.path, start_date, end_date, thresholds)
    return folder.read().select(FLAGGED_SCHEMA.names)


def compact_clean_folder(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = 3,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Append batches to the clean folder, compact it and report totals and file counts per date."""
    folder = batch.get_clean_folder(spark, new_folder(spark, "clean"))
    for batch_df in split_by_arrival(raw_rows(spark, data_dir), num_batches):
        folder.append(
            with_processed_at(
                repartition_by_date(clean(batch_df).select(CLEAN_SCHEMA.names))
            )
        )
    file_counts_df = _compact_and_count(folder, target_bytes)
    return _compute_daily_totals(folder.read(), file_counts_df)


def compact_between_runs(
    spark: SparkSession,
    data_dir: str,
    num_runs: int = 4,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the clean folders of the hourly and streaming jobs before their last run."""
    raw_df = raw_rows(spark, data_dir)
    archive_df = read_table(spark, data_dir, "landing_files")
    pipeline = IncrementalPipeline(spark, new_folder(spark, "incremental"))
    stream = CleaningStream(spark, new_folder(spark, "stream"))
    landing_path = new_folder(spark, "landing")

    def ingest_uploads(uploads_df: DataFrame) -> None:
        restore_uploads(uploads_df, landing_path)
        stream.catch_up(read_landing_zone_stream(spark, landing_path))

    def run_with_compaction(
        writer: str, folder: DatePartitionedFolder, ingest: Callable, inputs: list
    ) -> DataFrame:
        for run_input in inputs[:-1]:
            ingest(run_input)
        file_counts_df = _compact_and_count(folder, target_bytes)
        ingest(inputs[-1])
        return _compute_daily_totals(folder.read(), file_counts_df).select(
            lit(writer).alias("writer"), "*"
        )

    cutoffs = get_arrival_cutoffs(raw_df, num_runs)
    batches = split_by_position(archive_df, F.hash("file_path"), num_runs)
    hourly_df, streamed_df = run_concurrently(
        spark,
        lambda: run_with_compaction(
            "hourly", pipeline.clean, partial(pipeline.run, raw_df), cutoffs
        ),
        lambda: run_with_compaction("stream", stream.clean, ingest_uploads, batches),
    )
    return hourly_df.union(streamed_df)


def publish_weekly_report(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 12, 30),
    end_date: date = date(2025, 1, 1),
) -> DataFrame:
    """Backfill a date range of the flagged folder, then publish the weekly fraud report."""
    folder = store_flagged_rows(spark, data_dir)
    backfill(spark, folder.path, start_date, end_date, STRICT_THRESHOLDS)
    return weekly.publish(spark, folder.path, new_folder(spark, "report"))


def replay_rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined rows, replay them into the stored layers and return the flagged layer."""
    raw_df = raw_rows(spark, data_dir)
    quarantine_path = new_folder(spark, "quarantine")
    clean_path, flagged_path = _write_layers(raw_df)
    batch.run_quarantine(raw_df, quarantine_path)
    corrections.QuarantineReplay(spark, quarantine_path, clean_path, flagged_path).run()
    output_schema = schema(FLAGGED_SCHEMA, is_replayed=BOOLEAN)
    flagged_df = (
        DatePartitionedFolder(spark, flagged_path, output_schema)
        .read()
        .select(output_schema.names)
    )
    return flagged_df.fillna({"is_replayed": False})


def withdraw_bad_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate uploads and uploads with an invalid header from the stored layers."""
    raw_df = read_uploads_with_path(spark, _restore_landing_zone(spark, data_dir))
    raw_df = raw_df.withColumn("file_path", to_archived_path("file_path"))
    clean_path, flagged_path = _write_layers(raw_df)
    with freeing_scratch():
        invalid_uploads_df = find_invalid_uploads(
            audit_uploads(read_table(spark, data_dir, "landing_files"))
        )
        corrections.withdraw_uploads(invalid_uploads_df, clean_path, flagged_path)
    output_schema = schema(FLAGGED_SCHEMA, file_path=STRING, previous_reason=STRING)
    flagged_df = (
        DatePartitionedFolder(spark, flagged_path, output_schema)
        .read()
        .select(output_schema.names)
    )
    # A withdrawal never adds a flag, so a flag with no previous reason is on an unaffected date.
    return flagged_df.withColumn(
        "previous_reason", coalesce("previous_reason", "flag_reason")
    )


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted customers from the clean, flagged and fact layers; aggregate each by date."""
    folders = [
        DatePartitionedFolder(spark, path)
        for path in _write_layers(raw_rows(spark, data_dir))
    ]
    warehouse = Warehouse(spark, new_database_name(), new_folder(spark, "warehouse"))
    warehouse.load_facts(folders[1].read())
    deleted_df = get_deleted_customers(read_table(spark, data_dir, "customer_updates"))
    with warehouse.fact_files() as fact_folder:
        corrections.erase_customers(deleted_df, [*folders, fact_folder])

    date_col = col("transaction_date").cast("date")
    stored_dfs = [
        *(folder.read() for folder in folders),
        warehouse.table("fact_transactions"),
    ]
    layer_dfs = (
        df.withColumn("transaction_date", date_col)
        .to(CLEAN_SCHEMA)
        .withColumn("layer", lit(layer))
        for layer, df in zip(("clean", "flagged", "fact"), stored_dfs)
    )
    return (
        reduce(lambda acc, df: acc.union(df), layer_dfs)
        .groupBy("layer", "transaction_date")
        .agg(
            count("*").alias("txn_count"),
            (count("*") - count("customer_id")).alias("erased_count"),
            count("city").alias("rows_with_city"),
            count_distinct("customer_id").alias("customer_count"),
            F.sum("amount").alias("total_volume"),
        )
    )


@freeing_scratch()
def export_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flagged rows to an outbox twice, simulating a retry, and return its contents."""
    flagged_df = load_flagged_rows(spark, data_dir).filter("is_flagged")
    outbox_path = new_folder(spark, "outbox")
    alerts_df = materialize(flagged_df.select(*ALERT_SCHEMA.names, "is_flagged"))
    export_alerts(alerts_df, outbox_path)
    export_alerts(alerts_df, outbox_path)
    return get_alert_outbox(spark, outbox_path).read()


@freeing_scratch()
def sync_crm_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync profiles before and after the last day's arrivals; return the second sync's output."""
    raw_df = raw_rows(spark, data_dir)
    history_df, _ = split_off_last_day(raw_df)
    profile_sync = ProfileSync(spark, new_folder(spark, "profiles"))
    profile_sync.sync(flag(clean(history_df)))
    return profile_sync.sync(flag(clean(raw_df)))


def _restore_landing_zone(spark: SparkSession, data_dir: str) -> str:
    landing_path = new_folder(spark, "landing")
    restore_uploads(read_table(spark, data_dir, "landing_files"), landing_path)
    return landing_path


def _write_layers(raw_df: DataFrame) -> tuple[str, str]:
    """Run the cleaning and flagging jobs and return their output paths."""
    root = new_folder(raw_df.sparkSession, "layers")
    paths = f"{root}/clean", f"{root}/flagged"
    batch.run_cleaning(
        raw_df, paths[0], gather=not is_clustered_by_date(normalise(raw_df))
    )
    batch.run_flagging(
        raw_df.sparkSession, *paths, further_columns="file_path" in raw_df.columns
    )
    return paths


def _compact_and_count(folder: DatePartitionedFolder, target_bytes: int) -> DataFrame:
    counts_before = {day: files.count for day, files in folder.files().items()}
    compact(folder.spark, folder.path, target_bytes)
    counts_after = {day: files.count for day, files in folder.files().items()}
    return create_per_date_df(
        folder.spark,
        "transaction_date",
        files_before=counts_before,
        files_after=counts_after,
    )


def _compute_daily_totals(df: DataFrame, file_counts_df: DataFrame) -> DataFrame:
    totals_df = df.groupBy("transaction_date").agg(
        count("*").alias("txn_count"), F.sum("amount").alias("total_volume")
    )
    return lookup(totals_df, file_counts_df, ["transaction_date"]).fillna(
        0, file_counts_df.columns[1:]
    )
