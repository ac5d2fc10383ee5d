"""CLI command handlers. Each handler's docstring is used as the help text of its command."""

from argparse import Namespace
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.fraud import summaries
from tillwatch.models import fraud_model
from tillwatch.plans import batch, corrections, exports, maintenance
from tillwatch.plans.end_to_end import run_hourly, run_pipeline
from tillwatch.plans.incremental import IncrementalPipeline
from tillwatch.quality.expectations import store_validation
from tillwatch.quality.uploads import audit_uploads, find_invalid_uploads
from tillwatch.reports import activity, weekly
from tillwatch.sources import landing
from tillwatch.sources.arrivals import ParquetFolderSource, LandingZone
from tillwatch.sources.folders import DatePartitionedFolder
from tillwatch.sources.tables import read_feed, read_table, store_run
from tillwatch.streaming.base import read_feed_stream
from tillwatch.streaming.flagging import FlaggingStream
from tillwatch.streaming.rows import CleaningStream, DeduplicationStream, RowAlertStream
from tillwatch.streaming.settlements import SettlementStream
from tillwatch.streaming.totals import ChannelFailures, DailyTotals
from tillwatch.transactions import cleaning
from tillwatch.transactions.layers import clean_rows
from tillwatch.transactions.rules import RuleLimits
from tillwatch.transactions.state import current_state
from tillwatch.warehouse.catalog import Warehouse
from tillwatch.warehouse.current import CurrentTransactions
from tillwatch.warehouse.customers import get_deleted_customers, read_change_log

FEED_STREAMS = {
    "redeliveries": DeduplicationStream,
    "daily-totals": DailyTotals,
    "channel-failures": ChannelFailures,
    "settlements": SettlementStream,
}

FLAG_REPORTS = {
    "summary": summaries.headline,
    "reasons": summaries.reason_counts,
    "sample": summaries.first_flagged,
    "accounts": summaries.most_flagged_accounts,
    "cases": summaries.bundle_cases,
    "totals": activity.totals_with_subtotals,
    "week-grid": activity.week_grid,
    "trend": activity.channel_trend,
}


def land(spark: SparkSession, args: Namespace) -> None:
    """Write the feed as CSV files, partitioned by arrival hour."""
    print(landing.land(read_feed(spark, args.feed), args.landing), "rows landed")


def clean(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the clean folder with the valid rows from the landing zone or the feed."""
    if args.feed:
        raw_df = read_feed(spark, args.feed)
    elif args.traced:
        raw_df = landing.read_uploads_with_path(spark, args.landing)
    else:
        raw_df = landing.read_landing_zone(spark, args.landing, args.check_headers)
    print(batch.run_cleaning(raw_df, args.clean))
    if args.preview:
        clean_df = batch.get_clean_folder(spark, args.clean).read()
        clean_df.printSchema()
        cleaning.preview(clean_df).show(truncate=False)


def flag(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the flagged folder with all clean rows and their fraud flags."""
    print(
        batch.run_flagging(
            spark, args.clean, args.flagged, _limits(args), further_columns=True
        )
    )


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write the rows rejected during cleaning, with their reject reason."""
    rejected_df = batch.run_quarantine(read_feed(spark, args.feed), args.output)
    rejected_df.groupBy("reject_reason").count().orderBy("reject_reason").show()


def validate(spark: SparkSession, args: Namespace) -> None:
    """Write a validation report for the feed and exit with an error if any expectation fails."""
    report_df = store_validation(read_feed(spark, args.feed), args.output)
    report_df.show(truncate=False)
    if failed_checks := sorted(
        check.check_name for check in report_df.collect() if not check.passed
    ):
        raise SystemExit(f"failed expectations: {', '.join(failed_checks)}")


def warehouse(spark: SparkSession, args: Namespace) -> None:
    """Create and load the star schema from the flagged folder and the master data."""
    inventory_df = Warehouse(spark, args.database, args.root).build(
        args.flagged,
        read_change_log(spark, args.tables),
        read_table(spark, args.tables, "account_master"),
        read_table(spark, args.tables, "bank_holidays"),
    )
    inventory_df.show(truncate=False)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the pipeline from landing to the warehouse, skipping completed stages."""
    raw_df = read_feed(spark, args.feed)
    stage_counts = run_pipeline(
        raw_df, args.root, args.database, _limits(args), args.stop_after
    )
    for stage, row_count in stage_counts.items():
        print(f"{stage}: {row_count} rows")


def hourly(spark: SparkSession, args: Namespace) -> None:
    """Incrementally clean and flag the complete landing hours not yet processed."""
    if args.feed:
        source = ParquetFolderSource(spark, args.feed, f"{args.root}/_feed")
    else:
        source = LandingZone(spark, args.landing, args.allow_strays)
    cutoff = args.cut or datetime.now(UTC)
    if args.tables:
        holidays_df = read_table(spark, args.tables, "bank_holidays")
        dates = run_hourly(
            source, args.root, cutoff, args.database, holidays_df, _limits(args)
        )
    else:
        dates = IncrementalPipeline(spark, args.root, _limits(args)).run(source, cutoff)
    print(len(dates), "dates rewritten")


def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert the feed into the current-state transactions table."""
    updates_df = cleaning.clean(read_feed(spark, args.feed))
    print(
        len(CurrentTransactions(spark, args.root).merge(updates_df)), "dates rewritten"
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute the flags for a range of date partitions with new thresholds."""
    dates = maintenance.backfill(
        spark, args.flagged, args.first, args.last, _limits(args)
    )
    print(len(dates), "dates rewritten")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in the clean folder."""
    print(
        len(maintenance.compact(spark, args.clean, args.megabytes * 2**20)),
        "dates rewritten",
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Repair quarantined rows and move them into the clean and flagged folders."""
    job = corrections.QuarantineReplay(spark, args.quarantine, args.clean, args.flagged)
    print(job.run(args.repairs, _limits(args)))


def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Remove duplicate uploads and those with bad headers from the clean and flagged folders."""
    invalid_uploads = find_invalid_uploads(
        audit_uploads(read_table(spark, args.tables, "landing_files"))
    )
    dates = corrections.withdraw_uploads(
        invalid_uploads, args.clean, args.flagged, _limits(args)
    )
    print(len(dates), "dates rewritten")


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase deleted customers from the clean and flagged folders and the warehouse fact table."""
    deleted_customers = get_deleted_customers(
        read_table(spark, args.tables, "customer_updates")
    )
    folders = [
        DatePartitionedFolder(spark, path) for path in (args.clean, args.flagged)
    ]
    with Warehouse(spark, args.database, args.root).fact_files() as fact_folder:
        for path, dates in corrections.erase_customers(
            deleted_customers, [*folders, fact_folder]
        ).items():
            print(len(dates), "dates rewritten in", path)


def report(spark: SparkSession, args: Namespace) -> None:
    """Show or write a report on the stored flags."""
    flagged_df = batch.get_flagged_folder(spark, args.flagged).required().read()
    _write_or_show(FLAG_REPORTS[args.name](flagged_df), args)


def publish_weekly(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the weekly fraud report with one built from the flagged folder."""
    print(weekly.publish(spark, args.flagged, args.output).count(), "lines published")


def export_alerts(spark: SparkSession, args: Namespace) -> None:
    """Append alerts to an outbox, skipping those already exported."""
    folder = batch.get_flagged_folder(spark, args.flagged).required()
    dates = {day for day in folder.dates() if day is None or day >= args.since}
    print(exports.export_alerts(folder.read(dates), args.output), "alerts exported")


def sync_profiles(spark: SparkSession, args: Namespace) -> None:
    """Export the customer profiles that changed since the last sync."""
    flagged_df = batch.get_flagged_folder(spark, args.flagged).required().read()
    print(
        exports.ProfileSync(spark, args.root).sync(flagged_df).count(),
        "profiles exported",
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train and save a fraud model using the review labels from before a cutoff date."""
    reviews_df = read_table(spark, args.tables, "fraud_reviews")
    current_df = current_state(clean_rows(spark, args.tables))
    labelled_df = fraud_model.with_labels(current_df, reviews_df, args.before)
    if not fraud_model.train(_build_model_features(labelled_df, args), args.model):
        raise SystemExit("no model was saved: verdicts of both kinds are needed")
    print("model saved to", args.model)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score the transactions on or after a date with a saved fraud model."""
    features_df = _build_model_features(
        current_state(clean_rows(spark, args.tables)), args
    )
    scored_df = fraud_model.score(
        features_df.filter(col("transaction_date") >= args.since), args.model
    )
    columns = ["transaction_id", "transaction_date", "fraud_score"]
    print(
        store_run(scored_df.select(columns), args.output).count(), "transactions scored"
    )


def stream_clean(spark: SparkSession, args: Namespace) -> None:
    """Clean CSV files as they appear in the landing zone."""
    uploads_df = landing.read_landing_zone_stream(spark, args.landing)
    CleaningStream(spark, args.root).start(uploads_df, args.every).awaitTermination()


def stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Raise alerts on high-value, off-hours and round-amount transactions in the streaming feed."""
    accounts_df = read_table(spark, args.tables, "account_master")
    customers_df = read_table(spark, args.tables, "customer_master")
    job = RowAlertStream(spark, args.root, accounts_df, customers_df, _limits(args))
    job.start(read_feed_stream(spark, args.feed), args.every).awaitTermination()


def stream_flags(spark: SparkSession, args: Namespace) -> None:
    """Apply all five fraud rules to the streaming feed."""
    job = FlaggingStream(spark, args.root, _limits(args))
    job.start(read_feed_stream(spark, args.feed), args.every).awaitTermination()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate, aggregate or match transactions in the streaming feed."""
    job = FEED_STREAMS[args.job](spark, args.root)
    job.start(read_feed_stream(spark, args.feed), args.every).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of input tables, and show or write its result."""
    options = {name: getattr(args, name) for name in args.options}
    _write_or_show(args.query(spark, args.tables, **options), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _limits(args: Namespace) -> RuleLimits:
    return RuleLimits(
        **{field.name: getattr(args, field.name) for field in fields(RuleLimits)}
    )


def _build_model_features(transactions_df: DataFrame, args: Namespace) -> DataFrame:
    accounts_df = read_table(
        transactions_df.sparkSession, args.tables, "account_master"
    )
    customers_df = read_table(
        transactions_df.sparkSession, args.tables, "customer_master"
    )
    return fraud_model.build_features(transactions_df, accounts_df, customers_df)
