"""Tests for the scheduled incremental pipeline that processes newly landed hours."""

from datetime import date

import pytest

from tests.builders import (
    NOON,
    at,
    list_data_files,
    make_df,
    raw,
    make_txn,
    write_upload,
)
from tests.comparison import assert_same_rows, connect, collect_sorted_rows
from tests.stopping import stopped_at
from tillwatch.functions.times import DAY, HOUR, as_utc
from tillwatch.plans.end_to_end import run_hourly
from tillwatch.plans.incremental import IncrementalPipeline
from tillwatch.plans.maintenance import compact
from tillwatch.plans.queries import compact_between_runs
from tillwatch.schemas import (
    ACCOUNT_SCHEMA,
    CUSTOMER_UPDATE_SCHEMA,
    FLAGGED_SCHEMA,
    HOLIDAY_SCHEMA,
)
from tillwatch.sources.arrivals import ParquetFolderSource, LandingZone
from tillwatch.sources.files import Location
from tillwatch.sources.folders import DatePartitionedFolder
from tillwatch.sources.journal import Journal
from tillwatch.sqltext import load_statement
from tillwatch.transactions.cleaning import clean
from tillwatch.transactions.rules import flag
from tillwatch.warehouse.catalog import Warehouse, new_database_name


def assert_equals_full_run(pipeline, feed):
    expected_df = flag(clean(feed)).select(FLAGGED_SCHEMA.names)
    assert collect_sorted_rows(
        pipeline.flagged.read().select(FLAGGED_SCHEMA.names)
    ) == collect_sorted_rows(expected_df)


def test_late_row_rewrites_only_affected_partitions(spark, early_feed, feed, tmp_path):
    pipeline = IncrementalPipeline(spark, str(tmp_path))
    pipeline.run(feed, at(2 * DAY))
    assert_equals_full_run(pipeline, early_feed)
    files_before = list_data_files(tmp_path / "flagged")

    assert pipeline.run(feed, at(4 * DAY)) == {date(2025, 1, 6), date(2025, 1, 7)}
    assert_equals_full_run(pipeline, feed)
    files_after = list_data_files(tmp_path / "flagged")
    assert len(files_before & files_after) == 2

    assert pipeline.run(feed, at(4 * DAY)) == pipeline.run(feed, at(5 * DAY)) == set()
    assert list_data_files(tmp_path / "flagged") == files_after


def test_incomplete_landing_hour_is_deferred(spark, tmp_path):
    pipeline = IncrementalPipeline(spark, str(tmp_path))
    raw_df = raw(spark, [make_txn()])
    assert pipeline.run(raw_df, at(3599)) == set()
    assert pipeline.run(raw_df, at(3600)) == {NOON.date()}


@pytest.mark.parametrize(
    "step",
    [
        (Journal, "append", 2),
        (Location, "move_to", 4),
        (DatePartitionedFolder, "replace_dates"),
        (Journal, "append", 4),
    ],
    ids=["staging", "adding", "flagging", "recording"],
)
def test_interrupted_run_is_completed_by_next_run(spark, feed, tmp_path, step):
    with stopped_at(*step):
        IncrementalPipeline(spark, str(tmp_path)).run(feed, at(2 * DAY))
    restarted = IncrementalPipeline(spark, str(tmp_path))
    restarted.run(feed, at(4 * DAY))
    assert_equals_full_run(restarted, feed)


def upload_rows_separately(landing_dir, rows):
    """Write each row to a separate CSV file, alternating between the two partition layouts."""
    layouts = ["%Y/%m/%d/%H", "year=%Y/month=%m/day=%d/hour=%H/deeper"]
    for i, row in enumerate(rows):
        write_upload(
            landing_dir / row["landed_at"].strftime(layouts[i % 2]) / f"{i}.csv", [row]
        )


def test_run_skips_uploads_from_processed_hours(
    spark, early_rows, late_row, feed, tmp_path
):
    landing_dir = tmp_path / "landing 100%"
    pipeline = IncrementalPipeline(spark, str(tmp_path))
    source = LandingZone(spark, str(landing_dir))
    upload_rows_separately(landing_dir, early_rows)
    pipeline.run(source, at(2 * DAY))
    upload_rows_separately(landing_dir, [late_row, make_txn(at(4 * DAY))])

    assert source.between(
        as_utc(at(2 * DAY)), as_utc(at(4 * DAY))
    ).rows.inputFiles() == [(landing_dir / "2025/01/09/12/0.csv").as_uri()]
    pipeline.run(source, at(4 * DAY))
    assert_equals_full_run(pipeline, feed)
    late_df = (
        pipeline.flagged.read()
        .filter("customer_id = 'C4'")
        .select("landing_hour", "file_path")
    )
    assert collect_sorted_rows(late_df) == [(at(3 * DAY), "2025/01/09/12/0.csv")]


def test_run_skips_fully_processed_feed_files(
    spark, early_feed, late_row, feed, tmp_path
):
    feed_dir = tmp_path / "the feed"
    pipeline = IncrementalPipeline(spark, str(tmp_path))
    source = ParquetFolderSource(spark, str(feed_dir), str(tmp_path / "index"))
    early_feed.coalesce(1).write.parquet(str(feed_dir / "[old]"))
    pipeline.run(source, NOON)
    pipeline.run(source, at(2 * DAY))
    # Deliberately corrupt the processed file so that any attempt to reread it fails.
    next(feed_dir.rglob("*.parquet")).write_text("no longer Parquet")
    raw(spark, [late_row]).coalesce(1).write.parquet(str(feed_dir / "new"))
    pipeline.run(source, at(4 * DAY))
    assert_equals_full_run(pipeline, feed)


def test_invalid_partition_paths_fail_the_run_or_are_reported(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    pipeline = IncrementalPipeline(spark, str(tmp_path))
    invalid_paths = [
        "2025/01/06/24",
        "2025/01/06/x.csv",
        "2025/02/30",
        "2025/1",
        "inbox",
    ]
    for path in ["2025/01/06/12", *invalid_paths]:
        write_upload(landing_dir / path.removesuffix("x.csv") / "x.csv", [make_txn()])
    with pytest.raises(ValueError, match="5 paths .* no real hour"):
        pipeline.run(LandingZone(spark, str(landing_dir)), at(HOUR))
    with pytest.raises(FileNotFoundError):
        pipeline.run(LandingZone(spark, str(tmp_path / "typo")), at(HOUR))
    assert not (tmp_path / "_runs").exists()

    pipeline.run(LandingZone(spark, str(landing_dir), allow_strays=True), at(HOUR))
    assert (pipeline.strays(), pipeline.flagged.read().count()) == (invalid_paths, 1)


def test_pipeline_recovers_from_interrupted_compaction(spark, tmp_path):
    feed = raw(spark, [make_txn(landed_at=at(hour * HOUR)) for hour in range(4)] * 2)
    pipeline = IncrementalPipeline(spark, str(tmp_path))
    for hour in (1, 2):
        pipeline.run(feed, at(hour * HOUR))
    with stopped_at(DatePartitionedFolder, "replace_dates"):
        pipeline.run(feed, at(3 * HOUR))
    assert len(list_data_files(tmp_path / "clean")) == 3
    with stopped_at(Journal, "append", call=2):
        compact(spark, pipeline.clean.path)
    pipeline.run(feed, at(4 * HOUR))
    assert_equals_full_run(pipeline, feed)
    assert len(list_data_files(tmp_path / "clean")) == 2


def test_compaction_preserves_rows_from_hourly_and_stream_writers(
    spark, typical_tables
):
    result_df = compact_between_runs(spark, typical_tables)
    for writer, query_name in (
        ("hourly", "clean_transactions"),
        ("stream", "clean_landed_files"),
    ):
        reference_rows = connect(typical_tables).sql(load_statement(query_name))
        expected_totals = reference_rows.aggregate(
            "transaction_date, count(*), sum(amount)"
        )
        actual_df = result_df.filter(result_df.writer == writer).drop(
            "writer", "files_before", "files_after"
        )
        assert_same_rows(collect_sorted_rows(actual_df), expected_totals.fetchall())
    file_counts = set(
        collect_sorted_rows(result_df.select("files_before", "files_after"))
    )
    assert (3, 1) in file_counts and all(
        after == min(before, 1) for before, after in file_counts
    )


def test_hourly_loads_match_full_build(spark, early_rows, late_row, flagged, tmp_path):
    landing_dir = tmp_path / "landing"
    root = tmp_path / "hourly"
    database = new_database_name()
    holidays_df = make_df(spark, [(date(2025, 1, 7), None)], HOLIDAY_SCHEMA)
    upload_rows_separately(landing_dir, [*early_rows, late_row])

    def run_until(days: int):
        return run_hourly(
            str(landing_dir), str(root), at(days * DAY), database, holidays_df
        )

    run_until(2)
    files_before = list_data_files(root / "warehouse/fact_transactions")
    with stopped_at(Warehouse, "load_dates"):
        run_until(4)
    assert (run_until(4), run_until(4)) == ({date(2025, 1, 6), date(2025, 1, 7)}, set())
    assert (
        len(files_before & list_data_files(root / "warehouse/fact_transactions")) == 2
    )

    full_warehouse = Warehouse(spark, new_database_name(), str(tmp_path / "full"))
    full_warehouse.build(
        flagged.path,
        make_df(spark, [], CUSTOMER_UPDATE_SCHEMA),
        make_df(spark, [], ACCOUNT_SCHEMA),
        holidays_df,
    )
    for table_name in ("fact_transactions", "dim_date", "agg_daily_summary"):
        tables = spark.table(f"{database}.{table_name}"), full_warehouse.table(
            table_name
        )
        assert_same_rows(
            *(collect_sorted_rows(table.drop("processed_at")) for table in tables)
        )
