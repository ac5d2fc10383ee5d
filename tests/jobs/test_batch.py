"""Tests for the full-load jobs, run individually and as a resumable pipeline."""

import pytest

from tests.builders import list_data_files, raw, make_txn
from tests.comparison import collect_sorted_rows
from tests.costs import measured
from tests.stopping import stopped_at
from tillwatch.plans import batch
from tillwatch.plans.end_to_end import run_pipeline
from tillwatch.schemas import STORED_FLAGGED_SCHEMA
from tillwatch.sources.journal import Journal
from tillwatch.warehouse.catalog import new_database_name


def test_cleaning_and_flagging_report_counts_and_share_processed_at(
    spark, feed, tmp_path
):
    clean_path = str(tmp_path / "clean")
    flagged_path = str(tmp_path / "flagged")
    batch.run_cleaning(raw(spark, [make_txn("2001-01-01 00:00:00")]), clean_path)
    cleaning_report = batch.run_cleaning(
        feed.union(raw(spark, [make_txn(amount=None)])), clean_path
    )
    assert cleaning_report == batch.CleaningReport(
        read=13, after_null_check=12, after_validation=11
    )

    report = batch.run_flagging(spark, clean_path, flagged_path)
    assert (report.total, report.flagged, report.unflagged, report.flag_rate) == (
        11,
        3,
        8,
        27.27,
    )
    assert list(report.by_reason.items()) == [
        ("HIGH_VALUE_TRANSACTION", 2),
        ("HIGH_VELOCITY", 1),
    ]
    assert report.sample[-1].transaction_id == "end of burst"

    flagged_df = spark.read.parquet(flagged_path)
    assert set(flagged_df.columns) == set(STORED_FLAGGED_SCHEMA.names)
    combined_df = flagged_df.unionByName(
        spark.read.parquet(clean_path), allowMissingColumns=True
    )
    assert combined_df.select("processed_at").distinct().count() == 1
    assert len(list_data_files(tmp_path / "flagged")) == 4


def test_feed_without_valid_rows_produces_empty_outputs(spark, tmp_path):
    clean_path = str(tmp_path / "clean")
    flagged_path = str(tmp_path / "flagged")
    assert batch.run_cleaning(
        raw(spark, [make_txn(status="?")]), clean_path
    ) == batch.CleaningReport(1, 1, 0)
    report = batch.run_flagging(spark, clean_path, flagged_path)
    assert (report.total, report.flag_rate, report.sample) == (0, None, [])


def test_flagging_rejects_overwriting_its_input(spark, tmp_path):
    with pytest.raises(ValueError):
        batch.run_flagging(spark, str(tmp_path), f"file:{tmp_path}/")


def test_restart_skips_completed_stages_and_reruns_partial_stage(spark, feed, tmp_path):
    database = new_database_name()
    with stopped_at(Journal, "append", call=2):
        run_pipeline(feed, str(tmp_path), database)
    landed_files = set(tmp_path.glob("landing/**/*.csv"))
    # Deliberately corrupt the output of the interrupted cleaning stage.
    for file in list_data_files(tmp_path / "clean"):
        (tmp_path / "clean" / file).write_text("half a file")

    stage_counts = run_pipeline(feed, str(tmp_path), database)
    assert stage_counts == {
        "land": 12,
        "clean": 11,
        "flag": 11,
        "load_facts": 11,
        "load_summary": 3,
    }
    assert set(tmp_path.glob("landing/**/*.csv")) == landed_files
    summary_df = spark.table(f"{database}.agg_daily_summary").select(
        "summary_date", "flagged_count"
    )
    assert [count for _, count in collect_sorted_rows(summary_df)] == [2, 0, 1]

    paths_before = set(tmp_path.rglob("*"))
    assert run_pipeline(feed, str(tmp_path), database) == stage_counts
    assert set(tmp_path.rglob("*")) == paths_before


def test_rows_landed_by_hour_are_cleaned_without_a_shuffle(spark, feed, tmp_path):
    database = new_database_name()
    run_pipeline(feed, str(tmp_path), database, stop_after="land")
    with measured(spark) as metrics:
        stage_counts = run_pipeline(feed, str(tmp_path), database, stop_after="clean")
    assert (stage_counts, metrics.shuffled) == ({"land": 12, "clean": 11}, 0)
