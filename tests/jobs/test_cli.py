"""End-to-end CLI tests, from feed ingestion to exports."""

import pytest

from tests.builders import NOON, raw, write_tables
from tests.comparison import collect_sorted_rows
from tillwatch.cli.main import main
from tillwatch.registry import discover_queries
from tillwatch.sources.files import Location
from tillwatch.sources.workspace import new_folder


@pytest.fixture
def run(spark, tmp_path, capsys, early_rows, late_row):
    """Provide a CLI runner that expands ``@name`` to ``tmp_path/name`` and returns stdout."""
    rows = [*early_rows, late_row]
    raw(spark, rows).coalesce(1).write.parquet(str(tmp_path / "feed"))
    reviews = [
        (n, row["transaction_id"], NOON, row["amount"] > 10)
        for n, row in enumerate(rows)
    ]
    write_tables(tmp_path / "tables", raw_transactions=rows, fraud_reviews=reviews)

    def run_command(command: str) -> str:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_batch_commands_run_in_sequence(run):
    assert run("land --feed @feed --landing @landing") == "12 rows landed\n"
    clean_output = run(
        "clean --landing @landing --clean @clean --check-headers --preview"
    )
    assert (
        "11 after validation" in clean_output
        and "txn_timestamp: timestamp" in clean_output
    )
    assert run("compact --clean @clean") == "0 dates rewritten\n"
    assert "5 flagged (45.45%)" in run(
        "flag --clean @clean --flagged @flagged --high-value 5e5"
    )
    backfill_output = run(
        "backfill --flagged @flagged --first 2025-01-06 --last 2025-01-07"
    )
    assert backfill_output == "2 dates rewritten\n"
    export_command = "export-alerts --flagged @flagged --output @outbox"
    assert (
        run(f"{export_command} --since 2025-01-07")
        == run(export_command)
        == "1 alerts exported\n"
    )
    assert (
        run("sync-profiles --flagged @flagged --root @profiles")
        == "4 profiles exported\n"
    )
    assert "dim_date" in run(
        "warehouse --flagged @flagged --tables @tables --root @warehouse"
    )
    assert (
        run("hourly --landing @landing --root @hourly --cut 2025-01-05")
        == "1 dates rewritten\n"
    )
    assert (
        run("run --feed @feed --root @run --database db --stop-after land")
        == "land: 12 rows\n"
    )


def test_stored_layers_are_corrected_and_reported(run):
    layer_args = "--clean @hourly/clean --flagged @hourly/flagged"
    warehouse_args = "--tables @tables --database hourly_cli"
    assert (
        run(f"hourly --feed @feed --root @hourly {warehouse_args}")
        == "4 dates rewritten\n"
    )
    run("quarantine --feed @feed --output @quarantine")
    replay_command = f"replay --quarantine @quarantine {layer_args}"
    assert run(replay_command) == "0 rows replayed, 1 stay quarantined\n"
    assert run(replay_command + ' --repairs {"channel":{"kiosk":"atm"}}').startswith(
        "1 rows replayed"
    )
    assert run(f"withdraw --tables @tables {layer_args}") == "0 dates rewritten\n"
    assert (
        run(f"erase {layer_args} --root @hourly/warehouse {warehouse_args}").count(
            "0 dates"
        )
        == 3
    )
    assert "|12|3|9|25.0|" in run("report summary --flagged @hourly/flagged").replace(
        " ", ""
    )
    publish_output = run("publish-weekly --flagged @hourly/flagged --output @report")
    assert publish_output == "14 lines published\n"


def test_feed_is_merged_into_current_transactions(run):
    assert run("merge --feed @feed --root @current") == "4 dates rewritten\n"


def test_score_command_loads_model_saved_by_train(spark, run, tmp_path):
    with pytest.raises(SystemExit, match="both kinds"):
        run("train --tables @tables --model @model --before 2025-01-06")
    run("train --tables @tables --model @model --before 2025-01-07")
    score_output = run(
        "score --tables @tables --model @model --since 2025-01-07 --output @scores"
    )
    assert score_output == "4 transactions scored\n"
    assert (
        spark.read.parquet(str(tmp_path / "scores")).filter("fraud_score > 0.5").count()
        == 1
    )


def test_validate_writes_report_before_exiting_on_failed_expectation(
    spark, run, tmp_path
):
    with pytest.raises(SystemExit, match="channel_valid, id_unique, time_readable"):
        run("validate --feed @feed --output @report")
    assert spark.read.parquet(str(tmp_path / "report")).count() == 10
    assert "invalid_channel" in run("quarantine --feed @feed --output @quarantine")


def test_stream_processes_backlog_with_custom_thresholds(spark, run, tmp_path):
    run("stream-flags --feed @feed --root @stream --high-velocity 4 --no-count-untimed")
    flagged_df = spark.read.parquet(str(tmp_path / "stream/flagged"))
    high_velocity_df = flagged_df.filter("flag_reason = 'HIGH_VELOCITY'").select(
        "transaction_id"
    )
    assert collect_sorted_rows(high_velocity_df) == [("end of burst",)]


def test_clean_alert_and_redelivery_streams_write_output(spark, run, tmp_path):
    run("land --feed @feed --landing @landing")
    run("stream-clean --landing @landing --root @one")
    run("stream-alerts --feed @feed --tables @tables --root @two")
    run("stream redeliveries --feed @feed --root @three")
    output_paths = [
        str(tmp_path / name) for name in ("one/clean", "two/alerts", "three/first_seen")
    ]
    assert [spark.read.parquet(path).count() for path in output_paths] == [11, 2, 10]


def test_query_accepts_query_specific_options(run):
    assert "2030-01-07" in run(
        "query hourly_volume_forecast --tables @tables --start 2030-01-07"
    )


def test_query_writes_result_and_cleans_up_workspace(spark, run, tmp_path):
    assert len(run("list").splitlines()) == len(discover_queries())
    run("query clean_transactions --tables @tables --output @result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 11
    assert not Location(spark, new_folder(spark, "any").rpartition("/")[0]).exists()
