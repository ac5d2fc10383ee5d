"""Tests for quarantine replay, upload withdrawal and customer erasure, including crash recovery."""

from contextlib import nullcontext
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.builders import MIDNIGHT, at, list_data_files, make_df, raw, make_txn
from tests.comparison import collect_sorted_rows
from tests.costs import measured
from tests.stopping import stopped_at
from tillwatch.functions.times import DAY
from tillwatch.plans import batch, corrections
from tillwatch.plans.maintenance import compact
from tillwatch.schemas import RAW_SCHEMA, STRING, schema
from tillwatch.sources.folders import DatePartitionedFolder
from tillwatch.sources.journal import Journal


def maybe_inject_failure(call_number: int | None):
    return stopped_at(Journal, "append", call_number) if call_number else nullcontext()


@pytest.fixture
def store(spark, tmp_path):
    """Provide a function that cleans and flags a DataFrame and returns both output folders."""

    def write_layers(df) -> list[DatePartitionedFolder]:
        paths = [str(tmp_path / name) for name in ("clean", "flagged")]
        batch.run_cleaning(df, paths[0])
        batch.run_flagging(spark, *paths, further_columns=True)
        return [DatePartitionedFolder(spark, path) for path in paths]

    return write_layers


@pytest.mark.parametrize("stop", [2, 3, 4, 5])
def test_replayed_failures_flag_a_row_after_midnight(spark, store, tmp_path, stop):
    timeouts = [make_txn(at(-10, MIDNIGHT), status=" Timeout", channel="USSD")] * 3
    rows = [
        make_txn(at(-20, MIDNIGHT), status="failed"),
        make_txn(at(5, MIDNIGHT), transaction_id="after"),
    ]
    unrepairable_row = make_txn(status=" FAILED", amount=0.0)
    feed = raw(spark, [*rows, *timeouts, unrepairable_row, make_txn(at(-5 * DAY))])
    clean, flagged = store(feed)
    quarantine_path = str(tmp_path / "quarantine")
    files_before = list_data_files(tmp_path / "flagged")
    batch.run_quarantine(feed, quarantine_path)
    replay = corrections.QuarantineReplay(
        spark, quarantine_path, clean.path, flagged.path
    )

    with maybe_inject_failure(stop):
        replay.run()
    assert replay.run() == corrections.ReplayReport(replayed=3, quarantined=1)
    assert replay.run() == corrections.ReplayReport(replayed=0, quarantined=1)

    assert clean.read().count() == flagged.read().count() == 6
    alerts_df = (
        flagged.read().filter("is_flagged").select("status", "channel", "is_replayed")
    )
    assert collect_sorted_rows(alerts_df) == [
        *[("failed", "mobile", True)] * 3,
        ("success", "web", None),
    ]
    assert len(files_before & list_data_files(tmp_path / "flagged")) == 1
    quarantined_df = spark.read.parquet(quarantine_path).drop("run")
    assert collect_sorted_rows(quarantined_df) == [
        (*unrepairable_row.values(), "amount_not_positive")
    ]


@pytest.mark.parametrize("stop", [None, 3, 5])
def test_withdrawal_clears_flags_caused_by_duplicate_upload(
    spark, store, tmp_path, stop
):
    burst = [make_txn(at(-1, MIDNIGHT)) for _ in range(3)]
    uploads = {
        "original": burst,
        "copy": [*burst, make_txn(at(-5 * DAY))],
        "other": [make_txn(MIDNIGHT, amount=200_000.0), make_txn(at(5 * DAY))],
    }
    rows = [
        row | {"file_path": path}
        for path, file_rows in uploads.items()
        for row in file_rows
    ]
    clean, flagged = store(make_df(spark, rows, schema(RAW_SCHEMA, file_path=STRING)))
    files_before = list_data_files(tmp_path / "flagged")
    duplicates_df = make_df(
        spark, [("copy", "copy of original")], "file_path string, reason string"
    )

    with maybe_inject_failure(stop):
        corrections.withdraw_uploads(duplicates_df, clean.path, flagged.path)
    corrections.withdraw_uploads(duplicates_df, clean.path, flagged.path)

    assert collect_sorted_rows(
        flagged.read().select("file_path", "flag_reason", "previous_reason")
    ) == [
        *[("original", None, "HIGH_VELOCITY")] * 3,
        ("other", "ROUND_AMOUNT", "HIGH_VELOCITY"),
        ("other", None, None),
    ]
    assert clean.read().count() == 5 and clean.read({date(2025, 1, 1)}).isEmpty()
    assert len(files_before & list_data_files(tmp_path / "flagged")) == 1
    assert compact(spark, clean.path) == set()
    assert collect_sorted_rows(
        corrections.get_withdrawn_uploads_table(spark, clean.path).read()
    ) == collect_sorted_rows(duplicates_df)


@pytest.mark.parametrize("stop", [None, 2, 3])
def test_erasure_removes_customer_pii_from_all_files(spark, store, tmp_path, stop):
    pii_fields = {"customer_id": "gone", "city": "Hideaway"}
    rows = [
        make_txn(amount=2e6, **pii_fields),
        make_txn(None, **pii_fields),
        make_txn(customer_id="GONE"),
        make_txn(at(DAY)),
    ]
    clean, flagged = layers = store(raw(spark, rows))
    # An interrupted compaction leaves an extra copy of the rows in its staging directory.
    clean.append(clean.read({date(2025, 1, 6)}))
    with stopped_at(Journal, "append"):
        compact(spark, clean.path)
    rows_before = collect_sorted_rows(flagged.read().drop(*pii_fields))
    files_before = list_data_files(tmp_path / "flagged")
    customers_df = make_df(spark, [("gone",), ("gone",), (None,)], "customer_id string")

    with maybe_inject_failure(stop):
        corrections.erase_customers(customers_df, layers)
    corrections.erase_customers(customers_df, layers)

    assert collect_sorted_rows(flagged.read().drop(*pii_fields)) == rows_before
    assert len(files_before & list_data_files(tmp_path / "flagged")) == 1
    tables = [
        pq.ParquetFile(file).read(list(pii_fields))
        for file in tmp_path.rglob("*.parquet")
    ]
    stored_values = {
        tuple(row.values()) for table in tables for row in table.to_pylist()
    }
    assert stored_values == {(None, None), ("GONE", "Elm"), ("C1", "Elm")}


def test_erasure_raises_on_missing_path(spark, tmp_path):
    customers_df = make_df(spark, [("gone",)], "customer_id string")
    with pytest.raises(FileNotFoundError):
        corrections.erase_customers(
            customers_df, [DatePartitionedFolder(spark, str(tmp_path / "typo"))]
        )


@pytest.mark.parametrize("most_broadcast", [1, 0])
def test_erasure_shuffles_stored_rows_only_above_broadcast_threshold(
    spark, tmp_path, monkeypatch, most_broadcast
):
    monkeypatch.setattr(corrections, "MAX_BROADCAST_CUSTOMERS", most_broadcast)
    batch.run_cleaning(
        raw(spark, [make_txn(customer_id="gone"), *[make_txn()] * 500]), str(tmp_path)
    )
    layer = DatePartitionedFolder(spark, str(tmp_path))
    with measured(spark) as metrics:
        corrections.erase_customers(
            make_df(spark, [("gone",)], "customer_id string"), [layer]
        )
    assert (metrics.shuffled < 50) == bool(most_broadcast)
    counts_df = layer.read().groupBy("customer_id", "city").count()
    assert set(collect_sorted_rows(counts_df)) == {(None, None, 1), ("C1", "Elm", 500)}
