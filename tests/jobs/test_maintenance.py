"""Tests for backfill and compaction."""

from datetime import date
from pathlib import Path
from random import Random

import pytest

from tests.builders import cleaned, list_data_files, make_txn
from tests.comparison import collect_sorted_rows
from tests.stopping import stopped_at
from tillwatch.plans.batch import get_clean_folder
from tillwatch.plans.maintenance import backfill, compact
from tillwatch.sources.journal import Journal
from tillwatch.transactions.cleaning import clean, with_processed_at
from tillwatch.transactions.rules import RuleLimits

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
STRICTER_LIMITS = RuleLimits(high_value=500_000, high_velocity=3)


@pytest.fixture
def scattered(spark, feed, tmp_path):
    """A clean-layer folder in which only Monday's partition has multiple files."""
    folder = get_clean_folder(spark, str(tmp_path))
    folder.append(with_processed_at(clean(feed)).coalesce(1))
    folder.append(with_processed_at(cleaned(spark, [make_txn()] * 60)).repartition(5))
    return folder


def test_backfill_reads_previous_day_but_rewrites_only_requested_range(spark, flagged):
    def collect_rows_without_flags() -> list[tuple]:
        return collect_sorted_rows(flagged.read().drop("is_flagged", "flag_reason"))

    files_before = list_data_files(Path(flagged.path))
    rows_before = collect_rows_without_flags()
    for _ in range(2):
        assert backfill(spark, flagged.path, TUESDAY, date.max, STRICTER_LIMITS) == {
            TUESDAY
        }
        sorted_rows = flagged.read({TUESDAY}).orderBy("txn_timestamp").collect()
        reasons = [row.flag_reason for row in sorted_rows]
        assert reasons == [*["HIGH_VELOCITY"] * 3, "HIGH_VALUE_TRANSACTION"]
    assert collect_rows_without_flags() == rows_before
    replaced_files = files_before - list_data_files(Path(flagged.path))
    assert {file.parent.name for file in replaced_files} == {
        "transaction_date=2025-01-07"
    }


def test_backfill_rejects_reversed_date_range(spark, tmp_path):
    with pytest.raises(ValueError):
        backfill(spark, str(tmp_path), TUESDAY, MONDAY, STRICTER_LIMITS)


def test_compaction_meets_target_file_size_and_skips_compacted_partitions(
    spark, scattered, tmp_path
):
    files_before = list_data_files(tmp_path)
    rows_before = collect_sorted_rows(scattered.read())
    target_bytes = scattered.files()[MONDAY].total_bytes // 2 + 1
    assert compact(spark, scattered.path, target_bytes) == {MONDAY}
    assert scattered.files()[MONDAY].count == 2
    assert compact(spark, scattered.path) == {MONDAY}
    assert compact(spark, scattered.path) == set()
    assert collect_sorted_rows(scattered.read()) == rows_before
    assert (
        len(list_data_files(tmp_path)),
        len(list_data_files(tmp_path) & files_before),
    ) == (4, 3)
    assert [path.name for path in tmp_path.glob("_work/*")] == ["changes"]


def test_compaction_recovers_from_interrupted_partition_overwrite(
    spark, scattered, tmp_path
):
    rows_before = collect_sorted_rows(scattered.read())
    with stopped_at(Journal, "append", call=2):
        compact(spark, scattered.path)
    # Simulate the worst case: the partition's old files are deleted and the new one is not yet in place.
    for file in tmp_path.glob("transaction_date=2025-01-06/*.parquet"):
        file.unlink()
    with pytest.raises(RuntimeError, match="was stopped"):
        scattered.required()
    compact(spark, scattered.path)
    assert collect_sorted_rows(scattered.required().read()) == rows_before


def test_compaction_rejects_streaming_file_sink_output(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="stream"):
        compact(spark, str(tmp_path))


def test_appended_and_compacted_files_compress_below_raw_id_size(spark, tmp_path):
    folder = get_clean_folder(spark, str(tmp_path))
    rng = Random(0)
    for idempotency_key in ("first", "second"):
        rows = [make_txn(transaction_id=rng.randbytes(18).hex()) for _ in range(2000)]
        folder.append_once(
            with_processed_at(cleaned(spark, rows)).coalesce(1), idempotency_key
        )
    raw_id_bytes = 4000 * 36
    assert folder.files()[MONDAY].total_bytes < 0.75 * raw_id_bytes
    assert compact(spark, folder.path) == {MONDAY}
    assert folder.files()[MONDAY].total_bytes < 0.75 * raw_id_bytes
    assert folder.read().count() == 4000
