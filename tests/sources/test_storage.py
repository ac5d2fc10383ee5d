"""Tests for date-partitioned folders, snapshot tables, journals and the scratch workspace."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from tests.builders import list_data_files, make_df
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.stopping import stopped_at
from tillwatch.operators.layout import FileLayout, repartition_by_date
from tillwatch.schemas import BIGINT, DATE, schema
from tillwatch.session import overriding, run_concurrently
from tillwatch.sources import workspace
from tillwatch.sources.files import Location
from tillwatch.sources.folders import DatePartitionedFolder
from tillwatch.sources.journal import Journal
from tillwatch.sources.snapshots import DatePartitionedSnapshotTable, SnapshotTable
from tillwatch.sources.tables import store_run

DATED_SCHEMA = schema(value=BIGINT, transaction_date=DATE)
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
ROWS = [(1, MONDAY), (2, TUESDAY), (3, None)]


@pytest.fixture
def folder(spark, tmp_path) -> DatePartitionedFolder:
    populated_folder = DatePartitionedFolder(
        spark, str(tmp_path / "a folder"), DATED_SCHEMA
    )
    populated_folder.replace(make_df(spark, ROWS, DATED_SCHEMA))
    return populated_folder


def test_reads_and_overwrites_individual_partitions(spark, folder):
    assert (
        collect_sorted_rows(folder.read({TUESDAY, None, date(2030, 1, 1)})) == ROWS[1:]
    )
    assert collect_sorted_rows(folder.read({date(2030, 1, 1)})) == []
    folder.replace_dates(make_df(spark, [(4, MONDAY)], DATED_SCHEMA))
    assert collect_sorted_rows(folder.read()) == [*ROWS[1:], (4, MONDAY)]
    monday_df = folder.read().filter(col("transaction_date") == MONDAY)
    assert "PartitionFilters: [isnotnull(transaction_date" in get_physical_plan(
        monday_df
    )


def test_empty_write_preserves_schema(spark, folder):
    assert folder.replace(make_df(spark, [], DATED_SCHEMA)) == {"row_count": 0}
    stored_df = DatePartitionedFolder(spark, folder.path).required().read()
    assert stored_df.schema == DATED_SCHEMA and stored_df.isEmpty()


def test_unrelated_folder_is_not_overwritten_or_read_as_empty(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    unrelated_folder = DatePartitionedFolder(spark, str(tmp_path), DATED_SCHEMA)
    with pytest.raises(FileExistsError):
        unrelated_folder.replace(make_df(spark, ROWS, DATED_SCHEMA))
    with pytest.raises(FileNotFoundError):
        unrelated_folder.required()
    assert (tmp_path / "notes.txt").exists()


def test_missing_columns_raise_instead_of_reading_as_null(spark, folder):
    with pytest.raises(ValueError, match="lack amount"):
        DatePartitionedFolder(
            spark, folder.path, schema(DATED_SCHEMA, amount=BIGINT)
        ).required()


def test_rewrite_aborts_on_row_count_mismatch(folder):
    files_before = list_data_files(Path(folder.path))
    with pytest.raises(RuntimeError, match="row counts differ"):
        folder.rewrite_dates(folder.read({MONDAY}), FileLayout({MONDAY: 1, TUESDAY: 1}))
    assert list_data_files(Path(folder.path)) == files_before


def test_large_partition_is_written_by_multiple_tasks(spark, folder):
    date_col = when(col("id") < 10, TUESDAY).otherwise(MONDAY)
    df = (
        spark.range(100_000, numPartitions=8)
        .select(xxhash64("id"), date_col)
        .toDF(*DATED_SCHEMA.names)
    )
    with overriding(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        folder.replace(repartition_by_date(df))
    file_stats = folder.files()
    assert file_stats[MONDAY].count >= 4 and file_stats[TUESDAY].count == 1
    assert file_stats[MONDAY].total_bytes > 800_000


def test_interrupted_commit_leaves_snapshot_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), schema(id=BIGINT))
    assert collect_sorted_rows(table.read()) == []
    table.commit(spark.range(1), step="first")
    with stopped_at(Journal, "append"):
        table.commit(table.read().withColumn("id", col("id") + 100), step="stopped")
    assert (collect_sorted_rows(table.read()), table.note()) == (
        [(0,)],
        {"step": "first"},
    )
    for _ in range(2):
        table.commit(table.read().withColumn("id", col("id") + 1))
    assert (collect_sorted_rows(table.read()), table.version()) == ([(2,)], 3)


def test_partitioned_snapshot_commits_partitions_atomically(spark, tmp_path):
    table = DatePartitionedSnapshotTable(spark, str(tmp_path), DATED_SCHEMA)
    table.commit(make_df(spark, ROWS, DATED_SCHEMA), {MONDAY, TUESDAY, None})
    updated_df = make_df(spark, [(1, TUESDAY), (2, TUESDAY)], DATED_SCHEMA)
    with stopped_at(Journal, "append"):
        table.commit(updated_df, {MONDAY, TUESDAY})
    assert collect_sorted_rows(table.read()) == ROWS
    table.commit(updated_df, {MONDAY, TUESDAY})
    assert collect_sorted_rows(table.read()) == [(1, TUESDAY), (2, TUESDAY), (3, None)]


def test_journal_counts_entries_and_ignores_partial_writes(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.last() == {}
    for number in range(10):
        assert journal.count() == number
        journal.append(number=number)
    with stopped_at(Location, "move_to"):
        journal.append(number=10)
    assert journal.entries() == [{"number": number} for number in range(10)]


def test_each_run_is_stored_in_its_own_partition(spark, tmp_path):
    assert [store_run(spark.range(size), str(tmp_path)).count() for size in (2, 3)] == [
        2,
        3,
    ]
    assert spark.read.parquet(str(tmp_path)).select("run").distinct().count() == 2


def test_scratch_table_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with workspace.ScratchTable(spark.range(5), total=F.sum("id")) as table:
        file = Location(spark, table.rows.inputFiles()[0])
        assert table.metrics == {"row_count": 5, "total": 10}
        assert file.exists() and file.uri().startswith(
            Location(spark, checkpoint_dir).uri()
        )
    assert not file.exists()


def test_materialize_scoped_deletes_intermediate_tables(spark):
    files = []

    def build_self_union():
        numbers_df = workspace.materialize(spark.range(3))
        files.append(Location(spark, numbers_df.inputFiles()[0]))
        return numbers_df.union(numbers_df)

    with workspace.freeing_scratch():
        result_df = workspace.materialize_scoped(build_self_union).rows
        files.append(Location(spark, result_df.inputFiles()[0]))
        assert [file.exists() for file in files] == [
            False,
            True,
        ] and result_df.count() == 6
    assert not files[1].exists()


def test_workspace_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )


def test_config_is_restored_after_concurrent_job_fails(spark):
    with pytest.raises(ZeroDivisionError), overriding(
        spark, {"spark.sql.shuffle.partitions": "3"}
    ):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
