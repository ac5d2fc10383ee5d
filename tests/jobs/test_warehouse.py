"""Tests for loading and merging warehouse tables."""

from datetime import date
from pathlib import Path

import pytest

from tests.builders import at, cleaned, list_data_files, make_df, make_txn
from tests.comparison import collect_sorted_rows
from tests.costs import measured
from tests.stopping import stopped_at
from tillwatch.functions.times import DAY
from tillwatch.plans.batch import get_clean_folder, run_cleaning
from tillwatch.schemas import ACCOUNT_SCHEMA, CUSTOMER_UPDATE_SCHEMA, HOLIDAY_SCHEMA
from tillwatch.sources.journal import Journal
from tillwatch.transactions.cleaning import clean, with_processed_at
from tillwatch.transactions.reflagging import get_affected_dates
from tillwatch.transactions.rules import flag
from tillwatch.warehouse import current, star
from tillwatch.warehouse.catalog import Warehouse, new_database_name
from tillwatch.warehouse.current import CurrentTransactions
from tillwatch.warehouse.customers import build_scd2_history


@pytest.fixture
def database() -> str:
    return new_database_name()


@pytest.fixture
def warehouse(spark, database, tmp_path) -> Warehouse:
    return Warehouse(spark, database, str(tmp_path / "the bank's warehouse"))


def changes(spark, *entries: tuple[int, str, int, str | None]):
    """Build a change log from ``(update_id, customer_id, offset_seconds, city)``; a null city marks a delete."""
    rows = [
        {
            "update_id": update_id,
            "customer_id": customer_id,
            "changed_at": at(offset_seconds),
        }
        | {"city": city, "is_deleted": city is None}
        for update_id, customer_id, offset_seconds, city in entries
    ]
    return make_df(spark, rows, CUSTOMER_UPDATE_SCHEMA)


def test_build_creates_declared_tables_idempotently(
    spark, warehouse, database, flagged
):
    accounts_df = make_df(spark, [{"account_id": "unused"}], ACCOUNT_SCHEMA)
    holidays_df = make_df(spark, [(date(2025, 1, 6), None)] * 2, HOLIDAY_SCHEMA)
    customers_df = changes(spark, (1, "C1", 0, "Elm"))
    for _ in range(2):
        table_stats_df = warehouse.build(
            flagged.path, customers_df, accounts_df, holidays_df
        )
    assert collect_sorted_rows(table_stats_df) == [
        ("agg_daily_summary", 3, 9),
        ("dim_accounts", 2, 5),
        ("dim_customers", 1, 7),
        ("dim_date", 3, 9),
        ("fact_transactions", 11, 14),
        ("stg_transactions", 11, 15),
    ]
    assert {name: warehouse.table(name).schema for name in star.TABLES} == star.TABLES
    table_types = [
        spark.catalog.getTable(f"{database}.{name}").tableType for name in star.TABLES
    ]
    assert table_types == [*["MANAGED"] * 5, "VIEW"]
    joined_df = warehouse.table("fact_transactions").join(
        warehouse.table("dim_date"), "date_id"
    )
    assert collect_sorted_rows(joined_df.groupBy("is_holiday").count()) == [
        (False, 6),
        (True, 4),
    ]


def test_dimensions_cover_facts_whose_source_partitions_were_removed(
    spark, warehouse, flagged
):
    warehouse.load_facts(flagged.read())
    later_df = cleaned(spark, [make_txn(at(30 * DAY), account_from="Z")])
    flagged.replace(with_processed_at(flag(later_df)).drop("landed_at"))
    empty_dfs = (
        make_df(spark, [], schema)
        for schema in (CUSTOMER_UPDATE_SCHEMA, ACCOUNT_SCHEMA, HOLIDAY_SCHEMA)
    )
    row_counts = {
        name: count
        for name, count, _ in collect_sorted_rows(
            warehouse.build(flagged.path, *empty_dfs)
        )
    }
    assert [
        row_counts[name] for name in ("fact_transactions", "dim_date", "dim_accounts")
    ] == [12, 4, 2]


def test_staging_view_sees_new_partitions_and_drop_preserves_files(
    spark, warehouse, database, flagged
):
    assert warehouse.expose_staging(flagged.path).count() == 11
    flagged.append(
        with_processed_at(flag(cleaned(spark, [make_txn(at(30 * DAY))]))).drop(
            "landed_at"
        )
    )
    assert (
        warehouse.table("stg_transactions").filter("txn_timestamp is not null").count()
        == 11
    )
    spark.sql(f"DROP VIEW {database}.stg_transactions")
    assert len(list_data_files(Path(flagged.path))) == 5


def test_new_session_recovers_existing_facts_and_overwrites_one_partition(
    spark, flagged, tmp_path
):
    location = str(tmp_path / "warehouse")
    Warehouse(spark, new_database_name(), location).load_facts(flagged.read())
    restated_df = flagged.read().filter("transaction_id = 'end of burst'")
    facts_df = Warehouse(spark, new_database_name(), location).load_facts(restated_df)
    counts_by_date = dict(
        collect_sorted_rows(facts_df.groupBy("transaction_date").count())
    )
    assert counts_by_date == {
        "2025-01-03": 2,
        "2025-01-06": 4,
        "2025-01-07": 1,
        None: 1,
    }


def test_summary_refresh_reports_changes_from_late_arriving_row(
    spark, warehouse, early_feed, feed, late_row, tmp_path
):
    warehouse.load_summary(flag(clean(early_feed)))
    clean_folder = get_clean_folder(spark, str(tmp_path / "clean"))
    run_cleaning(feed, clean_folder.path)
    # Deliberately corrupt a partition that the refresh should not read.
    next(tmp_path.glob("clean/transaction_date=2025-01-03/*.parquet")).write_text(
        "unreadable"
    )
    for expected in ([(0, 0), (1, 0), (0, 1)], [(0, 0)] * 3):
        refreshed_df = warehouse.refresh_summary(
            clean_folder, get_affected_dates(cleaned(spark, [late_row]))
        )
        assert [row[-2:] for row in collect_sorted_rows(refreshed_df)] == expected
    full_summary_df = star.build_daily_summary(flag(clean(feed)))
    assert collect_sorted_rows(
        warehouse.table("agg_daily_summary")
    ) == collect_sorted_rows(full_summary_df)


def test_stale_change_does_not_overwrite_newer_update_or_delete(spark, warehouse):
    newer_df = changes(
        spark, (1, "moved", 9, "Oak"), (2, "gone", 9, None), (3, "back", 1, None)
    )
    older_df = changes(
        spark, (4, "moved", 1, "Elm"), (5, "gone", 1, "Elm"), (6, "back", 1, "Ash")
    )
    warehouse.merge_customers(newer_df)
    for batch_df in (older_df, newer_df):
        merged_df = warehouse.merge_customers(batch_df).select("customer_id", "city")
        assert collect_sorted_rows(merged_df) == [("back", "Ash"), ("moved", "Oak")]


def test_scd2_history_adds_version_only_on_change(spark, whole_and_divided):
    cities = ["Elm", "Elm", "Oak", None, None, "Oak"]
    entries = [(i, "C1", i, city) for i, city in enumerate(cities)]
    changes_df = changes(spark, (-1, "C1", 2, "loses tie"), *entries)
    history_df = build_scd2_history(changes_df).select(
        "version_no", "city", "valid_from", "valid_to"
    )
    expected = [
        (1, "Elm", at(0), at(2)),
        (2, "Oak", at(2), at(3)),
        (3, "Oak", at(5), None),
    ]
    assert collect_sorted_rows(history_df) == expected


def test_updated_transaction_moves_to_new_partition_after_interrupted_merge(
    spark, tmp_path
):
    table = CurrentTransactions(spark, str(tmp_path))
    pending_txn = make_txn(None, status="pending")
    table.merge(cleaned(spark, [pending_txn, make_txn(at(-DAY))]))
    rows_before = collect_sorted_rows(table.read())
    settled_df = cleaned(
        spark, [make_txn(transaction_id=pending_txn["transaction_id"])]
    )
    with stopped_at(Journal, "append"):
        table.merge(settled_df)
    assert collect_sorted_rows(table.read()) == rows_before

    assert table.merge(settled_df) == {None, date(2025, 1, 6)}
    table.merge(settled_df)
    expected = [(date(2025, 1, 5), "success"), (date(2025, 1, 6), "success")]
    assert (
        collect_sorted_rows(table.read().select("transaction_date", "status"))
        == expected
    )


@pytest.mark.parametrize("history", [300, 3000])
def test_small_merge_processes_only_incoming_rows_and_defers_compaction(
    spark, tmp_path, history
):
    table = CurrentTransactions(spark, str(tmp_path))
    pending_txns = [make_txn(status="pending") for _ in range(history)]
    table.merge(cleaned(spark, pending_txns))
    updates = [
        row | {"status": "failed", "txn_timestamp": None} for row in pending_txns[:10]
    ]
    with measured(spark) as metrics:
        assert table.merge(cleaned(spark, updates)) == set()
    assert (metrics.read, metrics.shuffled) == (0, 10)

    expected = [("failed", 10), ("pending", history - 10)]
    assert collect_sorted_rows(table.read().groupBy("status").count()) == expected
    with stopped_at(Journal, "append", call=2):
        table.fold()
    assert collect_sorted_rows(table.read().groupBy("status").count()) == expected
    assert (table.fold(), table.fold()) == ({None}, set())
    assert collect_sorted_rows(table.read().groupBy("status").count()) == expected


def test_compaction_ranks_only_duplicate_ids(spark, tmp_path, monkeypatch):
    table = CurrentTransactions(spark, str(tmp_path))
    original_current_state = current.current_state
    ranked_counts = []

    def spy_current_state(df):
        ranked_counts.append(df.count())
        return original_current_state(df)

    pending_txns = [make_txn(status="pending") for _ in range(20)]
    table.merge(cleaned(spark, pending_txns))
    monkeypatch.setattr(current, "current_state", spy_current_state)
    table.merge(
        cleaned(
            spark,
            [pending_txns[0] | {"status": "failed"}, *(make_txn() for _ in range(30))],
        )
    )
    assert ranked_counts == [31, 2]
    expected = [("failed", 1), ("pending", 19), ("success", 30)]
    assert collect_sorted_rows(table.read().groupBy("status").count()) == expected
