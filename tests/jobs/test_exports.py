"""Tests for exporting alerts and customer profiles to downstream systems."""

from pyspark.sql.functions import lit

from tests.comparison import collect_sorted_rows
from tests.stopping import stopped_at
from tillwatch.plans.exports import (
    ProfileSync,
    get_alert_outbox,
    build_customer_profiles,
    export_alerts,
)
from tillwatch.sources.journal import Journal
from tillwatch.transactions.cleaning import clean
from tillwatch.transactions.rules import flag


def test_alerts_are_exported_exactly_once_after_partial_export(
    spark, flagged, tmp_path
):
    outbox_path = str(tmp_path / "outbox")
    flagged_df = flagged.read()
    null_timestamp_df = flagged_df.withColumn(
        "txn_timestamp", lit(None).cast("timestamp")
    )
    assert (
        export_alerts(flagged_df.filter("transaction_id = 'end of burst'"), outbox_path)
        == 1
    )
    assert export_alerts(flagged_df.union(null_timestamp_df), outbox_path) == 3
    assert export_alerts(flagged_df.union(null_timestamp_df), outbox_path) == 0
    assert get_alert_outbox(spark, outbox_path).read().count() == 4


def test_profile_sync_exports_only_changes_and_recovers_from_interruption(
    spark, early_feed, flagged, tmp_path
):
    profile_sync = ProfileSync(spark, str(tmp_path / "profiles"))
    flagged_df = flagged.read()
    assert profile_sync.sync(flag(clean(early_feed))).count() == 3
    with stopped_at(Journal, "append"):
        profile_sync.sync(flagged_df)
    exported_df = profile_sync.sync(flagged_df).select(
        "customer_id", "sync_action", "flagged_count"
    )
    assert collect_sorted_rows(exported_df) == [
        ("C2", "update", 1),
        ("C4", "insert", 0),
    ]
    assert profile_sync.sync(flagged_df).isEmpty()
    assert collect_sorted_rows(profile_sync.sent.read()) == collect_sorted_rows(
        build_customer_profiles(flagged_df)
    )
    assert spark.read.parquet(str(tmp_path / "profiles/export")).count() == 5
