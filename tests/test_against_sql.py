"""Run every query on typical, edge-case and empty tables and compare with any reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.comparison import assert_matches_sql, collect_sorted_rows
from tillwatch.operators.skew import GROUP_ROWS_SETTING
from tillwatch.registry import discover_queries
from tillwatch.sqltext import has_statement

QUERIES = discover_queries()

# The edge-case tables exercise large-cluster code paths: skewed-group splitting and shuffle joins.
# Their session also starts in a time zone that is not a whole number of hours from UTC.
SETTINGS = {
    "typical_tables": {},
    "awkward_tables": {
        GROUP_ROWS_SETTING: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "16k",
        "spark.sql.files.openCostInBytes": "1k",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    },
    "empty_tables": {},
}


def check(
    spark: SparkSession, name: str, data_dir: str, settings: dict[str, str]
) -> None:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    result_df = QUERIES[name](session, data_dir)
    if has_statement(name):
        assert_matches_sql(result_df, name, data_dir)
    else:
        assert all(
            value == value for row in collect_sorted_rows(result_df) for value in row
        ), "NaN in the result"


@pytest.fixture(scope="module")
def checks(request, spark):
    """Yield futures for the selected cases, run concurrently because each uses only a few cores."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(
            check, spark, name, request.getfixturevalue(tables), SETTINGS[tables]
        )
        for name, tables in ((case["name"], case["tables"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", SETTINGS)
def test_query(checks, name, tables):
    checks[name, tables].result()
