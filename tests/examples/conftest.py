"""Fixture for testing queries on small synthetic inputs against hand-computed results."""

import pytest

from tests.builders import write_tables
from tests.comparison import assert_same_rows, collect_sorted_rows
from tillwatch.registry import discover_queries


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes the input tables and returns a query assertion helper."""

    def write_inputs(rows=(), **tables):
        data_dir = write_tables(tmp_path, raw_transactions=rows, **tables)

        def assert_query_result(
            query_name: str, columns: str, *expected: tuple
        ) -> None:
            result_df = discover_queries()[query_name](spark, data_dir).select(
                columns.split()
            )
            assert_same_rows(collect_sorted_rows(result_df), list(expected))

        return assert_query_result

    return write_inputs
