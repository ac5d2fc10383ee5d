"""Helpers to collect Spark results, inspect plans and compare results with DuckDB reference SQL."""

import math
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tillwatch.sources.tables import INPUT_TABLES
from tillwatch.sqltext import load_statement

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
            table
        )
    return connection


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the reference query, ignoring order."""
    with connect(data_dir) as connection:
        expected = connection.sql(load_statement(query_name))
        expected_types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert dict(df.dtypes) == dict(zip(expected.columns, expected_types))
        assert_same_rows(
            collect_sorted_rows(df.select(expected.columns)), expected.fetchall()
        )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, with naive UTC timestamps regardless of the local time zone."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return sorted(
        (tuple(map(_drop_timezone, row)) for row in zip(*columns)), key=_sort_key
    )


def collect_in_id_order(df: DataFrame, column: str) -> list:
    """Collect a column's values in transaction ID order (``builders.make_txn`` creation order)."""
    return [
        value for _, value in collect_sorted_rows(df.select("transaction_id", column))
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_max_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition of the final stage."""
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for float summation order."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"found {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def _drop_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted
