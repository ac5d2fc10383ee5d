"""Helpers to read the bank's input tables, store results and build small report DataFrames."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.functions.dates import Day
from tillwatch.session import configure
from tillwatch.sources.files import Location

INPUT_TABLES = {
    "raw_transactions": schemas.RAW_SCHEMA,
    "landing_files": schemas.FILE_ARCHIVE_SCHEMA,
    "customer_master": schemas.CUSTOMER_SCHEMA,
    "customer_updates": schemas.CUSTOMER_UPDATE_SCHEMA,
    "account_master": schemas.ACCOUNT_SCHEMA,
    "fraud_reviews": schemas.REVIEW_SCHEMA,
    "bank_holidays": schemas.HOLIDAY_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. Timestamps without a time zone are treated as UTC."""
    return (
        configure(spark)
        .read.schema(INPUT_TABLES[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_feed(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively read raw transactions from the Parquet files under ``paths``."""
    return (
        configure(spark)
        .read.schema(schemas.RAW_SCHEMA)
        .parquet(*paths, recursiveFileLookup=True)
    )


def store_run(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``run=<time>`` in ``folder``, keeping earlier runs, and read it back."""
    path = f"{folder}/run={datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_latest_run_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest run that :func:`store_run` wrote to ``folder``."""
    if not (
        runs := [
            name for name in Location(spark, folder).names() if name.startswith("run=")
        ]
    ):
        raise FileNotFoundError(f"no run is stored at {folder}")
    return f"{folder}/{runs[-1]}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimiser knows is empty, so it can prune joins and unions with it."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator column that emits one row per record of named literals or expressions."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame of literals, such as the rows a report shows even with no data."""
    return spark.range(1, numPartitions=1).select(explode_records(records))


def create_per_date_df(
    spark: SparkSession, date_col: str, /, **metrics: Mapping[Day, int]
) -> DataFrame:
    """Create a DataFrame with one row per date, keyed by ``date_col``, and one column per metric."""
    dates = list(set().union(*metrics.values()))
    columns = {
        name: pa.array(map(by_date.get, dates), "int64")
        for name, by_date in metrics.items()
    }
    return spark.createDataFrame(
        pa.table({date_col: pa.array(dates, pa.date32()), **columns})
    )
