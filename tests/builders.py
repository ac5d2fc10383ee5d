"""Test data builders. All names, IDs and amounts are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.schemas import FEED_SCHEMA, RAW_SCHEMA
from tillwatch.sources.landing import CSV_HEADER
from tillwatch.sources.tables import INPUT_TABLES
from tillwatch.transactions.cleaning import clean

NOON = datetime(2025, 1, 6, 12)
MIDNIGHT = datetime(2025, 1, 7)

_ids = count()


def at(seconds: float, start: datetime = NOON) -> datetime:
    return start + timedelta(seconds=seconds)


def make_txn(event_time: datetime | str | None = NOON, **fields) -> dict:
    """Build a valid, benign raw row with a unique ID and no ingestion lag; ``fields`` override it."""
    return {
        "transaction_id": f"T{next(_ids):06d}",
        "txn_timestamp": (
            event_time.isoformat(" ")
            if isinstance(event_time, datetime)
            else event_time
        ),
        "customer_id": "C1",
        "account_from": "A",
        "account_to": "B",
        "amount": 10.0,
        "transaction_type": "payment",
        "channel": "web",
        "status": "success",
        "city": "Elm",
        "landed_at": event_time if isinstance(event_time, datetime) else NOON,
    } | fields


def make_df(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from tuples or dicts, treating naive timestamps as UTC."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        _to_arrow_table(rows, struct_type, zoned=True), struct_type
    )


def raw(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, RAW_SCHEMA)


def cleaned(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return clean(raw(spark, rows))


def write_tables(data_dir: Path, **tables: Iterable) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        table = _to_arrow_table(tables.get(name, []), schema, zoned=False)
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=300)
    return str(data_dir)


def write_upload(path: Path, rows: Iterable[dict]) -> None:
    """Write raw rows as a CSV upload. Values must not require quoting."""
    lines = (
        ",".join(str(row[name] or "") for name in FEED_SCHEMA.names) for row in rows
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([",".join(CSV_HEADER), *lines]))


def list_data_files(table_dir: Path) -> set[Path]:
    """Return the Parquet file paths of a date-partitioned table, relative to ``table_dir``."""
    return {
        path.relative_to(table_dir)
        for path in table_dir.glob("transaction_date=*/**/*.parquet")
    }


def _to_arrow_table(rows: Iterable, schema: StructType, zoned: bool) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema, timestamp_utc=zoned))
