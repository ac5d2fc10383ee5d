"""The landing zone: CSV uploads partitioned by arrival hour."""

from collections.abc import Sequence

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    date_format,
    from_csv,
    inline,
    lit,
    make_timestamp,
    octet_length,
    regexp_extract,
    replace,
    size,
    split,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillwatch.functions.amounts import parse_amount
from tillwatch.functions.text import empty_to_null
from tillwatch.functions.times import hour_start
from tillwatch.schemas import FEED_SCHEMA, INT, STRING, schema
from tillwatch.session import configure
from tillwatch.sources.files import Location
from tillwatch.sources.measuring import write_with_metrics

# The header line of an upload. The second field is named txn_timestamp in the tables.
CSV_HEADER = [
    "timestamp" if name == "txn_timestamp" else name for name in FEED_SCHEMA.names
]

# Read amounts as strings first: Spark's own conversion also accepts values like "5d" or "0x1p3".
CSV_SCHEMA = schema(FEED_SCHEMA, amount=STRING)

CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# Read whole lines into one column named after the header. The CR separator never occurs in a line.
_LINE_SCHEMA = schema(**{",".join(CSV_HEADER): STRING})
_LINE_READ_OPTIONS = CSV_DIALECT | {
    "header": "true",
    "sep": "\r",
    "quote": "",
    "escape": "",
}

# Spark's parser fails on more fields than this, e.g. in an upload with missing line endings.
_MAX_PARSER_COLUMNS = 20_480
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"?)?[^,]*+'
_DECLARED_FIELDS_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(CSV_HEADER) - 1}}}"
)

# Copied files may keep an old modification time, so streams must never skip files by age.
MAX_FILE_AGE = "36500d"

# The landing zone's partition columns, with the format that derives each from the arrival time.
HOUR_PARTITION_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd", "hour": "HH"}


def land(raw_df: DataFrame, path: str) -> int:
    """Write rows as CSV partitioned by ``landed_at`` hour, and return the row count.

    Affected partitions are overwritten, so reruns are idempotent. Line breaks inside values are
    replaced with spaces, so one line is always one row and large files can be read in parallel.
    """

    def save(writer: DataFrameWriter) -> None:
        writer = writer.options(
            header=True, partitionOverwriteMode="dynamic", **CSV_DIALECT
        )
        writer.partitionBy(*HOUR_PARTITION_FORMATS).csv(path, "overwrite")

    configure(raw_df.sparkSession)
    rebalanced_df = raw_df.withColumn("landed_at", hour_start("landed_at")).hint(
        "rebalance", "landed_at"
    )
    csv_cols = [
        _csv_value(name).alias(header)
        for name, header in zip(FEED_SCHEMA.names, CSV_HEADER)
    ]
    partition_cols = [
        date_format("landed_at", fmt).alias(name)
        for name, fmt in HOUR_PARTITION_FORMATS.items()
    ]
    return write_with_metrics(rebalanced_df.select(*csv_cols, *partition_cols), save)[
        "row_count"
    ]


def read_landed_hours(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`land`. Filters on the added ``landing_hour`` prune partitions.

    Raises on any other layout. ``sources.arrivals.LandingZone`` also supports plain hour folders.
    """
    if unexpected_names := [
        name for name in Location(spark, path).contents() if "year=" not in name
    ]:
        raise ValueError(
            f"{path} was not written by the landing job: it holds {unexpected_names[0]}"
        )
    partitioned_schema = schema(
        _LINE_SCHEMA, **dict.fromkeys(HOUR_PARTITION_FORMATS, INT)
    )
    lines_df = (
        configure(spark)
        .read.schema(partitioned_schema)
        .options(**_LINE_READ_OPTIONS)
        .csv(path)
    )
    return _parse_lines(
        lines_df,
        make_timestamp(*HOUR_PARTITION_FORMATS, lit(0), lit(0)).alias("landing_hour"),
    )


def read_landing_zone(
    spark: SparkSession, path: str, check_headers: bool = False
) -> DataFrame:
    """Recursively read all uploads under ``path``.

    Each file's first line is skipped and fields are mapped by position. Missing fields and
    unparseable amounts become null and extra fields are ignored, so every line yields a row. With
    ``check_headers``, the job fails unless each header is the unquoted field names in order.
    """
    return _parse_lines(
        _read_lines(
            configure(spark).read.option("enforceSchema", not check_headers), path
        )
    )


def read_uploads_with_path(
    spark: SparkSession, path: str, subfolders: Sequence[str] = ("",)
) -> DataFrame:
    """Like :func:`read_landing_zone`, with a relative ``file_path`` and optional ``subfolders``."""
    root_depth = sum(map(bool, Location(spark, path).uri().split("/")))
    segments = array_remove(split("_metadata.file_path", "/"), "")
    encoded_path = array_join(F.slice(segments, root_depth + 1, size(segments)), "/")
    file_path = url_decode(replace(encoded_path, lit("+"), lit("%2B"))).alias(
        "file_path"
    )
    input_paths = [f"{path}/{name}" for name in subfolders]
    return _parse_lines(_read_lines(configure(spark).read, input_paths), file_path)


def read_landing_zone_stream(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_landing_zone`, but as a stream that reads each upload once on arrival."""
    return _parse_lines(
        _read_lines(
            configure(spark).readStream.option("maxFileAge", MAX_FILE_AGE), path
        )
    )


def split_fields(line: Column) -> Column:
    """Parse the declared fields of a CSV line of any length into a struct of strings."""
    is_within_limit = octet_length(line) < _MAX_PARSER_COLUMNS
    parseable_line = when(is_within_limit, line).otherwise(
        regexp_extract(line, _DECLARED_FIELDS_PATTERN, 0)
    )
    return from_csv(parseable_line, CSV_SCHEMA.toDDL(), CSV_DIALECT)


def _read_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    return (
        reader.schema(_LINE_SCHEMA)
        .options(recursiveFileLookup=True, **_LINE_READ_OPTIONS)
        .csv(paths)
    )


def _parse_lines(lines_df: DataFrame, *extra_cols: Column) -> DataFrame:
    # The generator blocks predicate pushdown, which would re-parse the line for each filter.
    parsed_df = lines_df.select(inline(array(split_fields(lines_df[0]))), *extra_cols)
    return parsed_df.withColumn("amount", parse_amount(col("amount")))


def _csv_value(name: str) -> Column:
    if name == "amount":
        return col(name)
    space = lit(" ")
    return empty_to_null(
        replace(replace(col(name), lit("\r"), space), lit("\n"), space)
    )
