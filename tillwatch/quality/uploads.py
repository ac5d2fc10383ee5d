"""Audit uploaded CSV files for errors that positional parsing would hide."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    when,
)

from tillwatch.functions.amounts import parse_amount
from tillwatch.operators.joins import lookup
from tillwatch.sources.landing import CSV_HEADER, split_fields
from tillwatch.sources.workspace import materialize

_BYTE_ORDER_MARK = "\\A\ufeff"
# Matches a whole non-blank line. Spark's CSV reader skips blank lines.
_NON_BLANK_LINE = r"(?<![^\r\n])[\x00-\x20&&[^\r\n]]*+[^\r\n]++"
# Matches a quoted field up to its closing quote, or to the end of the line if it is unterminated.
_QUOTED_FIELD = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"?'
_HEADER_LINE = (
    "(?i)\\A" + ",".join(f'(?:{name}|"{name}")' for name in CSV_HEADER) + "\\z"
)


def audit_uploads(archive_df: DataFrame) -> DataFrame:
    """Return one row per upload with its header check, malformed line counts and duplicate status.

    For a duplicate, ``copy_of`` is the first path in sort order with identical content. Files
    without data lines are never treated as duplicates.
    """
    stats_df = materialize(_compute_upload_stats(archive_df))
    non_empty_df = stats_df.filter(col("data_lines") > 0)
    originals_df = non_empty_df.groupBy("digest").agg(F.min("file_path").alias("first"))
    copy_of = when(col("first") != col("file_path"), col("first"))
    audit_df = lookup(stats_df, originals_df, ["digest"]).withColumn("copy_of", copy_of)
    return audit_df.drop("digest", "first")


def find_invalid_uploads(audit_df: DataFrame) -> DataFrame:
    """Return the ``file_path`` and ``reason`` for each upload whose rows should be excluded."""
    reason = when(~col("header_ok"), "wrong header").otherwise(
        concat(lit("copy of "), "copy_of")
    )
    return audit_df.select("file_path", reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def _compute_upload_stats(archive_df: DataFrame) -> DataFrame:
    """Compute per-upload stats and a ``digest`` to detect duplicates without shuffling content."""
    text = regexp_replace("csv_text", _BYTE_ORDER_MARK, "")
    files_df = archive_df.select(
        "file_path",
        sha2("csv_text", 256).alias("digest"),
        regexp_extract_all(text, lit(_NON_BLANK_LINE), 0).alias("lines"),
    )
    line = col("line")
    is_data_line = col("number") > 0
    unquoted_text = regexp_replace(line, _QUOTED_FIELD, "")
    comma_count = octet_length(unquoted_text) - octet_length(
        replace(unquoted_text, lit(","))
    )
    lines_df = files_df.select(
        "file_path", "digest", posexplode_outer("lines").alias("number", "line")
    ).withColumns({"fields": comma_count + 1, "amount": split_fields(line)["amount"]})
    field_count = col("fields")
    amount = col("amount")
    is_malformed_amount = amount.isNotNull() & parse_amount(amount).isNull()
    return lines_df.groupBy("file_path", "digest").agg(
        (count_if(~is_data_line & line.rlike(_HEADER_LINE)) > 0).alias("header_ok"),
        count_if(is_data_line).alias("data_lines"),
        count_if(is_data_line & (field_count < len(CSV_HEADER))).alias("short_lines"),
        count_if(is_data_line & (field_count > len(CSV_HEADER))).alias("long_lines"),
        count_if(is_data_line & is_malformed_amount).alias("bad_amounts"),
    )
