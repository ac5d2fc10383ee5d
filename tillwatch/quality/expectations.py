"""Data quality expectations and column profiling for the raw feed."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    lower,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillwatch.functions.amounts import sum_where
from tillwatch.functions.times import parse_time
from tillwatch.schemas import STRING
from tillwatch.sources.tables import explode_records, create_literal_df, store_run
from tillwatch.transactions import cleaning


def count_rows_per_step(raw_df: DataFrame) -> DataFrame:
    """Count the rows kept and dropped by each cleaning step in a single pass."""
    step_names = ["raw", *cleaning.cleaning_steps()]
    step_records = (
        {
            "step_no": step_no,
            "step_name": name,
            "rows_left": col(name),
            "rows_dropped": col(previous_name) - col(name),
        }
        for step_no, (previous_name, name) in enumerate(
            zip(["raw", *step_names], step_names)
        )
    )
    return raw_df.agg(*cleaning.survivor_counts().values()).select(
        explode_records(step_records)
    )


def get_row_failure_conditions() -> dict[str, Column]:
    """Return the failure condition for each row-level expectation."""
    pass_conditions = {
        name: step.passes for name, step in cleaning.cleaning_steps().items()
    }
    txn_time = parse_time(col("txn_timestamp"))

    def is_false_or_null(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    return {
        "ids_present": is_false_or_null(cleaning.has_ids()),
        "amount_present": ~cleaning.has_amount(),
        "amount_positive": cleaning.has_amount() & ~pass_conditions["positive_amount"],
        "accounts_differ": (col("account_from") != "")
        & ~pass_conditions["different_accounts"],
        "status_valid": is_false_or_null(pass_conditions["valid_status"]),
        "channel_valid": is_false_or_null(pass_conditions["valid_channel"]),
        "type_valid": is_false_or_null(
            lower("transaction_type").isin(*cleaning.TRANSACTION_TYPES)
        ),
        "time_readable": txn_time.isNull(),
        "time_not_future": txn_time > col("landed_at"),
    }


def validate(raw_df: DataFrame, tolerance: Fraction = Fraction(1, 100)) -> DataFrame:
    """Return one row per expectation, which passes if its failure rate is at most ``tolerance``."""
    failure_conditions = get_row_failure_conditions()
    counts_df = raw_df.agg(
        count("*").alias("total_rows"),
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
    row_count = col("count")
    id_counts_df = (
        raw_df.filter(col("transaction_id") != "").groupBy("transaction_id").count()
    )
    counts_df = counts_df.withColumn(
        "id_unique", id_counts_df.agg(sum_where(row_count > 1, row_count)).scalar()
    )

    failed_rows = col("failed_rows")
    total_rows = col("total_rows")
    checks = explode_records(
        {"check_name": name, "total_rows": total_rows, "failed_rows": col(name)}
        for name in [*failure_conditions, "id_unique"]
    )
    return counts_df.select(checks).withColumns(
        {
            "failed_share": try_divide(failed_rows, total_rows),
            "passed": failed_rows * tolerance.denominator
            <= total_rows * tolerance.numerator,
        }
    )


def store_validation(raw_df: DataFrame, report_path: str) -> DataFrame:
    """Append the results of :func:`validate` to the report folder and return them."""
    return store_run(validate(raw_df), report_path)


def profile_text(df: DataFrame) -> DataFrame:
    """Profile each string column: null, empty and distinct counts, length range and top value."""
    string_cols = [field.name for field in df.schema if field.dataType == STRING]
    value, frequency = col("value"), col("count")
    value_counts_df = (
        df.unpivot([], string_cols, "column_name", "value")
        .groupBy("column_name", value)
        .count()
    )
    # Add a zero-count row per column so that every column appears even if the input is empty.
    zero_counts_df = create_literal_df(
        df.sparkSession, ({"column_name": name, "count": 0} for name in string_cols)
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("negated_count"), value))
    )
    return (
        value_counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_where(value.isNull(), frequency).alias("null_count"),
            sum_where(value == "", frequency).alias("empty_count"),
            count(value).alias("distinct_count"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            zeroifnull(-most_frequent["negated_count"]).alias("top_count"),
        )
    )
