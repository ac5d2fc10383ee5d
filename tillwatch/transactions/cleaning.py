"""Validate and normalise raw transactions, and report on rejected rows.

Column expressions are cached because building them takes thousands of JVM calls, and streaming
and incremental jobs need them for every batch.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    hour,
    isnan,
    lower,
    to_date,
    trim,
    when,
)

from tillwatch.functions.amounts import HALF_CENT, round_to_cents
from tillwatch.functions.text import empty_to_null
from tillwatch.functions.times import parse_time

# Required ID columns and the allowed values for each categorical column.
REQUIRED_IDS = ("transaction_id", "customer_id", "account_from", "account_to")
STATUSES = ("success", "failed", "pending")
CHANNELS = ("mobile", "atm", "web", "branch")
TRANSACTION_TYPES = ("transfer", "payment", "withdrawal", "deposit")

# Maps each categorical column to its {old value: new value} replacements.
Repairs = Mapping[str, Mapping[str, str]]


@dataclass(frozen=True)
class CleaningStep:
    """A validation check on raw rows. A row is rejected if ``passes`` is false or null."""

    reject_reason: str
    passes: Column


def has_ids() -> Column:
    """Check that all required IDs are non-null and non-empty."""
    return reduce(and_, (col(name) != "" for name in REQUIRED_IDS))


def has_amount() -> Column:
    """Check that the amount is neither null nor NaN."""
    return col("amount").isNotNull() & ~isnan("amount")


@cache
def cleaning_steps() -> Mapping[str, CleaningStep]:
    """Return the ordered validation steps by name. They use raw values to allow predicate pushdown."""
    return {
        "required_fields": CleaningStep("missing_field", has_ids() & has_amount()),
        "positive_amount": CleaningStep(
            "amount_not_positive", col("amount") >= HALF_CENT
        ),
        "different_accounts": CleaningStep(
            "same_account", col("account_from") != col("account_to")
        ),
        "valid_status": CleaningStep("invalid_status", lower("status").isin(*STATUSES)),
        "valid_channel": CleaningStep(
            "invalid_channel", lower("channel").isin(*CHANNELS)
        ),
    }


@cache
def is_clean() -> Column:
    """Check that a raw row passes every validation step."""
    return reduce(and_, (step.passes for step in cleaning_steps().values()))


def normalise(raw_df: DataFrame) -> DataFrame:
    """Parse the timestamp, round the amount, lowercase categorical columns and add date and hour."""
    time_columns = {
        "transaction_date": to_date("txn_timestamp"),
        "transaction_hour": hour("txn_timestamp"),
    }
    return raw_df.withColumns(_typed_fields()).withColumns(time_columns)


@cache
def _typed_fields() -> dict[str, Column]:
    return {
        "txn_timestamp": parse_time(col("txn_timestamp")),
        "amount": round_to_cents(col("amount")),
        "transaction_type": lower(empty_to_null(col("transaction_type"))),
        "channel": lower("channel"),
        "status": lower("status"),
        "city": empty_to_null(col("city")),
    }


def clean(raw_df: DataFrame) -> DataFrame:
    """Filter a batch or streaming DataFrame to valid rows and normalise them, keeping extra columns.

    Duplicates are kept. Rows with an unparseable timestamp are kept with a null date and hour.
    """
    return normalise(raw_df.filter(is_clean()))


def drop_null_timestamps(clean_df: DataFrame) -> DataFrame:
    """Drop clean rows whose timestamp could not be parsed, and which have no date or hour."""
    return clean_df.filter(col("transaction_date").isNotNull())


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return a deterministic preview: the first ``num_rows`` rows, sorted by all columns."""
    return df.orderBy(df.columns).limit(num_rows)


def with_processed_at(df: DataFrame) -> DataFrame:
    """Add ``processed_at``, which is the same for all rows in a single write."""
    return df.withColumn("processed_at", current_timestamp())


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`clean` drops, with the first failed step's reject reason."""
    reasons = [
        when(~step.passes.eqNullSafe(True), step.reject_reason)
        for step in cleaning_steps().values()
    ]
    return raw_df.filter(~is_clean().eqNullSafe(True)).withColumn(
        "reject_reason", coalesce(*reasons)
    )


def apply_repairs(raw_df: DataFrame, repairs: Repairs) -> DataFrame:
    """Trim and lowercase status and channel, then apply the replacements in ``repairs``."""
    df = raw_df.withColumns({name: lower(trim(name)) for name in ("status", "channel")})
    for name, replacements in repairs.items():
        df = df.replace(dict(replacements), subset=name)
    return df


@cache
def survivor_counts() -> Mapping[str, Column]:
    """Return aggregates counting all rows (``raw``) and the rows remaining after each named step."""
    steps = cleaning_steps()
    cumulative_filters = accumulate((step.passes for step in steps.values()), and_)
    counts = {"raw": F.count("*")} | dict(zip(steps, map(count_if, cumulative_filters)))
    return {name: count.alias(name) for name, count in counts.items()}
