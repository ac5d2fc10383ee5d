"""The five fraud detection rules and the logic that flags transactions."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillwatch.functions.times import DAY
from tillwatch.operators.layout import Layout
from tillwatch.operators.trailing import TrailingSum, with_trailing_sums
from tillwatch.transactions.statuses import is_failed

# Maps rule names to flag reasons. If a row matches several rules, the last listed takes precedence.
REASONS = {
    "high_value": "HIGH_VALUE_TRANSACTION",
    "off_hours": "OFF_HOURS_TRANSACTION",
    "round_amount": "ROUND_AMOUNT",
    "high_velocity": "HIGH_VELOCITY",
    "multiple_failures": "MULTIPLE_FAILURES",
}

_ACTIVITY_COLUMNS = ("recent_count", "recent_failures")


@dataclass(frozen=True)
class RuleLimits:
    """Configurable rule parameters. A value must strictly exceed a threshold to trigger its rule."""

    high_value: float = 1_000_000
    first_off_hour: int = 1
    last_off_hour: int = 4
    round_amount: float = 100_000
    round_multiple: float = 1_000
    high_velocity: int = 5
    velocity_seconds: int = 60
    multiple_failures: int = 3
    failure_seconds: int = 300
    count_untimed: bool = True
    """If true, an account's null-timestamp rows count as simultaneous; if false, window rules skip them."""

    def __post_init__(self) -> None:
        if not (0 <= self.velocity_seconds <= DAY and 0 <= self.failure_seconds <= DAY):
            raise ValueError(
                "a rule's window must be between 0 seconds and one day long"
            )
        if self.round_multiple <= 0:
            raise ValueError("round_multiple must be positive")

    @property
    def lookback_seconds(self) -> int:
        """The longest rule window, which bounds how long a transaction can affect later flags."""
        return max(self.velocity_seconds, self.failure_seconds)


DEFAULT_THRESHOLDS = RuleLimits()


@cache
def row_rules(limits: RuleLimits = DEFAULT_THRESHOLDS) -> Mapping[str, Column]:
    """Return the row-level rule predicates, which never evaluate to null on cleaned rows."""
    amount = col("amount")
    hour = col("transaction_hour")
    return {
        "high_value": amount > limits.high_value,
        "off_hours": hour.between(
            limits.first_off_hour, limits.last_off_hour
        ).eqNullSafe(True),
        "round_amount": (amount > limits.round_amount)
        & (amount % limits.round_multiple == 0),
    }


@cache
def window_rules(limits: RuleLimits = DEFAULT_THRESHOLDS) -> Mapping[str, Column]:
    """Return the rule predicates that use the rolling counts from :func:`with_activity`."""
    is_eligible = (
        lit(True) if limits.count_untimed else col("txn_timestamp").isNotNull()
    )
    return {
        "high_velocity": is_eligible & (col("recent_count") > limits.high_velocity),
        "multiple_failures": is_eligible
        & (col("recent_failures") > limits.multiple_failures),
    }


def build_rules(limits: RuleLimits = DEFAULT_THRESHOLDS) -> Mapping[str, Column]:
    """Return all five rule predicates by name. Rows must have the counts from :func:`with_activity`."""
    return {**row_rules(limits), **window_rules(limits)}


def select_flag_reason(rules: Mapping[str, Column]) -> Column:
    """Return the reason for the highest-priority matching rule, or null if none matches."""
    return coalesce(
        *(
            when(rules[name], REASONS[name])
            for name in reversed(REASONS)
            if name in rules
        )
    )


def with_activity(
    clean_df: DataFrame, limits: RuleLimits = DEFAULT_THRESHOLDS, layout: Layout = None
) -> DataFrame:
    """Add the rolling counts ``recent_count`` and ``recent_failures`` per paying account."""
    trailing_sums = {
        "recent_count": TrailingSum(lit(1), limits.velocity_seconds),
        "recent_failures": TrailingSum(is_failed().cast("int"), limits.failure_seconds),
    }
    return with_trailing_sums(
        clean_df, ["account_from"], "txn_timestamp", trailing_sums, layout
    )


def with_rule_results(
    clean_df: DataFrame, limits: RuleLimits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add one boolean column per rule, named as in ``REASONS``, plus the resulting flag columns."""
    result_columns = {**build_rules(limits), **_flag_columns(limits)}
    return (
        with_activity(clean_df, limits)
        .withColumns(result_columns)
        .drop(*_ACTIVITY_COLUMNS)
    )


def flag(
    clean_df: DataFrame, limits: RuleLimits = DEFAULT_THRESHOLDS, layout: Layout = None
) -> DataFrame:
    """Add ``is_flagged`` and ``flag_reason``, overwriting any existing values.

    If ``layout`` is given, the output is arranged for a date-partitioned write.
    """
    return (
        with_activity(clean_df, limits, layout)
        .withColumns(_flag_columns(limits))
        .drop(*_ACTIVITY_COLUMNS)
    )


@cache
def _flag_columns(limits: RuleLimits) -> dict[str, Column]:
    reason = select_flag_reason(build_rules(limits))
    return {"is_flagged": reason.isNotNull(), "flag_reason": reason}
