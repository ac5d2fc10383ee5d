"""Parse, round and sum monetary amounts, which the feed delivers as floating-point numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

# The smallest amount that still rounds to a cent.
HALF_CENT = 0.005

# Amounts at or above this are treated as corrupt and excluded from sums that must be cent-exact.
CORRUPT_AMOUNT_THRESHOLD = 1e15

_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"

# Literals that CSV writers use for non-finite values.
_NON_FINITE_LITERALS = ("NaN", "Inf", "Infinity", "-Inf", "-Infinity")


def parse_amount(text: Column) -> Column:
    """Parse a decimal, scientific or non-finite CSV value as a double; return null otherwise."""
    return when(
        text.rlike(_NUMBER_PATTERN) | text.isin(*_NON_FINITE_LITERALS),
        text.try_cast("double"),
    )


def round_to_cents(amount: Column) -> Column:
    """Round ``amount`` half up using its decimal representation, so 1.005 becomes 1.01.

    Most amounts are already whole cents and skip the slow conversion through a decimal string.
    """
    return when(rint(amount * 100) / 100 == amount, amount).otherwise(
        F.round(amount, 2)
    )


def to_decimal_amount(amount: Column) -> Column:
    """Cast an amount below ``CORRUPT_AMOUNT_THRESHOLD`` to decimal for exact sums in any order."""
    return amount.try_cast("decimal(18, 2)")


def is_finite(amount: Column) -> Column:
    """Check that ``amount`` is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(amount) < float("inf")


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, value)), lit(0))
