"""Normalise text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, trim, when


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def comparable_name(text: Column) -> Column:
    """Trim and lowercase a name for comparison, returning null if the result is empty."""
    return empty_to_null(lower(trim(text)))
