"""Status predicates for cleaned transactions."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def is_successful() -> Column:
    """Whether the transaction succeeded."""
    return col("status") == "success"


def is_failed() -> Column:
    """Whether the transaction failed."""
    return col("status") == "failed"


def is_pending() -> Column:
    """Whether the transaction was still pending when the row was sent."""
    return col("status") == "pending"
