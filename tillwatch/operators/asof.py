"""As-of (point-in-time) joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tillwatch.operators.sequences import with_window_measures, last_before


def join_as_of(
    df: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    changed_at_col: str,
) -> DataFrame:
    """Left-join each row to the latest change for its key at or before ``time_col``.

    ``changes`` has one row per key and ``changed_at_col``, where null means "from the beginning".
    Rows with a null timestamp never match. The inputs are unioned into one sequence per key, so
    the cost for a hot key is the sum of its row and change counts rather than their product.
    """
    value_cols = [
        name for name in changes.columns if name not in (*keys, changed_at_col)
    ]
    states = changes.select(
        *keys,
        col(changed_at_col).alias(time_col),
        lit(False).alias("_is_row"),
        struct(*value_cols).alias("_state"),
    )
    merged = df.withColumn("_is_row", lit(True)).unionByName(
        states, allowMissingColumns=True
    )
    forward_filled = with_window_measures(
        merged, keys, [time_col, "_is_row"], _found=last_before(col("_state"))
    )
    state = when(col(time_col).isNotNull(), col("_found"))
    state_cols = [state[name].alias(name) for name in value_cols]
    return forward_filled.filter("_is_row").select(*df.columns, *state_cols)
