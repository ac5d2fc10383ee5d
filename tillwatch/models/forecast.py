"""Forecast hourly transaction counts per channel with Poisson regression.

The expected count is a product of factors for channel, hour of day, weekday, bank holidays and
trend. Sharing these factors across cells averages out most of the noise in a seasonal naive
forecast ("the same hour last week"). The same model is used for any length of history:
regularization keeps each factor near 1 unless the data support another value.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    lit,
    sequence,
    tanh,
    timestamp_add,
    to_date,
    unix_date,
    when,
)

from tillwatch.functions.times import hour_start
from tillwatch.sources.workspace import ScratchTable, materialize
from tillwatch.transactions.cleaning import CHANNELS

_REG_PARAM = 1e-5

# The trend is scaled to years, so regularization shrinks it until there is enough history to
# separate it from weekly seasonality. It saturates after a year, so dates reset to 1970 do no harm.
_GROWTH_DAYS = 365


def forecast_week(
    transactions: DataFrame,
    holidays: DataFrame,
    start: date,
    half_life_days: float = 14,
) -> DataFrame:
    """Forecast the 168 hours from ``start`` for each channel, training only on earlier dates.

    Sample weights halve for every ``half_life_days`` of age. The output also includes the previous
    week's count and the actual count observed so far. Past dates with no rows are treated as
    missing data and excluded from training.
    """
    if half_life_days <= 0:
        raise ValueError("the half-life must be positive")
    day = col("day")
    is_training = (day < start) & col("day_has_rows")
    hourly_counts = ScratchTable(
        _compute_hourly_counts(transactions, holidays, start),
        latest=F.max(when(is_training, unix_date(day))),
    )
    if hourly_counts.metrics["latest"] is None:
        df = hourly_counts.rows.withColumn("forecast_count", lit(0.0))
    else:
        day_offset = unix_date(day) - hourly_counts.metrics["latest"]
        df = hourly_counts.rows.withColumn(
            "features", _build_feature_vector(day_offset)
        )
        training_data = df.filter(is_training).withColumn(
            "weight", F.pow(2.0, day_offset / half_life_days)
        )
        regression = GeneralizedLinearRegression(
            family="poisson",
            labelCol="actual_count",
            weightCol="weight",
            predictionCol="forecast_count",
            regParam=_REG_PARAM,
            tol=1e-3,
        )
        df = regression.fit(training_data).transform(df)
    return df.filter(day >= start).select(
        "channel", "hour_start", "actual_count", "last_week_count", "forecast_count"
    )


def _compute_hourly_counts(
    transactions: DataFrame, holidays: DataFrame, start: date
) -> DataFrame:
    """Return counts per channel and hour for dates with data and the two weeks around ``start``."""
    week = timedelta(weeks=1)
    counts = materialize(
        transactions.filter(col("transaction_date") < start + week)
        .groupBy("channel", hour_start("txn_timestamp").alias("hour_start"))
        .agg(count("*").alias("actual_count"))
    )
    day_offsets = transactions.sparkSession.range(-7, 7, numPartitions=1)
    days = (
        day_offsets.select(date_add(lit(start), col("id").cast("int")).alias("day"))
        .union(counts.select(to_date("hour_start")))
        .distinct()
    )
    grid = (
        days.withColumn("channel", explode(lit(list(CHANNELS))))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .withColumn(
            "hour_start", timestamp_add("HOUR", "hour", col("day").cast("timestamp"))
        )
    )
    holiday_flags = holidays.select(
        col("holiday_date").alias("day"), lit(1).alias("is_holiday")
    )
    filled = (
        grid.join(counts, ["channel", "hour_start"], "left")
        .join(holiday_flags.distinct(), "day", "left")
        .fillna(0)
    )
    same_hour_window = Window.partitionBy("channel", "hour").orderBy(unix_date("day"))
    return filled.withColumns(
        {
            "last_week_count": F.max("actual_count").over(
                same_hour_window.rangeBetween(-7, -7)
            ),
            "day_has_rows": F.max("actual_count").over(Window.partitionBy("day")) > 0,
        }
    )


def _build_feature_vector(day_offset: Column) -> Column:
    features = [
        *(col("channel") == channel for channel in CHANNELS),
        *(col("hour") == hour for hour in range(24)),
        *(F.weekday("day") == weekday for weekday in range(7)),
        col("is_holiday"),
        tanh(day_offset / _GROWTH_DAYS),
    ]
    return array_to_vector(array(*(feature.cast("double") for feature in features)))
