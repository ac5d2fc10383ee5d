"""The weekly fraud report, built from the stored flagged layer."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    lit,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from tillwatch.functions.amounts import sum_where
from tillwatch.functions.text import comparable_name
from tillwatch.schemas import FLAGGED_SCHEMA
from tillwatch.sources.folders import DatePartitionedFolder
from tillwatch.sources.tables import explode_records


def compute_weekly_metrics(flagged_df: DataFrame) -> DataFrame:
    """Aggregate transactions and flags per week, in total and by reason, channel and city.

    Weeks start on Monday. ``previous_flagged`` is the same item's flagged count in the previous
    week. Rows with a null date are grouped under a null week, which has no previous week.
    """
    txn_date = col("transaction_date")
    is_flagged = col("is_flagged")
    item_by_section = {
        "total": lit(None).cast("string"),
        "reason": col("flag_reason"),
        "channel": col("channel"),
        "city": comparable_name(col("city")),
    }
    sections = explode_records(
        {"section": section, "item": item} for section, item in item_by_section.items()
    )
    item_window = Window.partitionBy("section", "item").orderBy(unix_date("week_start"))
    previous_flagged = zeroifnull(
        F.max("flagged_count").over(item_window.rangeBetween(-7, -7))
    )
    return (
        flagged_df.select("*", sections)
        .groupBy(
            date_sub(txn_date, weekday(txn_date)).alias("week_start"), "section", "item"
        )
        .agg(
            count("*").alias("txn_count"),
            count_if(is_flagged).alias("flagged_count"),
            sum_where(is_flagged, col("amount")).alias("flagged_volume"),
            count_distinct(when(is_flagged, col("account_from"))).alias(
                "flagged_accounts"
            ),
        )
        .withColumn(
            "previous_flagged", when(col("week_start").isNotNull(), previous_flagged)
        )
    )


def publish(spark: SparkSession, flagged_path: str, report_path: str) -> DataFrame:
    """Overwrite ``weekly`` under ``report_path`` with the weekly metrics and read it back."""
    metrics_df = compute_weekly_metrics(
        DatePartitionedFolder(spark, flagged_path, FLAGGED_SCHEMA).required().read()
    )
    metrics_df.write.parquet(f"{report_path}/weekly", "overwrite")
    return spark.read.schema(metrics_df.schema).parquet(f"{report_path}/weekly")
