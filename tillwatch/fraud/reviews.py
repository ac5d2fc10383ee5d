"""Analyst verdicts, review sampling and backlog metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, least, lit, xxhash64

from tillwatch.functions.times import seconds_between
from tillwatch.operators.joins import lookup
from tillwatch.operators.ranking import get_max_row_per_group, get_top_n_per_group


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_fraud`` verdict for each reviewed transaction."""
    decided_df = reviews.filter(col("is_fraud").isNotNull())
    latest_df = get_max_row_per_group(
        decided_df, ["transaction_id"], ["reviewed_at", "review_id"]
    )
    return latest_df.select("transaction_id", "is_fraud")


def draw_stratified_sample(
    flagged: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample transaction IDs uniformly within each (date, flag reason) stratum.

    IDs are ordered by a seeded hash, so the sample is independent of row order and partitioning.
    ``sample_weight`` is the number of transactions each sampled row represents.
    """
    stratum_keys = ["transaction_date", "flag_reason"]
    population = flagged.select(*stratum_keys, "transaction_id").distinct()
    sort_hash = xxhash64(lit(seed), *stratum_keys, "transaction_id")
    sampled_df = get_top_n_per_group(
        population,
        stratum_keys,
        [sort_hash, "transaction_id"],
        per_stratum,
        "sample_no",
    )
    stratum_sizes = population.groupBy(stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    size = col("stratum_size")
    weight = size / least(size, lit(per_stratum))
    return lookup(sampled_df, stratum_sizes, stratum_keys).select(
        *stratum_keys,
        "sample_no",
        "transaction_id",
        size,
        weight.alias("sample_weight")
    )


def summarise_backlog(flagged: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count distinct flagged transactions by review status for each date and flag reason.

    The statuses are awaiting first review, undecided, confirmed as fraud and cleared.
    ``mean_wait_seconds`` is the average time from a transaction's arrival to its first review.
    """
    group_keys = ["transaction_date", "flag_reason"]
    join_keys = ["transaction_id"]
    first_arrival = F.min("landed_at").alias("landed_at")
    first_review_time = F.min("reviewed_at")
    alerts = (
        flagged.filter("is_flagged").groupBy(*group_keys, *join_keys).agg(first_arrival)
    )
    reviewed_df = reviews.groupBy(join_keys).agg(first_review_time.alias("reviewed_at"))
    return (
        lookup(
            alerts,
            reviewed_df.join(get_latest_verdicts(reviews), join_keys, "left"),
            join_keys,
        )
        .groupBy(group_keys)
        .agg(
            count("*").alias("flagged_count"),
            (count("*") - count("reviewed_at")).alias("waiting_count"),
            (count("reviewed_at") - count("is_fraud")).alias("undecided_count"),
            count_if("is_fraud").alias("confirmed_count"),
            count_if(~col("is_fraud")).alias("cleared_count"),
            avg(seconds_between("landed_at", "reviewed_at")).alias("mean_wait_seconds"),
        )
    )
