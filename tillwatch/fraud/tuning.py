"""Rule tuning analyses: hits, overlap, threshold sweeps, backtests and late-arriving data."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    lit,
    posexplode,
    rank,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from tillwatch.functions.times import hour_start
from tillwatch.operators.joins import lookup
from tillwatch.operators.ranking import get_top_n_per_group
from tillwatch.operators.trailing import SECOND_COLUMN, with_timeline_windows
from tillwatch.sources.tables import create_literal_df
from tillwatch.transactions import rules
from tillwatch.transactions.cleaning import drop_null_timestamps
from tillwatch.transactions.rules import REASONS, DEFAULT_THRESHOLDS, RuleLimits
from tillwatch.transactions.statuses import is_failed

# Candidate thresholds for each tunable rule, chosen around its default.
CANDIDATE_LIMITS = {
    "high_value": (250_000, 500_000, 1_000_000, 2_000_000),
    "round_amount": (10_000, 50_000, 100_000, 500_000),
    "high_velocity": (3, 5, 8, 12),
    "multiple_failures": (1, 2, 3, 5),
}


def explode_rule_hits(
    clean_df: DataFrame, thresholds: RuleLimits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per input row and matching rule, marking the rule that is reported."""
    matched_reasons = array(
        *(when(col(rule), reason) for rule, reason in REASONS.items())
    )
    return (
        rules.with_rule_results(clean_df, thresholds)
        .filter("is_flagged")
        .withColumn("rule_name", explode(matched_reasons))
        .filter(col("rule_name").isNotNull())
        .select(
            "transaction_id",
            "account_from",
            "txn_timestamp",
            "amount",
            "status",
            "rule_name",
            (col("rule_name") == col("flag_reason")).alias("is_reported"),
        )
    )


def overlap(
    clean_df: DataFrame, thresholds: RuleLimits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate row count, account count and volume for each combination of matching rules."""
    return (
        rules.with_rule_results(clean_df, thresholds)
        .groupBy(*REASONS)
        .agg(
            count("*").alias("txn_count"),
            count_distinct("account_from").alias("account_count"),
            F.sum("amount").alias("total_volume"),
        )
    )


def sweep_limits(
    clean_df: DataFrame,
    candidates: Mapping[str, Sequence[int]] = CANDIDATE_LIMITS,
    thresholds: RuleLimits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count each rule's hits at each candidate threshold, and the hits unique to that rule.

    Window aggregates are computed once and reused across all trials.
    """
    baseline_rules = rules.build_rules(thresholds)
    min_thresholds = replace(
        thresholds,
        **{
            rule: min(getattr(thresholds, rule), *candidates[rule])
            for rule in candidates
        },
    )
    trials = [
        (rule, threshold) for rule in candidates for threshold in candidates[rule]
    ]
    no_other_hits = {
        rule: ~reduce(
            or_,
            (condition for name, condition in baseline_rules.items() if name != rule),
        )
        for rule in candidates
    }
    outcomes = [
        when(
            rules.build_rules(replace(thresholds, **{rule: threshold}))[rule],
            no_other_hits[rule],
        )
        for rule, threshold in trials
    ]
    counts = (
        rules.with_activity(clean_df, thresholds)
        .filter(reduce(or_, rules.build_rules(min_thresholds).values()))
        .select(
            "account_from", posexplode(array(*outcomes)).alias("trial", "is_sole_hit")
        )
        .filter(col("is_sole_hit").isNotNull())
        .groupBy("trial")
        .agg(
            count("*").alias("hit_count"),
            count_distinct("account_from").alias("account_count"),
            count_if("is_sole_hit").alias("sole_hit_count"),
        )
    )
    trial_rows = (
        {
            "trial": trial_id,
            "rule_name": REASONS[rule],
            "rule_limit": lit(threshold).cast("long"),
        }
        for trial_id, (rule, threshold) in enumerate(trials)
    )
    trials_df = create_literal_df(clean_df.sparkSession, trial_rows)
    return trials_df.join(counts, "trial", "left").fillna(0).drop("trial")


def backtest(
    clean_df: DataFrame,
    verdicts: DataFrame,
    thresholds: RuleLimits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute the confusion matrix, precision and recall per rule and for all rules (``ANY``).

    A rule fires for a transaction if any of the transaction's rows matches it.
    """
    labels = REASONS | {"is_flagged": "ANY"}
    reviewed_df = (
        lookup(
            rules.with_rule_results(clean_df, thresholds),
            verdicts,
            ["transaction_id"],
            "inner",
        )
        .groupBy("transaction_id", "is_fraud")
        .agg(*(F.max(rule).alias(rule) for rule in labels))
    )

    def build_confusion_matrix(rule: str, label: str) -> Column:
        is_hit, is_fraud = col(rule), col("is_fraud")
        return struct(
            lit(label).alias("rule_name"),
            count_if(is_hit & is_fraud).alias("true_positives"),
            count_if(is_hit & ~is_fraud).alias("false_positives"),
            count_if(~is_hit & is_fraud).alias("false_negatives"),
            count_if(~is_hit & ~is_fraud).alias("true_negatives"),
        )

    true_positives = col("true_positives")
    return (
        reviewed_df.agg(
            array(*(build_confusion_matrix(*rule) for rule in labels.items())).alias(
                "results"
            )
        )
        .select(inline("results"))
        .withColumn(
            "precision_rate",
            try_divide(true_positives, true_positives + col("false_positives")),
        )
        .withColumn(
            "recall_rate",
            try_divide(true_positives, true_positives + col("false_negatives")),
        )
    )


def find_late_flag_changes(
    clean_df: DataFrame, thresholds: RuleLimits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find rows whose flag reason at the end of their landing hour differs from the final one.

    Hourly runs are not replayed. A window exceeds a threshold of n once its (n+1)-th row lands,
    so it is enough to find that landing hour for each account and second.
    """
    landing_hour = col("landing_hour")
    df = (
        clean_df if thresholds.count_untimed else drop_null_timestamps(clean_df)
    ).withColumns(
        {
            "landing_hour": hour_start("landed_at"),
            SECOND_COLUMN: unix_seconds("txn_timestamp"),
        }
    )
    breach_hours = {rule: col(rule) for rule in rules.window_rules(thresholds)}
    initial_hits = {
        rule: breach_hour <= landing_hour for rule, breach_hour in breach_hours.items()
    }
    final_hits = {
        rule: breach_hour.isNotNull() for rule, breach_hour in breach_hours.items()
    }
    return (
        lookup(
            df,
            _find_breach_hours(df, thresholds),
            ["account_from", SECOND_COLUMN],
            "inner",
        )
        .select(
            "transaction_id",
            "account_from",
            "txn_timestamp",
            landing_hour,
            rules.select_flag_reason(
                {**rules.row_rules(thresholds), **initial_hits}
            ).alias("first_reason"),
            rules.select_flag_reason(final_hits).alias("final_reason"),
        )
        .filter(~col("first_reason").eqNullSafe(col("final_reason")))
    )


def _find_breach_hours(df: DataFrame, thresholds: RuleLimits) -> DataFrame:
    """For each account and second with a breach, find the landing hour each rule first fires."""
    landing_hour = col("landing_hour")
    failed = col("failed")
    first_arrivals = get_top_n_per_group(
        df.select(
            "account_from", SECOND_COLUMN, landing_hour, is_failed().alias("failed")
        ),
        ["account_from", SECOND_COLUMN, "failed"],
        [landing_hour],
        max(thresholds.high_velocity, thresholds.multiple_failures) + 1,
        "arrival_no",
    )

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        def collect_hours(lookback_seconds: int, hours: Column) -> Column:
            return collect_list(hours).over(window.rangeBetween(-lookback_seconds, 0))

        return {
            "all_hours": collect_hours(thresholds.velocity_seconds, landing_hour),
            "failure_hours": collect_hours(
                thresholds.failure_seconds, when(failed, landing_hour)
            ),
            "opens_second": row_number().over(window) == rank().over(window),
        }

    def get_breach_hour(hours_col: str, threshold: int) -> Column:
        return get(sort_array(hours_col), threshold)

    return (
        with_timeline_windows(
            first_arrivals,
            ["account_from"],
            thresholds.lookback_seconds,
            build_window_columns,
        )
        .filter("opens_second")
        .filter(
            (size("all_hours") > thresholds.high_velocity)
            | (size("failure_hours") > thresholds.multiple_failures)
        )
        .select(
            "account_from",
            SECOND_COLUMN,
            get_breach_hour("all_hours", thresholds.high_velocity).alias(
                "high_velocity"
            ),
            get_breach_hour("failure_hours", thresholds.multiple_failures).alias(
                "multiple_failures"
            ),
        )
    )
