"""Evaluate model scores against analyst labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from tillwatch.operators.sequences import with_window_measures, sum_before


def compute_roc_auc(labelled: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC of each score column against the ``is_fraud`` label.

    Tied pairs count as 0.5.
    """
    scores = [col(name).cast("double").alias(name) for name in score_cols]
    positives = col("frauds")
    negatives = col("others")
    counts_by_score = (
        labelled.unpivot("is_fraud", scores, "scorer", "score")
        .groupBy("scorer", "score")
        .agg(
            count_if("is_fraud").alias("frauds"),
            count_if(~col("is_fraud")).alias("others"),
        )
    )
    return (
        with_window_measures(
            counts_by_score, ["scorer"], ["score"], outranked=sum_before(negatives)
        )
        .withColumn("wins", positives * (col("outranked") + negatives / 2))
        .groupBy("scorer")
        .agg(
            F.sum(positives).alias("fraud_count"),
            F.sum(negatives).alias("other_count"),
            try_divide(
                try_divide(F.sum("wins"), F.sum(positives)), F.sum(negatives)
            ).alias("auc"),
        )
    )
