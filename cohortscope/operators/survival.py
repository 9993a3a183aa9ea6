"""Kaplan-Meier survival estimates for time-to-event data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_survival_curves(
    subjects_df: DataFrame, group_cols: Sequence[str], time_col: str, event_col: str
) -> DataFrame:
    """Compute `n_at_risk`, `n_events`, `n_censored` and `survival` per group and follow-up time.

    Subjects are aggregated first, so each window partition has one row per distinct time.
    `time_col` should therefore be in whole units, such as days.
    """
    counts_df = subjects_df.groupBy(*group_cols, time_col).agg(
        F.count_if(event_col).alias("n_events"),
        F.count_if(~F.col(event_col)).alias("n_censored"),
    )
    group_window = Window.partitionBy(*group_cols)
    at_risk = F.sum(F.col("n_events") + F.col("n_censored")).over(
        group_window.orderBy(F.desc(time_col))
    )
    survival = F.product(1 - F.col("n_events") / F.col("n_at_risk")).over(
        group_window.orderBy(time_col)
    )
    return counts_df.withColumn("n_at_risk", at_risk).select(
        *group_cols,
        time_col,
        "n_at_risk",
        "n_events",
        "n_censored",
        survival.alias("survival")
    )
