"""Exact binary classification metrics for cases (label 1) and controls (label 0).

Case-control pairs are counted from running totals in score order, which avoids a cross join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.numbers import clip
from cohortscope.operators.columns import drop_missing
from cohortscope.operators.ordering import with_running_totals

# Keeps the log loss finite when a model wrongly predicts a probability of exactly 0 or 1.
PROBABILITY_FLOOR = 1e-15


def compute_roc_summary(
    df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute the ROC AUC and optimal cutoff for each group that has both labels.

    The cutoff is the smallest score that maximises sensitivity plus specificity (Youden's J).
    Scores at or above it are classified as positive.
    """
    n_cases = F.col("cases_total")
    n_controls = F.col("controls_total")
    true_positives = n_cases - F.col("cases_before")
    true_negatives = F.col("controls_before")
    # Cross-multiply as decimals to preserve exact ties and avoid overflow.
    cutoff_objective = (
        true_positives.cast("decimal(18)") * n_controls
        + true_negatives.cast("decimal(18)") * n_cases
    )
    roc_point = F.struct(
        F.col(score_col).alias("cutoff"),
        (true_positives / n_cases).alias("sensitivity"),
        (true_negatives / n_controls).alias("specificity"),
    )
    return (
        _cumulative_counts_by_score(df, group_cols, score_col, label_col)
        .filter((n_cases > 0) & (n_controls > 0))
        .groupBy(*group_cols)
        .agg(
            F.sum("cases").alias("n_cases"),
            F.sum("controls").alias("n_controls"),
            _auc_expr().alias("auc"),
            F.min_by(roc_point, F.struct(-cutoff_objective, score_col)).alias("best"),
        )
        .select(*group_cols, "n_cases", "n_controls", "auc", "best.*")
    )


def compute_probability_metrics(
    df: DataFrame, group_cols: Sequence[str], risk_col: str, label_col: str
) -> DataFrame:
    """Compute `n`, `n_cases`, `mean_risk`, `brier`, `auc` and `log_loss` for predicted risks."""
    probability = F.col(risk_col)
    cases = F.col("cases")
    controls = F.col("controls")
    clipped_probability = clip(probability, PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR)
    n = F.sum(cases + controls)

    def mean_over_records(case_value: Column, control_value: Column) -> Column:
        return F.sum(cases * case_value + controls * control_value) / n

    return (
        _cumulative_counts_by_score(df, group_cols, risk_col, label_col)
        .groupBy(*group_cols)
        .agg(
            n.alias("n"),
            F.sum(cases).alias("n_cases"),
            mean_over_records(probability, probability).alias("mean_risk"),
            mean_over_records(F.pow(1 - probability, 2), F.pow(probability, 2)).alias(
                "brier"
            ),
            _auc_expr().alias("auc"),
            mean_over_records(
                -F.log(clipped_probability), -F.log1p(-clipped_probability)
            ).alias("log_loss"),
        )
    )


def _cumulative_counts_by_score(
    df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    is_case = F.col(label_col) == 1
    counts_df = (
        drop_missing(df, [score_col, label_col])
        .groupBy(*group_cols, score_col)
        .agg(F.count_if(is_case).alias("cases"), F.count_if(~is_case).alias("controls"))
    )
    return with_running_totals(
        counts_df, [score_col], group_cols, ["cases", "controls"]
    )


def _auc_expr() -> Column:
    """Aggregate the fraction of case-control pairs where the case scores higher; ties count 0.5."""
    u_statistic = F.sum(
        F.col("cases") * (F.col("controls_before") + F.col("controls") / 2)
    )
    return F.try_divide(u_statistic, F.sum("cases").cast("double") * F.sum("controls"))
