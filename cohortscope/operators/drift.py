"""Distribution drift of categorical columns across periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.expressions import column
from cohortscope.functions.numbers import clip
from cohortscope.operators.columns import drop_missing, stack_values
from cohortscope.operators.counts import group_totals, tally
from cohortscope.runtime import materialize


def category_drift(df: DataFrame, period: str, names: Sequence[str]) -> DataFrame:
    """Compare each listed column's distribution per period with a baseline of all earlier periods.

    `distance` is the total variation distance (null for the first period), and `n_new` counts
    previously unseen values. Null is treated as a separate category.

    Both distributions sum to 1, so half the L1 distance equals the sum of the positive differences.
    Only values present in a period can gain share, so no dense value-by-period grid is needed.
    """
    values = {name: column(name).cast("string") for name in names}
    long_df = stack_values(
        drop_missing(df, [period]), [period], values, "column_name", "_value"
    )
    counts = materialize(tally(long_df, ["column_name", "_value", period]))

    def sum_prior_periods(count_col: str, *keys: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(period)
        return F.sum(count_col).over(window) - F.col(count_col)

    period_totals = group_totals(
        counts, [period, "column_name"], n_rows="count"
    ).withColumn("n_baseline", sum_prior_periods("n_rows", "column_name"))
    share_delta = F.col("count") / F.col("n_rows") - F.try_divide(
        "_earlier", "n_baseline"
    )
    return (
        counts.withColumn(
            "_earlier", sum_prior_periods("count", "column_name", "_value")
        )
        .join(period_totals, [period, "column_name"])
        .groupBy(period, "column_name", "n_rows", "n_baseline")
        .agg(
            clip(F.sum(clip(share_delta, 0, 1)), 0, 1).alias("distance"),
            F.count_if(F.col("_earlier") == 0).alias("n_new"),
        )
    )
