"""Exact summary statistics and quantiles computed from value counts.

Spark's exact `percentile` collects all distinct values of a group in one task's memory. Running
totals over the value counts give the same result with no limit on cardinality.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.expressions import alias_columns
from cohortscope.operators.counts import group_counts
from cohortscope.operators.ordering import with_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def compute_exact_summary(
    df: DataFrame,
    within: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute `n`, `mean`, sample `stddev`, `minimum`, the named quantiles and `maximum` per group.

    Quantiles use linear interpolation. Rows with a missing key or value are excluded.
    """
    value = F.col(value_col)
    count = F.col("count")
    n = F.col("count_total")
    counts = group_counts(df, [*within, value_col]).withColumn("mass", value * count)
    cumulative_df = with_running_totals(counts, [value_col], within, ["count", "mass"])
    mean = F.col("mass_total") / n
    sum_squared_deviations = F.sum(count * F.pow(value - mean, 2))

    def get_value_at(index: Column) -> Column:
        return F.max(F.when(F.col("count_before") <= index, value))

    def compute_quantile(probability: float) -> Column:
        index = (n - 1) * probability
        lower = get_value_at(F.floor(index))
        upper = get_value_at(F.ceil(index))
        return lower + (upper - lower) * F.max(index % 1)

    return cumulative_df.groupBy(*within).agg(
        F.max(n).alias("n"),
        F.max(mean).alias("mean"),
        F.sqrt(F.try_divide(sum_squared_deviations, F.max(n) - 1)).alias("stddev"),
        F.min(value).alias("minimum"),
        *alias_columns(
            {
                name: compute_quantile(probability)
                for name, probability in quantiles.items()
            }
        ),
        F.max(value).alias("maximum"),
    )
