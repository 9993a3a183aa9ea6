"""Approximate aggregates from mergeable sketches, using one scan and a bounded shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.expressions import array_of, column, zip_rows
from cohortscope.functions.numbers import finite_or_null
from cohortscope.operators.columns import with_projection_barrier, missing_to_null

# 2**14 HyperLogLog registers take 16 KB and give a standard error of 0.8%.
HLL_PRECISION = 14
# A percentile's rank error is at most the number of values divided by this.
QUANTILE_ACCURACY = 1000
# A frequent-items sketch with k counters over n rows has a count error of at most this * n / k.
FREQUENT_ITEMS_ERROR = 3.5


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null integers into a HyperLogLog sketch."""
    return F.hll_sketch_agg(value, HLL_PRECISION)


def approx_distinct_profile(df: DataFrame) -> DataFrame:
    """Return each column's exact non-missing count and approximate distinct count."""
    values = (missing_to_null(df, name) for name in df.columns)
    # Hashing lets the sketch accept any type and, unlike the sketch itself, supports codegen.
    hashed_df = df.select(
        *(F.when(value.isNotNull(), F.xxhash64(value)) for value in values)
    )
    hashed_cols = [column(name) for name in df.columns]
    sketches_df = with_projection_barrier(hashed_df.toDF(*df.columns)).agg(
        zip_rows(
            column_name=df.columns,
            non_null=map(F.count, hashed_cols),
            sketch=map(distinct_sketch, hashed_cols),
        )
    )
    estimate = F.least(F.hll_sketch_estimate("sketch"), "non_null")
    return sketches_df.select(
        "column_name", "non_null", estimate.alias("approx_distinct")
    )


def approx_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    measure_cols: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Estimate each `pct` per group and measure; `estimate` is one of the `n` finite values."""
    values = [finite_or_null(column(name)) for name in measure_cols]
    fractions = array_of(percentile / 100 for percentile in percentiles)
    estimates_df = df.groupBy(*group_cols).agg(
        zip_rows(
            measure=measure_cols,
            n=map(F.count, values),
            estimate=[
                F.percentile_approx(value, fractions, QUANTILE_ACCURACY)
                for value in values
            ],
        )
    )
    percentile_pairs = F.inline(
        F.arrays_zip(array_of(percentiles).alias("pct"), "estimate")
    )
    exploded_df = estimates_df.filter(F.col("n") > 0).select(
        *group_cols, "measure", "n", percentile_pairs
    )
    return exploded_df.select(*group_cols, "measure", "pct", "n", "estimate")


def approx_frequent_values(
    df: DataFrame, value_cols: Sequence[str], share: float
) -> DataFrame:
    """Find values with a relative frequency of at least `share`, in columns of the same type.

    There are no false negatives, and no value below `share / 2` is reported. The error in
    `approx_count` is less than `share / 4` times the column's `non_null` count.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must lie in (0, 1], not {share}")
    max_error = share / 4
    num_counters = math.ceil(FREQUENT_ITEMS_ERROR / max_error)
    # Drop nulls first: the sketch would count them, and its error grows with the row count.
    values_df = df.unpivot([], list(value_cols), "column_name", "value").filter(
        F.col("value").isNotNull()
    )
    top_k = F.call_function(
        "approx_top_k", F.col("value"), F.lit(num_counters), F.lit(num_counters)
    )
    return (
        values_df.groupBy("column_name")
        .agg(
            F.count("*").alias("non_null"),
            F.inline(top_k).alias("value", "approx_count"),
        )
        .filter(F.col("approx_count") >= F.col("non_null") * (share - max_error))
        .select("column_name", "value", "non_null", "approx_count")
    )
