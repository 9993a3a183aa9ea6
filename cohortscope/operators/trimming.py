"""Iterative sigma clipping: remove outliers until convergence."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.expressions import array_of
from cohortscope.functions.numbers import weighted_mean
from cohortscope.operators.counts import group_counts
from cohortscope.operators.grids import Domains, cell_index
from cohortscope.runtime import materialize

# Prevents floating-point error from dropping a value that lies exactly on a bound.
TOLERANCE = 1e-6


def compute_sigma_clipped_ranges(
    df: DataFrame, domains: Domains, value_col: str, sigmas: float
) -> DataFrame:
    """Iteratively drop values over `sigmas` standard deviations from each declared group's mean.

    Returns the initial count `n`, the final count `n_kept`, the `low`, `high` and `mean` of the
    retained values, and `rounds`, the number of iterations that dropped values. The input is
    scanned once; iterations read its distinct value counts and collect one row per declared group.
    """
    if sigmas < 1:
        raise ValueError(
            f"a limit under one deviation could drop every value: {sigmas}"
        )
    indexed_df = df.withColumn("_group", cell_index(domains))
    counts_df = materialize(group_counts(indexed_df, ["_group", *domains, value_col]))
    num_groups = math.prod(map(len, domains.values()))
    lower_bounds = [-math.inf] * num_groups
    upper_bounds = [math.inf] * num_groups
    clip_rounds = [0] * num_groups
    value = F.col(value_col)
    converged = False
    while not converged:
        converged = True
        in_bounds = value.between(
            _lookup_by_group(lower_bounds), _lookup_by_group(upper_bounds)
        )
        for group, mean, stddev, low, high in _compute_group_stats(
            counts_df.filter(in_bounds), value, num_groups
        ):
            threshold = sigmas * stddev + TOLERANCE
            if low < mean - threshold or high > mean + threshold:
                lower_bounds[group], upper_bounds[group] = max(
                    low, mean - threshold
                ), min(high, mean + threshold)
                clip_rounds[group] += 1
                converged = False
    retained_value = F.when(in_bounds, value)
    retained_count = F.when(in_bounds, F.col("count"))
    return counts_df.groupBy(*domains).agg(
        F.sum("count").alias("n"),
        F.sum(retained_count).alias("n_kept"),
        F.min(retained_value).alias("low"),
        F.max(retained_value).alias("high"),
        weighted_mean(retained_value, retained_count).alias("mean"),
        F.max(_lookup_by_group(clip_rounds)).alias("rounds"),
    )


def _compute_group_stats(
    counts_df: DataFrame, value: Column, num_groups: int
) -> list[tuple]:
    """Return each group's index, mean, population standard deviation, minimum and maximum.

    The standard deviation uses a second pass, centered on the mean and scaled by the largest
    magnitude, so that extreme outliers cause neither precision loss nor overflow when squared.
    """
    count = F.col("count")
    grouped = counts_df.groupBy("_group")
    stats_rows = grouped.agg(
        weighted_mean(value, count), F.min(value), F.max(value)
    ).collect()
    means = [0.0] * num_groups
    scales = [1.0] * num_groups
    for group, mean, low, high in stats_rows:
        means[group], scales[group] = mean, max(-low, high) or 1.0
    squared_deviation = F.pow(
        (value - _lookup_by_group(means)) / _lookup_by_group(scales), 2
    )
    scaled_stddevs = dict(
        grouped.agg(F.sqrt(weighted_mean(squared_deviation, count))).collect()
    )
    return [
        (group, mean, scaled_stddevs[group] * scales[group], *min_max)
        for group, mean, *min_max in stats_rows
    ]


def _lookup_by_group(values: Sequence) -> Column:
    return array_of(values)[F.col("_group")]
