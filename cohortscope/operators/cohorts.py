"""Cohort comparison aggregates: distributions, rates by band, and selection options.

Each operator scans its input once and pre-aggregates before the first shuffle, so a skewed category
costs no more than a rare one. Rows with missing keys are kept in that first aggregation because
they still show which categories and groups exist.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.bands import Bands
from cohortscope.functions.numbers import safe_ratio, total
from cohortscope.operators.columns import drop_missing
from cohortscope.operators.counts import (
    join_totals,
    count_and_sum,
    distinct_values,
    with_group_share,
    tally,
)
from cohortscope.operators.grids import (
    Domains,
    fill_declared_groups,
    fill_observed_groups,
)
from cohortscope.operators.ordering import SortKeys, declared_order, with_position
from cohortscope.runtime import materialize

Ordering = Callable[[Column], SortKeys]


def natural_order(value: Column) -> SortKeys:
    """Return the value itself as the only sort key."""
    return [value]


def declared_distribution(
    df: DataFrame,
    categories: Domains,
    group: str,
    groups: Sequence,
    weight: str | None = None,
) -> DataFrame:
    """Compute `count`, `total_cat` and `perc` for all declared categories and groups, even empty ones."""
    counts = tally(df, [*categories, group], weight)
    dense_counts = fill_declared_groups(counts, {**categories, group: groups})
    return with_group_share(dense_counts, list(categories), "total_cat")


def observed_distribution(
    df: DataFrame,
    category: str,
    group: str,
    groups: Sequence,
    ordering: Ordering = natural_order,
    weight: str | None = None,
) -> DataFrame:
    """Compute `count`, `total_cat` and `perc` for every observed category and declared group.

    `position` numbers the categories. A category seen only in undeclared groups gets zero counts.
    """
    counts = tally(drop_missing(df, [category]), [category, group], weight)
    dense_counts = fill_observed_groups(counts, [category], {group: groups})
    shares = with_group_share(dense_counts, [category], "total_cat")
    ranked_df = with_position(shares, ordering(F.col(category)), name="_first_cell")
    position = ((F.col("_first_cell") - 1) / len(groups) + 1).cast("int")
    return ranked_df.select(position.alias("position"), *shares.columns)


def count_by_band(
    df: DataFrame,
    measure: Column,
    bands: Bands,
    groups: Sequence[str],
    indicator: Column,
    weight: str | None = None,
) -> DataFrame:
    """Compute `n_total` and `n_sel` per group and band `position`, including missing keys.

    This is the aggregation step of `rate_by_band`. It also supports streaming DataFrames.
    """
    keys = [*groups, bands.position(measure).alias("position")]
    return df.groupBy(*keys).agg(*count_and_sum(indicator, weight))


def band_rates(counts: DataFrame, bands: Bands, groups: Sequence[str]) -> DataFrame:
    """Zero-fill missing bands in the output of `count_by_band` and add `band` and `proportion`."""
    dense_counts = fill_observed_groups(
        drop_missing(counts, groups), groups, {"position": bands.positions}
    )
    return dense_counts.select(*_rate_columns(bands, groups))


def rate_by_band(
    df: DataFrame,
    measure: Column,
    bands: Bands,
    groups: Sequence[str],
    indicator: Column,
    weight: str | None = None,
) -> DataFrame:
    """Compute the proportion of records whose 0/1 indicator is 1, per group and band of `measure`.

    Every observed group gets all bands. Null indicators are excluded from the denominator.
    """
    return band_rates(
        count_by_band(df, measure, bands, groups, indicator, weight), bands, groups
    )


def category_rates_by_band(
    df: DataFrame,
    measure: Column,
    bands: Bands,
    group: str,
    groups: Sequence,
    category: str,
    count_missing: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Compute `rate_by_band` for every category value, over the declared groups present in the data.

    Records with a null category count toward the denominator only if `count_missing` is set.
    """
    keys = [category, group, bands.position(measure).alias("position")]
    counts = materialize(tally(df, keys, weight))
    domains = {group: groups, "position": bands.positions}
    included_count = F.when(
        F.col(category).isNotNull() | F.lit(count_missing), F.col("count")
    )
    band_sizes = counts.groupBy(*domains).agg(total(included_count).alias("n_total"))
    totals = fill_observed_groups(band_sizes, [group], {"position": bands.positions})
    category_counts = drop_missing(counts, [category]).withColumnRenamed(
        "count", "n_sel"
    )
    joined_df = join_totals(
        fill_observed_groups(category_counts, [category], domains), totals, domains
    )
    return drop_missing(joined_df, ["n_total"]).select(
        category, *_rate_columns(bands, [group])
    )


def observed_levels(
    df: DataFrame, value: str, declared: Sequence, within: Sequence[str] = ()
) -> DataFrame:
    """Return the declared values present in the data, numbered by `position` in declared order."""
    observed_df = (
        df.filter(F.col(value).isin(list(declared))).select(*within, value).distinct()
    )
    # Each window partition has at most one row per declared value.
    window = Window.partitionBy(*within).orderBy(
        *declared_order(F.col(value), declared)
    )
    return observed_df.withColumn("position", F.row_number().over(window))


def observed_values(
    df: DataFrame, value: str, ordering: Ordering = natural_order
) -> DataFrame:
    """Return each distinct value with its sort `position`. Safe for high-cardinality columns."""
    return with_position(distinct_values(df, value), ordering(F.col(value)))


def default_option(options: DataFrame, value: str = "value") -> DataFrame:
    """Return one row with the value at the lowest `position`, or null if there are no options."""
    return options.agg(F.min_by(value, "position").alias(value))


def _rate_columns(bands: Bands, groups: Sequence[str]) -> list[Column | str]:
    band = bands.label_at(F.col("position")).alias("band")
    proportion = safe_ratio("n_sel", "n_total").alias("proportion")
    return ["position", band, *groups, "n_total", "n_sel", proportion]
