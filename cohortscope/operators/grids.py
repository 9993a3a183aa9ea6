"""Dense grids with a row for every declared combination of values, even those with no records.

A domain is a short list of values declared in code. Grids are built by exploding those lists
over aggregated rows, which avoids a join and a second scan of the source.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.expressions import all_of, array_of

Domains = Mapping[str, Sequence]


def in_domains(domains: Domains) -> Column:
    """Build a predicate checking that each column in `domains` holds one of its declared values."""
    return all_of(F.col(name).isin(list(values)) for name, values in domains.items())


def cell_index(domains: Domains) -> Column:
    """Return the 0-based index of a row's grid cell, or null if the row is outside the grid."""
    index = F.lit(0)
    for name, values in domains.items():
        position = F.nullifzero(F.array_position(array_of(values), F.col(name)))
        index = index * len(values) + position.cast("int") - 1
    return index


def cross_join_domains(df: DataFrame, domains: Domains) -> DataFrame:
    """Repeat each row for every combination of domain values, adding one column per domain."""
    for name, values in domains.items():
        df = df.withColumn(name, F.explode(array_of(values)))
    return df


def domain_grid(spark: SparkSession, domains: Domains) -> DataFrame:
    """Return the Cartesian product of the domains as a DataFrame."""
    return cross_join_domains(spark.range(1, numPartitions=1).select(), domains)


def fill_observed_groups(
    df: DataFrame, keys: Sequence[str], domains: Domains
) -> DataFrame:
    """Expand each observed combination of `keys` to the full grid of `domains`, filling gaps with 0.

    `df` must have at most one row per key and grid cell, and its other columns must be counts.
    Cells outside the grid are dropped, but their keys still appear in the output.
    """
    count_cols = [name for name in df.columns if name not in (*keys, *domains)]
    cell_key = F.struct(*domains)
    # The collected list has at most one entry per grid cell, regardless of the source size.
    entries = F.collect_list(
        F.when(in_domains(domains), F.struct(cell_key, F.struct(*count_cols)))
    )
    cell_maps = df.groupBy(*keys).agg(F.map_from_entries(entries).alias("_cells"))
    cell_counts = F.try_element_at("_cells", cell_key)
    return cross_join_domains(cell_maps, domains).select(
        *keys,
        *domains,
        *(F.zeroifnull(cell_counts[name]).alias(name) for name in count_cols)
    )


def fill_declared_groups(df: DataFrame, domains: Domains) -> DataFrame:
    """Align counts to the declared grid, returning the full grid even if `df` is empty."""
    return fill_observed_groups(df, (), domains)
