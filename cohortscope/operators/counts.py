"""Row counts by key, group totals and shares.

Operators that take a `weight` also accept pre-aggregated input, where the weight column holds
the number of records each row represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.expressions import column, quoted
from cohortscope.functions.numbers import safe_ratio, total
from cohortscope.operators.columns import drop_missing
from cohortscope.operators.grids import Domains, in_domains


def row_weight(weight: str | None) -> Column:
    """Return the weight column, or a literal 1 for unweighted input."""
    return F.lit(1) if weight is None else column(weight)


def tally(
    df: DataFrame, keys: Sequence[Column | str], weight: str | None = None
) -> DataFrame:
    """Return the `count` of records grouped by `keys`, including null keys."""
    columns = (column(key) if isinstance(key, str) else key for key in keys)
    return df.groupBy(*columns).agg(total(row_weight(weight)).alias("count"))


def group_counts(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the `count` of records grouped by `keys`, excluding records with a missing key."""
    return tally(drop_missing(df, keys), keys, weight)


def count_and_sum(indicator: Column, weight: str | None = None) -> list[Column]:
    """Build aggregates for a 0/1 indicator: `n_total` counts non-nulls and `n_sel` counts ones."""
    record_count = row_weight(weight)
    return [
        total(F.when(indicator.isNotNull(), record_count)).alias("n_total"),
        total(indicator * record_count).alias("n_sel"),
    ]


def group_count_and_sum(
    df: DataFrame, keys: Sequence[str], indicator: Column, weight: str | None = None
) -> DataFrame:
    """Compute `n_total` and `n_sel` grouped by `keys`, excluding records with a missing key."""
    return (
        drop_missing(df, keys)
        .groupBy(*map(quoted, keys))
        .agg(*count_and_sum(indicator, weight))
    )


def distinct_values(df: DataFrame, name: str) -> DataFrame:
    """Return the distinct non-missing values of a column."""
    return drop_missing(df, [name]).select(quoted(name)).distinct()


def group_totals(df: DataFrame, keys: Sequence[str], **totals: str) -> DataFrame:
    """Sum columns by key. Each keyword argument maps an output name to the column to sum."""
    sums = (
        F.sum(quoted(source_col)).alias(name) for name, source_col in totals.items()
    )
    return df.groupBy(*map(quoted, keys)).agg(*sums)


def join_totals(df: DataFrame, totals: DataFrame, keys: Domains) -> DataFrame:
    """Left-join `totals`, which has one row per key, onto `df`.

    Totals are filtered to the declared domains to bound the broadcast size.
    """
    return df.join(F.broadcast(totals.filter(in_domains(keys))), list(keys), "left")


def with_group_share(
    counts: DataFrame,
    keys: Sequence[str],
    total_name: str = "total",
    share_name: str = "perc",
) -> DataFrame:
    """Add the total `count` per key and each row's share of it, or 0 when the total is 0.

    All rows for a key go to one task, so use this on aggregated counts rather than raw records.
    """
    group_window = Window.partitionBy(*map(quoted, keys))
    with_totals = counts.withColumn(total_name, F.sum("count").over(group_window))
    return with_totals.withColumn(share_name, safe_ratio("count", total_name))
