"""Distributed sorting, ranking and running totals that avoid single-partition windows.

A window over a whole table, or over one large group, runs in a single task. These operators
range-partition the rows by sort key instead, apply the window within each partition, and then
add the totals of the preceding partitions as an offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortscope.functions.expressions import array_of, alias_columns
from cohortscope.functions.labels import label_rank
from cohortscope.runtime import materialize

_SLICE_KEYS = ("_group", "_range")

SortKeys = Sequence[Column | str]


def declared_order(value: Column, declared: Sequence) -> list[Column]:
    """Return sort keys that follow the order of `declared`, with unlisted values last."""
    return [
        F.nullifzero(F.array_position(array_of(declared), value)).asc_nulls_last(),
        value,
    ]


def code_order(code_text: Column) -> list[Column]:
    """Return sort keys that order integer strings numerically, so "2" comes before "10"."""
    return [code_text.cast("bigint")]


def rank_order(label: Column, ranks: Mapping[str, int], default: int) -> list[Column]:
    """Return sort keys that order labels by rank, then by code point."""
    return [label_rank(label, ranks, default), label]


def with_position(
    df: DataFrame,
    order_by: SortKeys,
    within: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add each row's 1-based rank in its `within` group. Ties share the lowest rank."""
    partitioned_df = _with_offsets(
        _range_partition(df, within, order_by), {"_rows": F.lit(1)}
    )
    position = F.col("_rows_offset") + F.rank().over(
        Window.partitionBy(*_SLICE_KEYS).orderBy(*order_by)
    )
    return partitioned_df.select(*df.columns, position.cast("int").alias(name))


def with_running_totals(
    df: DataFrame, order_by: SortKeys, within: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add `<measure>_before` (the sum of the group's preceding rows) and `<measure>_total`.

    `order_by` must be unique in each `within` group.
    """
    partitioned_df = _with_offsets(
        _range_partition(df, within, order_by), {name: F.col(name) for name in measures}
    )
    partition_window = Window.partitionBy(*_SLICE_KEYS).orderBy(*order_by)
    total_cols = {}
    for name in measures:
        total_cols[f"{name}_before"] = F.col(f"{name}_offset") + _sum_preceding(
            name, partition_window
        )
        total_cols[f"{name}_total"] = F.col(f"{name}_total")
    return partitioned_df.select(*df.columns, *alias_columns(total_cols))


def _range_partition(
    df: DataFrame, within: Sequence[str], order_by: SortKeys
) -> DataFrame:
    # Wrap the group columns in a struct to make the join key null-safe.
    keys = [F.struct(F.lit(0), *within), F.spark_partition_id()]
    partitioned_df = df.repartitionByRange(*within, *order_by).withColumns(
        dict(zip(_SLICE_KEYS, keys))
    )
    # Spark samples the range boundaries, so materialize to give both downstream plans the same ones.
    return materialize(partitioned_df)


def _with_offsets(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Add `<measure>_offset` (the sum of the group's preceding partitions) and `<measure>_total`."""
    group_window = Window.partitionBy("_group")
    if df.rdd.getNumPartitions() == 1:
        totals = {
            f"{name}_total": F.sum(expr).over(group_window)
            for name, expr in measures.items()
        }
        return df.withColumns(
            {**totals, **{f"{name}_offset": F.lit(0) for name in measures}}
        )
    subtotals = df.groupBy(*_SLICE_KEYS).agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    offsets = {}
    for name in measures:
        offsets[f"{name}_offset"] = _sum_preceding(name, group_window.orderBy("_range"))
        offsets[f"{name}_total"] = F.sum(name).over(group_window)
    return df.join(
        subtotals.select(*_SLICE_KEYS, *alias_columns(offsets)), list(_SLICE_KEYS)
    )


def _sum_preceding(measure: str, window: WindowSpec) -> Column:
    return F.zeroifnull(
        F.sum(measure).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
