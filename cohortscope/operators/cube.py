"""Cube aggregation with an exact distinct count for every cell and subtotal."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.expressions import array_of, alias_columns
from cohortscope.functions.numbers import total

ALL = "all"
UNKNOWN = "unknown"

# A cell ID packs one byte per dimension into an integer: 0 for ALL, 1 for UNKNOWN, 2+ for labels.
_BITS_PER_DIMENSION = 8
_DIMENSION_MASK = 0xFF
_MAX_DIMENSIONS = 7


@dataclass(frozen=True)
class Dimension:
    """A cube dimension: its declared labels and each row's 1-based label position (null if unknown)."""

    position: Column
    labels: Sequence[str]


def cube_with_distinct(
    df: DataFrame,
    dimensions: Mapping[str, Dimension],
    key: str,
    distinct_name: str,
    counts: Mapping[str, Column],
) -> DataFrame:
    """Compute additive `counts` and the number of distinct non-null keys for every non-empty cell.

    `DataFrame.cube` with a distinct count shuffles every key once per subtotal. Here each key is
    shuffled once with its set of cell IDs, whose size is bounded by the declared labels. Keys
    with identical sets are counted together, and only those counts are expanded to the subtotals.
    """
    max_labels = max(len(dimension.labels) for dimension in dimensions.values())
    if len(dimensions) > _MAX_DIMENSIONS or max_labels >= _DIMENSION_MASK:
        raise ValueError(
            f"a cube takes {_MAX_DIMENSIONS} dimensions of {_DIMENSION_MASK - 1} labels at most"
        )
    shifts = range(0, _BITS_PER_DIMENSION * len(dimensions), _BITS_PER_DIMENSION)
    cell_id = sum(
        F.shiftleft((F.zeroifnull(dimension.position) + 1).cast("bigint"), shift)
        for dimension, shift in zip(dimensions.values(), shifts)
    )
    additive_counts = df.groupBy(cell_id.alias("cell")).agg(*alias_columns(counts))
    cell_set_counts = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sort_array(F.collect_set(cell_id)).alias("cells"))
        .groupBy("cells")
        .agg(F.count("*").alias(distinct_name))
    )
    masks = map(sum, product(*((0, _DIMENSION_MASK << shift) for shift in shifts)))
    rollup_ids = F.transform("cells", lambda cell: cell.bitwiseAND(F.col("mask")))
    metric_cols = [*counts, distinct_name]
    cube_df = (
        additive_counts.select(F.array("cell").alias("cells"), *counts)
        .unionByName(cell_set_counts, allowMissingColumns=True)
        .withColumn("mask", F.explode(array_of(masks)))
        .withColumn("cell", F.explode(F.array_distinct(rollup_ids)))
        .groupBy("cell")
        .agg(*(total(name).alias(name) for name in metric_cols))
    )
    labels = {
        name: F.get(
            array_of([ALL, UNKNOWN, *dimension.labels]),
            F.shiftright("cell", shift).bitwiseAND(_DIMENSION_MASK).cast("int"),
        )
        for (name, dimension), shift in zip(dimensions.items(), shifts)
    }
    return cube_df.select(*alias_columns(labels), *metric_cols)
