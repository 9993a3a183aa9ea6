"""Aggregate records into per-cell counts, the sufficient statistics for tree training.

Each feature is binned at its candidate split thresholds, and a cell is a combination of one bin
per feature. Records in the same cell always reach the same leaf, so the aggregation is lossless.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.expressions import alias_columns
from cohortscope.models.features import LABEL
from cohortscope.models.histograms import BITS_PER_BIN, MAX_BINS, Block
from cohortscope.runtime import ROWS_PER_TASK, cached, limit_codegen_method_size

# As in MLlib, candidate thresholds come from a sample. Splits are then chosen using all records.
THRESHOLD_SAMPLE_SIZE = 10_000
# Sized so that a block's arrays fit in the CPU cache.
CELLS_PER_BLOCK = 25_000


def find_thresholds(features: DataFrame, n_rows: int, seed: int) -> list[list[float]]:
    """Return thresholds that split each column into approximately equal-frequency bins."""
    sample = features.sample(min(1.0, THRESHOLD_SAMPLE_SIZE / n_rows), seed).toArrow()
    return [_column_thresholds(values.to_numpy()) for values in sample.columns]


def count_cells(
    df: DataFrame,
    names: Sequence[str],
    thresholds: Sequence[Sequence[float]],
    is_validation: Column,
) -> RDD[Block]:
    """Count records per cell and return cached blocks, assigned deterministically by key hash."""
    bins = (
        _bin_index(F.col(name), edges).cast("bigint")
        for name, edges in zip(names, thresholds)
    )
    key = sum(
        F.shiftleft(bin_index, BITS_PER_BIN * i) for i, bin_index in enumerate(bins)
    )
    is_case = F.col(LABEL) == 1
    counts = {
        "records": F.count_if(~is_validation),
        "cases": F.count_if(~is_validation & is_case),
        "validation_records": F.count_if(is_validation),
        "validation_cases": F.count_if(is_validation & is_case),
    }
    spark = df.sparkSession
    counts_df = df.groupBy(key.alias("key")).agg(*alias_columns(counts))
    with limit_codegen_method_size(spark), cached(counts_df) as cells:
        n_cells = cells.count()
        parallelism = spark.sparkContext.defaultParallelism
        n_blocks = math.ceil(n_cells / CELLS_PER_BLOCK)
        n_partitions = max(
            min(n_blocks, parallelism), math.ceil(n_cells / ROWS_PER_TASK)
        )
        blocks_df = (
            cells.groupBy(F.pmod(F.xxhash64("key"), F.lit(n_blocks)).alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct(*cells.columns))).alias("cells"))
            .select(
                "block",
                F.lit(len(names)),
                *(F.col("cells")[name] for name in cells.columns),
            )
        )
        keyed_rdd = blocks_df.rdd.map(Block.unpack).keyBy(lambda block: block.number)
        blocks = (
            keyed_rdd.partitionBy(n_partitions)
            .values()
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        blocks.count()
    return blocks


def _column_thresholds(values: np.ndarray) -> list[float]:
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = ((distinct[:-1] + distinct[1:]) / 2).tolist()
    if len(midpoints) < MAX_BINS:
        return midpoints
    thresholds, cum_counts = [], counts.cumsum()
    for midpoint, cum_count, next_cum_count in zip(
        midpoints, cum_counts, cum_counts[1:]
    ):
        target = (len(thresholds) + 1) * len(values) / MAX_BINS
        if abs(cum_count - target) < abs(next_cum_count - target):
            thresholds.append(midpoint)
    return thresholds


def _bin_index(value: Column, thresholds: Sequence[float], offset: int = 0) -> Column:
    """Build a binary search expression that counts the thresholds below `value`."""
    if not thresholds:
        return F.lit(offset)
    mid = len(thresholds) // 2
    right = _bin_index(value, thresholds[mid + 1 :], offset + mid + 1)
    left = _bin_index(value, thresholds[:mid], offset)
    return F.when(value <= thresholds[mid], left).otherwise(right)
