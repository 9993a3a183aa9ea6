"""Raking (iterative proportional fitting) of a sample to a population's margins."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.expressions import array_of
from cohortscope.operators.grids import Domains, cell_index, in_domains
from cohortscope.runtime import materialize


def compute_raking_weights(
    sample_df: DataFrame,
    population_df: DataFrame,
    margins: Domains,
    num_iterations: int,
) -> DataFrame:
    """Add the per-record raking weight, `row_weight`, to each cell of an aggregated sample.

    Both inputs have a `count` per cell of `margins`. Weights start at 1, and each iteration
    rescales them to the population totals, one margin at a time. Spark does all the work that
    scales with the data; the iterations run on the driver, on a grid sized by `margins`.
    """
    cells_df = materialize(sample_df.filter(in_domains(margins)))
    sample_counts = _collect_contingency_table(cells_df, margins)
    population_counts = _collect_contingency_table(population_df, margins)
    weights = np.ones_like(sample_counts)
    for _ in range(num_iterations):
        for axis in range(len(margins)):
            other_axes = tuple(other for other in range(len(margins)) if other != axis)
            current_totals = (weights * sample_counts).sum(other_axes, keepdims=True)
            target_totals = population_counts.sum(other_axes, keepdims=True)
            weights *= np.divide(
                target_totals,
                current_totals,
                out=np.zeros_like(current_totals),
                where=current_totals > 0,
            )
    return cells_df.withColumn(
        "row_weight", array_of(weights.ravel().tolist())[cell_index(margins)]
    )


def _collect_contingency_table(cells_df: DataFrame, margins: Domains) -> np.ndarray:
    table = np.zeros([len(values) for values in margins.values()])
    counts_df = (
        cells_df.filter(in_domains(margins))
        .groupBy(cell_index(margins))
        .agg(F.sum("count"))
    )
    for index, count in counts_df.collect():
        table.flat[index] = count
    return table
