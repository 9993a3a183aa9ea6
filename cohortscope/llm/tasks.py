"""Even partitioning of work blocks, capped at a task count the cluster can schedule."""

from pyspark.sql import DataFrame

# Capped because Spark tracks metadata for every map/reduce task pair in a shuffle.
MAX_TASKS = 2**16


def repartition_by_block(df: DataFrame, block_col: str, n_blocks: int) -> DataFrame:
    """Repartition by zero-based block ID, with one partition per block up to `MAX_TASKS`.

    Above that limit, blocks are distributed evenly across partitions. When grouped by `block_col`,
    a task holds only one block in memory at a time.
    """
    return df.repartitionById(min(n_blocks, MAX_TASKS), block_col)
