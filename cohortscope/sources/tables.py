"""Readers for Parquet tables in a data directory, each a file or directory named `NAME.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from cohortscope.sources.files import (
    MAX_BYTES_PER_BATCH,
    create_file_stream_reader,
    is_file,
)

MAX_TASKS_PER_SPLIT = 16


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a freshly read table if its input splits would leave at least half the cores idle.

    Use before expensive per-row work. A table that already has enough partitions is not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if not 0 < n_partitions <= n_cores // 2:
        return df
    return df.repartition(min(n_cores, n_partitions * MAX_TASKS_PER_SPLIT))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read the table's existing and new files as a stream."""
    path = table_path(data_dir, name)
    reader = create_file_stream_reader(spark).schema(spark.read.parquet(path).schema)
    if is_file(spark, path):
        # The streaming file source only accepts a directory or a glob pattern.
        path = f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(path)
