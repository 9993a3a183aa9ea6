"""Test the task count and load balance when repartitioning by block."""

from pyspark.sql import functions as F

from cohortscope.llm import tasks


def rows_per_task(df) -> list[int]:
    return sorted(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_blocks_are_evenly_partitioned_when_exceeding_max_tasks(spark, monkeypatch):
    blocks_df = spark.range(60).select((F.col("id") % 12).cast("int").alias("block"))
    assert rows_per_task(tasks.repartition_by_block(blocks_df, "block", 12)) == [5] * 12
    monkeypatch.setattr(tasks, "MAX_TASKS", 3)
    assert rows_per_task(tasks.repartition_by_block(blocks_df, "block", 12)) == [20] * 3
