"""Tests for task size limits and cleanup of intermediate results."""

from pathlib import Path
from urllib.parse import urlparse

from cohortscope import runtime
from cohortscope.sources.files import temporary_table


def test_shuffle_partitions_scale_with_row_count_only_within_context(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 100)
    cores = spark.sparkContext.defaultParallelism

    def count_shuffle_partitions():
        return (
            spark.range(1000).selectExpr("id % 500").distinct().rdd.getNumPartitions()
        )

    with runtime.limit_task_size(spark.range(300 * cores)):
        assert count_shuffle_partitions() == 3 * cores
    with runtime.limit_task_size(spark.range(100)):
        assert count_shuffle_partitions() == 1


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary_table(spark.range(10)) as df:
        assert df.count() == 10
        table_dir = Path(urlparse(df.inputFiles()[0]).path).parent
        assert table_dir.exists()
    assert not table_dir.exists() and table_dir.parent.exists()
