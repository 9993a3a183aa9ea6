"""Streaming deduplication that emits each distinct row exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.operators.columns import nan_as_null
from cohortscope.sources.output import Commit
from cohortscope.streaming.base import StreamJob

NUM_SALTS = 256


class DeduplicationJob(StreamJob):
    """Appends each distinct row to `records` when it first appears. NaN is treated as null.

    A plain `dropDuplicates` would shuffle every copy of a row to one task. To avoid that skew, rows
    are first deduplicated within salted groups, leaving at most one copy per salt. State grows with
    the number of distinct rows, so it is stored off-heap in RocksDB.
    """

    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Deduplicate rows within and across batches."""
        salted_df = nan_as_null(stream_df).withColumn(
            "_salt", F.spark_partition_id() % NUM_SALTS
        )
        return salted_df.dropDuplicates().drop("_salt").dropDuplicates()

    def publish(self, batch_df: DataFrame, commit: Commit) -> None:
        """Append the new rows."""
        commit.write("records", batch_df)

    def result(self) -> DataFrame:
        """Return all distinct rows committed so far."""
        return self.output.accumulated("records")
