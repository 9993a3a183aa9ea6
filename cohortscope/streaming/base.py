"""Base class for streaming jobs, providing checkpointing and exactly-once batch commits."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortscope.runtime import session_settings
from cohortscope.sources.output import Commit, OutputFolder


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and results in one output folder.

    Restarting on the same folder resumes from the checkpoint. If Spark replays the last batch,
    its commit is skipped if it already completed and rewritten otherwise.
    """

    output_mode = "append"
    # Spark settings the query requires, regardless of which session starts it.
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.output = OutputFolder(spark, output_dir)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, whose state Spark maintains across batches."""
        return stream_df

    @abstractmethod
    def publish(self, batch_df: DataFrame, commit: Commit) -> None:
        """Write the tables for one batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of the batches committed so far."""

    def start(
        self, stream_df: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        """Start the query in the background. Options such as `processingTime` set the trigger."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output.folder}/_checkpoint")
            .foreachBatch(self._commit_batch)
        )
        self.output.claim()
        with session_settings(stream_df.sparkSession, self.settings):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        if self.output.newest() is None:
            empty_df = self.output.spark.createDataFrame([], stream_df.schema)
            with self.output.commit() as commit:
                self.publish(self.transform(empty_df), commit)
        return self.result()

    def _commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_key = f"batch-{batch_id}"
        if self.output.is_current(commit_key):
            # Spark only saves a batch's state if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.output.commit(commit_key) as commit:
            self.publish(batch_df, commit)
