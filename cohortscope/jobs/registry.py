"""Persistent current-state table with one record per patient."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.predicates import null_to_false
from cohortscope.patients import updates as feed
from cohortscope.runtime import cached, run_concurrently
from cohortscope.sources.keyed_table import KeyedTable
from cohortscope.sources.output import Commit, OutputFolder

BASE_KEY = "base"


class PatientRegistry:
    """Patient state backed by a `KeyedTable`, which receives any extra keyword arguments.

    A merge commits only changed rows, and an interrupted merge leaves the previous table intact.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None = None, **table_options: int
    ) -> None:
        self.output = OutputFolder(spark, output_dir)
        self.states = KeyedTable(
            self.output, "states", "id", feed.VERSION_COLUMNS, **table_options
        )

    def initialize(self, records: DataFrame) -> None:
        """Store each patient's latest exam, unless the registry is already initialized."""
        if self.output.newest() is None:
            with self.output.commit(BASE_KEY) as commit:
                self.states.store(commit, feed.build_initial_states(records))

    def merge(self, updates: DataFrame) -> None:
        """Apply a change feed and quarantine invalid messages in `invalid_updates`."""
        latest_updates = feed.get_latest_updates(updates).withColumn(
            "in_base", F.lit(False)
        )
        invalid_updates = updates.filter(~feed.is_valid_update())
        with self.output.commit() as commit, cached(latest_updates):
            write_invalid = partial(commit.write, "invalid_updates", invalid_updates)
            run_concurrently(
                self.output.spark,
                [partial(self._apply, commit, latest_updates), write_invalid],
            )

    def patients(self) -> DataFrame:
        """Return the current patients, each marked as kept, updated or inserted."""
        return feed.get_current_patients(self.states.current())

    def invalid_updates(self) -> DataFrame:
        """Return the distinct messages quarantined across all merges."""
        merge_commits = [
            commit for commit in self.output.commits() if commit.key != BASE_KEY
        ]
        return self.output.read("invalid_updates", merge_commits).distinct()

    def _apply(self, commit: Commit, latest_updates: DataFrame) -> None:
        changes = self.states.newer(latest_updates).withColumn(
            "in_base", null_to_false(F.col("previous.in_base"))
        )
        self.states.store(commit, changes.drop("previous"))
