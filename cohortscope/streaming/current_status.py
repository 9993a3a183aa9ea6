"""Incremental counts of current patients from a stream of upserts and deletes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.operators.cohorts import declared_distribution
from cohortscope.patients.prepare import decode_gender
from cohortscope.patients.updates import VERSION_COLUMNS, get_latest_updates
from cohortscope.patients.vocabulary import GENDERS, PATIENT_COLUMNS, STATUS_CODES
from cohortscope.runtime import cached
from cohortscope.sources.keyed_table import KeyedTable
from cohortscope.sources.output import Commit
from cohortscope.streaming.base import StreamJob


class CurrentStatusJob(StreamJob):
    """Stores each patient's latest update in `states` and publishes updated `counts`.

    Each change increments the count of the patient's new cohort and decrements the previous one.
    Deletes remain in `states` as tombstones so a stale upsert can't restore a deleted patient.
    Extra keyword arguments are passed to `KeyedTable`.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None = None, **table_options: int
    ) -> None:
        super().__init__(spark, output_dir)
        self.states = KeyedTable(
            self.output, "states", "id", VERSION_COLUMNS, **table_options
        )

    def publish(self, batch_df: DataFrame, commit: Commit) -> None:
        """Apply each patient's latest update in the batch if it is newer than the stored version."""
        with cached(get_latest_updates(batch_df)) as latest_df, cached(
            self.states.newer(latest_df)
        ) as changes_df:
            self.states.store(commit, changes_df.drop("previous"))
            new_cohort = _cell(F.struct(*latest_df.columns))
            old_cohort = _cell(F.col("previous"))
            deltas = F.stack(
                F.lit(2), new_cohort, F.lit(1), old_cohort, F.lit(-1)
            ).alias("cell", "count")
            commit.write(
                "counts",
                self._moved(changes_df.select(deltas).select("cell.*", "count")),
            )

    def result(self) -> DataFrame:
        """Return current patient counts by heart-disease status and gender."""
        return self.output.latest("counts")

    def patients(self) -> DataFrame:
        """Return the latest record for each non-deleted patient."""
        return self.states.current().filter(~F.col("deleted")).select(*PATIENT_COLUMNS)

    def _moved(self, counts_df: DataFrame) -> DataFrame:
        if self.output.newest() is not None:
            counts_df = counts_df.union(self.result().select(*counts_df.columns))
        statuses = {"status_code": STATUS_CODES}
        distribution_df = declared_distribution(
            counts_df, statuses, "gender_label", GENDERS, "count"
        )
        status_total = F.col("total_cat").alias("total_status")
        return distribution_df.select(
            "gender_label", "status_code", "count", status_total, "perc"
        )


def _cell(state: Column) -> Column:
    gender = decode_gender(state["gender"]).alias("gender_label")
    status = (state["cardio"] >= 1).cast("int").alias("status_code")
    return F.when(~state["deleted"], F.struct(gender, status))
