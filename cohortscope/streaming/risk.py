"""Incremental risk scoring of current patients from a stream of upserts and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.expressions import all_of
from cohortscope.functions.predicates import null_to_false
from cohortscope.models.features import FEATURES, complete_cases, build_feature_table
from cohortscope.models.logistic import LogisticModel
from cohortscope.models.risk import fit_to_convergence
from cohortscope.patients.prepare import prepare_patients
from cohortscope.patients.updates import VERSION_COLUMNS, get_latest_updates
from cohortscope.runtime import cached
from cohortscope.sources.keyed_table import KeyedTable
from cohortscope.sources.output import Commit, OutputFolder
from cohortscope.streaming.base import StreamJob


class CardioRiskJob(StreamJob):
    """Stores each patient's risk score in `risks` and appends each batch's updates to `changes`.

    The first run fits the logistic model on the `prepared` records and saves it; later runs load
    the saved model. A change with `deleted` set marks the deletion of a current patient. Extra
    keyword arguments are passed to `KeyedTable`.
    """

    def __init__(
        self,
        spark: SparkSession,
        prepared: DataFrame,
        output_dir: str | None = None,
        **table_options: int,
    ) -> None:
        super().__init__(spark, output_dir)
        self.risks = KeyedTable(
            self.output, "risks", "id", VERSION_COLUMNS, **table_options
        )
        model_output = OutputFolder(spark, f"{self.output.folder}/model")
        if model_output.newest() is None:
            with model_output.commit() as commit:
                fit_to_convergence(complete_cases(prepared)).save(
                    spark, commit.path("model")
                )
        self.model = LogisticModel.load(spark, model_output.latest_path("model"))

    def publish(self, batch_df: DataFrame, commit: Commit) -> None:
        """Score each patient's latest update in the batch and upsert it if newer than the stored one."""
        scores_df = self._score(get_latest_updates(batch_df))
        with cached(scores_df), cached(self.risks.newer(scores_df)) as changes_df:
            self.risks.store(commit, changes_df.drop("previous"))
            is_or_was_active = ~F.col("deleted") | ~F.col("previous.deleted")
            commit.write(
                "changes", changes_df.filter(is_or_was_active).drop("previous")
            )

    def result(self) -> DataFrame:
        """Return current patients' scores. Those with an invalid feature are unscorable, with null risk."""
        active_df = self.risks.current().filter(~F.col("deleted"))
        return active_df.select("id", "update_id", "scorable", "risk")

    def _score(self, updates_df: DataFrame) -> DataFrame:
        passthrough_cols = ["id", *VERSION_COLUMNS, "deleted"]
        is_pressure_ordered = null_to_false(F.col("ap_hi") >= F.col("ap_lo"))
        prepared_df = prepare_patients(updates_df).withColumn(
            "in_order", is_pressure_ordered
        )
        scored_df = self.model.score(
            build_feature_table(prepared_df, [*passthrough_cols, "in_order"])
        )
        is_scorable = F.col("in_order") & all_of(map(F.isnotnull, FEATURES))
        risk = F.when(is_scorable & self.model.saw_both_labels, F.col("risk"))
        return scored_df.select(
            *passthrough_cols, is_scorable.alias("scorable"), risk.alias("risk")
        )
