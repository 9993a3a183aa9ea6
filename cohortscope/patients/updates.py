"""Maintain one current record per patient from a change feed of upserts and deletes.

Each patient's state stores the version of the update that produced it, and deletes are kept as
tombstones. Duplicate or stale updates are therefore ignored regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.predicates import null_to_false
from cohortscope.operators.columns import drop_missing
from cohortscope.operators.duplicates import latest_per_key
from cohortscope.patients.vocabulary import PATIENT_COLUMNS

UPSERT, DELETE = "upsert", "delete"
# Updates are ordered by these columns; a null timestamp sorts as the oldest.
VERSION_COLUMNS = ("changed_ts", "update_id")


def is_valid_update() -> Column:
    """Return whether an update has a non-null patient id and a supported operation."""
    return F.col("id").isNotNull() & null_to_false(F.col("op").isin(UPSERT, DELETE))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each patient's latest valid update as a state row: record, version and `deleted` flag."""
    is_deleted = (F.col("op") == DELETE).alias("deleted")
    changes = updates.filter(is_valid_update()).select(
        *PATIENT_COLUMNS, *VERSION_COLUMNS, is_deleted
    )
    return latest_per_key(changes, "id", VERSION_COLUMNS)


def build_initial_states(records: DataFrame) -> DataFrame:
    """Return each patient's latest exam as an unversioned state row that any update supersedes."""
    exams = drop_missing(records, ["id"]).select(*PATIENT_COLUMNS, "exam_ts", "row_pos")
    return latest_per_key(exams, "id", ["exam_ts", "row_pos"]).select(
        *PATIENT_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("changed_ts"),
        F.lit(None).cast("bigint").alias("update_id"),
        F.lit(False).alias("deleted"),
        F.lit(True).alias("in_base"),
    )


def get_current_patients(states: DataFrame) -> DataFrame:
    """Return the non-deleted patients with the `origin` of each record."""
    origin = (
        F.when(F.col("update_id").isNull(), "kept")
        .when(F.col("in_base"), "updated")
        .otherwise("inserted")
    )
    return states.filter(~F.col("deleted")).select(
        *PATIENT_COLUMNS, origin.alias("origin")
    )
