"""Longitudinal patient analyses, record linkage and category drift across exams."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.expressions import month_start
from cohortscope.operators.columns import drop_missing
from cohortscope.operators.components import connected_components
from cohortscope.operators.counts import tally
from cohortscope.operators.drift import category_drift
from cohortscope.operators.salting import (
    lookup_join,
    compute_num_salts,
    with_group_aggregates,
)
from cohortscope.operators.sequences import with_previous_row
from cohortscope.operators.survival import compute_survival_curves
from cohortscope.patients.prepare import severity_rank
from cohortscope.patients.variables import COHORT_DOMAINS, age_bin, status
from cohortscope.patients.vocabulary import BP_CLASS_COLUMN
from cohortscope.runtime import ROWS_PER_TASK, materialize, get_shuffle_partitions

# Composite key that identifies an exam.
EXAM_COLUMNS = ("site_id", "exam_ts", "age", "gender")
CODED_COLUMNS = (
    "gender",
    "cholesterol",
    "gluc",
    "smoke",
    "active",
    "cardio",
    BP_CLASS_COLUMN,
)


def bp_transitions(records: DataFrame) -> DataFrame:
    """Count blood-pressure severity transitions between each patient's consecutive exams.

    Records are deduplicated by patient and timestamp, keeping the last in file order.
    """
    exams = (
        drop_missing(records, ["id", "exam_ts", BP_CLASS_COLUMN])
        .groupBy("id", "exam_ts")
        .agg(F.max_by(severity_rank(F.col(BP_CLASS_COLUMN)), "row_pos").alias("rank"))
    )
    transitions = drop_missing(
        with_previous_row(exams, "id", "exam_ts", ["rank", "exam_ts"]), ["previous"]
    )
    days_between = F.datediff(
        F.col("exam_ts").cast("date"), F.col("previous.exam_ts").cast("date")
    )
    transition_counts = transitions.groupBy(
        F.col("previous.rank").alias("from_rank"), F.col("rank").alias("to_rank")
    ).agg(F.count("*").alias("n"), F.avg(days_between).alias("mean_days"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("from_rank"))
    return transition_counts.select(
        "from_rank", "to_rank", "n", share.alias("share"), "mean_days"
    )


def compute_onset_curves(prepared: DataFrame) -> DataFrame:
    """Compute disease-free survival curves for patients without heart disease at baseline.

    The first exam with a known diagnosis determines a patient's cohort. Follow-up ends at the first
    positive exam, or is censored at the last exam. Records are deduplicated by patient and
    timestamp, keeping the last in file order. Using only aggregations avoids task skew from long
    patient histories.
    """
    exam_fields = F.struct(
        status("cardio").alias("case"), age_bin().alias("age_bin"), "gender_label"
    )
    exams = (
        drop_missing(prepared, ["id", "exam_ts", "cardio"])
        .groupBy("id", "exam_ts")
        .agg(F.max_by(exam_fields, "row_pos").alias("found"))
    )
    exam_date = F.col("exam_ts").cast("date")
    onset_date = F.min(F.when(F.col("found.case") == 1, exam_date))
    patients = exams.groupBy("id").agg(
        F.min_by("found", "exam_ts").alias("first"),
        F.datediff(F.ifnull(onset_date, F.max(exam_date)), F.min(exam_date)).alias(
            "days"
        ),
        onset_date.isNotNull().alias("fell_ill"),
    )
    at_risk = patients.select("first.*", "days", "fell_ill").filter(F.col("case") == 0)
    curves = compute_survival_curves(
        drop_missing(at_risk, COHORT_DOMAINS), list(COHORT_DOMAINS), "days", "fell_ill"
    )
    return curves.withColumnsRenamed(
        {"n_events": "n_onsets", "survival": "disease_free"}
    )


def link_duplicate_ids(
    records: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Assign the same `person_id` to ids linked by a shared exam, directly or transitively.

    Each id is linked only to the exam's minimum id, so the edge count grows linearly rather than
    quadratically. Unlinked ids, the vast majority, skip the connected-components iterations. The
    input is scanned once, and exams with very many ids are split across tasks.
    """
    id_exam_counts = materialize(
        tally(drop_missing(records, ["id"]), ["id", *EXAM_COLUMNS])
    )
    min_id_if_shared = F.when(F.count("*") > 1, F.min("id")).alias("first_id")
    exams = drop_missing(id_exam_counts, EXAM_COLUMNS)
    shared_exams = drop_missing(
        exams.groupBy(*EXAM_COLUMNS).agg(min_id_if_shared), ["first_id"]
    )
    n_partitions = get_shuffle_partitions(records.sparkSession)
    edges = lookup_join(
        exams,
        shared_exams,
        EXAM_COLUMNS,
        "id",
        n_partitions,
        max_broadcast=rows_per_task,
    )
    components = connected_components(edges, "id", "first_id", rows_per_task)
    linked_ids = materialize(components.toDF("id", "person_id"))
    id_counts = tally(id_exam_counts, ["id"], "count")
    n_salts = compute_num_salts(linked_ids.count(), rows_per_task)
    members = linked_ids.join(id_counts, "id")
    size_exprs = {"n_ids": F.lit(1), "n_records": F.col("count")}
    persons = with_group_aggregates(
        members, ["person_id"], F.sum, size_exprs, "id", n_salts
    )
    return id_counts.join(persons.drop("count"), "id", "left").select(
        "id",
        F.coalesce("person_id", "id").alias("person_id"),
        F.coalesce("n_ids", F.lit(1)).alias("n_ids"),
        F.coalesce("n_records", "count").alias("n_records"),
    )


def monthly_category_drift(records: DataFrame) -> DataFrame:
    """Measure the drift of each month's raw code distributions from all earlier months."""
    with_month = records.withColumn("exam_month", month_start(F.col("exam_ts")))
    return category_drift(with_month, "exam_month", CODED_COLUMNS)
