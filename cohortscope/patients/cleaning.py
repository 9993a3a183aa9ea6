"""Deduplicate records, quarantine implausible ones, and measure the impact on results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.expressions import alias_columns, zip_rows
from cohortscope.functions.labels import join_matching_names
from cohortscope.functions.numbers import is_floating, safe_ratio, total
from cohortscope.operators.duplicates import (
    COPY_COUNT_COLUMN,
    distinct_with_counts,
    deduplicate_keep_first,
    find_key_conflicts,
)
from cohortscope.operators.grids import fill_declared_groups
from cohortscope.patients.prepare import add_derived_columns, clean_values
from cohortscope.patients.quality import SANITY_RULES, is_implausible
from cohortscope.patients.variables import COHORT_DOMAINS, age_bin, status
from cohortscope.patients.vocabulary import (
    FLAG_COLUMNS,
    LOADER_COLUMNS,
    PATIENT_COLUMNS,
)

PLAUSIBLE_TABLE = "plausible"
QUARANTINE_TABLE = "quarantine"


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Return one prepared row per distinct record, with its occurrence count in `n_copies`."""
    return add_derived_columns(
        distinct_with_counts(clean_values(df.drop(*LOADER_COLUMNS)))
    )


def first_records(df: DataFrame) -> DataFrame:
    """Return each record's first occurrence in file order, with its raw values and `n_copies`."""
    df = df.drop("n_copies")
    cleaned_cols = [
        field.name
        for field in df.schema
        if field.name in FLAG_COLUMNS or is_floating(field.dataType)
    ]
    dedup_cols = [name for name in df.columns if name not in LOADER_COLUMNS]
    cleaned_df = clean_values(df.withColumn("_stored", F.struct(*cleaned_cols)))
    deduped_df = deduplicate_keep_first(cleaned_df, dedup_cols, "row_pos")
    restored_df = deduped_df.drop(*cleaned_cols).select("*", "_stored.*")
    return restored_df.select(*df.columns, F.col(COPY_COUNT_COLUMN).alias("n_copies"))


def route_records(df: DataFrame) -> DataFrame:
    """Add each record's violated rule numbers (`broken_rules`) and `destination` table."""
    violations = {
        str(rule_number): rule.broken(df)
        for rule_number, rule in enumerate(SANITY_RULES, 1)
    }
    destination = F.when(F.col("broken_rules") == "", PLAUSIBLE_TABLE).otherwise(
        QUARANTINE_TABLE
    )
    flagged_df = df.withColumn("broken_rules", join_matching_names(violations))
    return flagged_df.withColumn("destination", destination)


def find_duplicate_id_conflicts(df: DataFrame) -> DataFrame:
    """Find the patient columns with conflicting raw values for each duplicate id."""
    return find_key_conflicts(df, "id", PATIENT_COLUMNS[1:], "row_pos")


def build_cleaning_funnel(df: DataFrame) -> DataFrame:
    """Count the rows and patients remaining after each cleaning stage.

    Stages only remove rows, so a patient remains as long as at least one of their rows does. All
    six patient counts can therefore be derived from a single aggregation by id.
    """
    deduped_df = deduplicate_records(df)
    stage_filters = {
        "distinct": F.lit(True),
        "gender": F.col("gender_label").isNotNull(),
        "age": age_bin().isNotNull(),
        "label": F.col("cardio").isNotNull(),
        "plausible": ~is_implausible(deduped_df),
    }
    stage_counts = {"all": F.sum(COPY_COUNT_COLUMN)}
    cumulative_filter = F.lit(True)
    for stage, predicate in stage_filters.items():
        cumulative_filter = cumulative_filter & predicate
        stage_counts[stage] = F.count_if(cumulative_filter)
    n_rows = [total(stage) for stage in stage_counts]
    has_id = F.col("id").isNotNull()
    counts_by_id_df = deduped_df.groupBy("id").agg(*alias_columns(stage_counts))
    return counts_by_id_df.agg(
        zip_rows(
            position=range(1, len(stage_counts) + 1),
            stage=stage_counts,
            n_rows=n_rows,
            n_patients=[
                F.count_if(has_id & (F.col(stage) > 0)) for stage in stage_counts
            ],
            n_removed=[
                before - after for before, after in zip([n_rows[0], *n_rows], n_rows)
            ],
        )
    )


def compare_clean_and_raw_rates(df: DataFrame) -> DataFrame:
    """Compare each cohort's heart-disease rate in all records and in distinct, plausible ones."""
    labeled_df = deduplicate_records(df).filter(F.col("cardio").isNotNull())
    n_copies = F.col(COPY_COUNT_COLUMN)
    is_case = status("cardio") == 1
    is_clean = ~is_implausible(labeled_df)
    counts_df = labeled_df.groupBy(age_bin().alias("age_bin"), "gender_label").agg(
        F.sum(n_copies).alias("n_raw"),
        F.count_if(is_clean).alias("n_clean"),
        F.sum(F.when(is_case, n_copies)).alias("raw_cases"),
        F.count_if(is_case & is_clean).alias("clean_cases"),
    )
    return fill_declared_groups(counts_df, COHORT_DOMAINS).select(
        *COHORT_DOMAINS,
        "n_raw",
        "n_clean",
        safe_ratio("raw_cases", "n_raw").alias("raw_rate"),
        safe_ratio("clean_cases", "n_clean").alias("clean_rate"),
    )
