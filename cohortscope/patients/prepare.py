"""Clean and recode raw records into the prepared table used by the reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.labels import decode, label_rank, map_of
from cohortscope.operators.columns import (
    clip_flags,
    nan_as_null,
    numeric,
    require_columns,
)
from cohortscope.operators.ordering import rank_order
from cohortscope.patients.vocabulary import (
    COHORT_LABELS,
    DAYS_PER_YEAR,
    FLAG_COLUMNS,
    GENDER_LABELS,
    LEVEL_LABELS,
    DEFAULT_COHORT_LABELS,
    REQUIRED_COLUMNS,
    SEVERITY_RANKS,
    STATUS_LABELS,
    UNKNOWN_SEVERITY_RANK,
)


def age_in_years(days: Column) -> Column:
    """Convert an age in days to fractional years, using a 365-day year."""
    return days / DAYS_PER_YEAR


def decode_gender(code: Column, labels: Mapping[int, str] = GENDER_LABELS) -> Column:
    """Map a gender code to its label, or null if unknown."""
    return decode(code, labels)


def decode_level(code: Column, labels: Mapping[int, str] = LEVEL_LABELS) -> Column:
    """Map a numeric cholesterol or glucose level to its label, or null if unknown."""
    return decode(code, labels)


def decode_levels(records: DataFrame) -> dict[str, Column]:
    """Build the `chol_label` and `gluc_label` expressions from numeric or string level columns."""
    return {
        "chol_label": decode_level(numeric(records, "cholesterol")),
        "gluc_label": decode_level(numeric(records, "gluc")),
    }


def status_label(status: Column) -> Column:
    """Map a status code (1 or 0) to its label."""
    return decode(status, STATUS_LABELS)


def cohort_label(metric: Column, status: Column) -> Column:
    """Return the cohort label for the given flag and status code."""
    labels = decode(
        metric,
        {name: map_of(status_labels) for name, status_labels in COHORT_LABELS.items()},
    )
    return F.try_element_at(F.ifnull(labels, map_of(DEFAULT_COHORT_LABELS)), status)


def severity_rank(label: Column) -> Column:
    """Map a blood-pressure class to its severity from 0 to 4, or 99 for an unrecognized label."""
    return label_rank(label, SEVERITY_RANKS, UNKNOWN_SEVERITY_RANK)


def severity_order(label: Column) -> list[Column]:
    """Return sort keys that order blood-pressure classes by severity, then by label."""
    return rank_order(label, SEVERITY_RANKS, UNKNOWN_SEVERITY_RANK)


def clean_values(records: DataFrame) -> DataFrame:
    """Replace NaN with null and clip flag columns to [0, 1].

    Two records are considered duplicates if they are equal after this step.
    """
    return clip_flags(nan_as_null(records), FLAG_COLUMNS)


def add_derived_columns(records: DataFrame) -> DataFrame:
    """Add the age in years and the gender and level labels, overwriting same-named columns."""
    require_columns(records.columns, REQUIRED_COLUMNS)
    return records.withColumns(
        {
            "age_years": age_in_years(numeric(records, "age")),
            "gender_label": decode_gender(numeric(records, "gender")),
            **decode_levels(records),
        }
    )


def prepare_patients(records: DataFrame) -> DataFrame:
    """Build the prepared table by cleaning values and adding the four derived columns.

    The transformation is idempotent, keeps every row and skips absent flag columns. It raises an
    error if the age, gender, cholesterol or gluc column is missing.
    """
    return add_derived_columns(clean_values(records))
