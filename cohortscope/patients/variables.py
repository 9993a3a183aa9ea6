"""Column expressions for prepared records with numeric measurements, shared by reports and models.

Each expression evaluates to null when the record has no valid value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortscope.functions.numbers import finite_or_null, flag_to_int
from cohortscope.patients.vocabulary import (
    AGE_BANDS,
    FLAG_COLUMNS,
    GENDER_LABELS,
    GENDERS,
    LEVEL_LABELS,
    MEASUREMENT_COLUMNS,
    PLAUSIBLE_RANGES,
)

VALID_CODES = {
    "gender": GENDER_LABELS,
    "cholesterol": LEVEL_LABELS,
    "gluc": LEVEL_LABELS,
}

# The age bands and genders that define the twelve cohorts used to stratify reports.
COHORT_DOMAINS = {"age_bin": AGE_BANDS.labels, "gender_label": GENDERS}


def age_bin() -> Column:
    """Return the record's age band label."""
    return AGE_BANDS.label(F.col("age_years"))


def status(flag: str) -> Column:
    """Return the flag as 1 or 0."""
    return flag_to_int(F.col(flag))


def valid_value(name: str) -> Column:
    """Return a plausible measure, valid code or flag status as a double."""
    if name in PLAUSIBLE_RANGES:
        value = PLAUSIBLE_RANGES[name].keep(F.col(name))
    elif name in VALID_CODES:
        value = F.when(F.col(name).isin(*VALID_CODES[name]), F.col(name))
    elif name in FLAG_COLUMNS:
        value = status(name)
    else:
        raise ValueError(f"unknown variable: {name}")
    return value.cast("double")


def plausible_measures() -> dict[str, Column]:
    """Return age, height, weight and blood pressures, with implausible values set to null."""
    return {name: valid_value(name) for name in PLAUSIBLE_RANGES}


def finite_measurements() -> dict[str, Column]:
    """Return height, weight and blood pressures where finite, without plausibility checks."""
    return {name: finite_or_null(F.col(name)) for name in MEASUREMENT_COLUMNS}


def pressures_swapped() -> Column:
    """Check whether systolic is below diastolic and both would be plausible if swapped."""
    systolic = F.col("ap_hi")
    diastolic = F.col("ap_lo")
    return (
        (systolic < diastolic)
        & PLAUSIBLE_RANGES["ap_hi"].contains(diastolic)
        & PLAUSIBLE_RANGES["ap_lo"].contains(systolic)
    )


def reordered_pressures() -> dict[str, Column]:
    """Return systolic and diastolic pressure with swapped readings corrected."""
    systolic = F.col("ap_hi")
    diastolic = F.col("ap_lo")
    is_swapped = pressures_swapped()
    return {
        "ap_hi": F.when(is_swapped, diastolic).otherwise(systolic),
        "ap_lo": F.when(is_swapped, systolic).otherwise(diastolic),
    }


def body_mass_index() -> Column:
    """Compute BMI in kg/m^2 from plausible weight and height values."""
    return valid_value("weight") * 10000 / F.pow(valid_value("height"), 2)
