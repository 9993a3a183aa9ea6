"""Repair suggestions and imputation for mistyped or missing measurements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.expressions import alias_columns, quoted
from cohortscope.functions.labels import join_matching_names
from cohortscope.operators.columns import drop_missing, stack_values
from cohortscope.operators.counts import join_totals
from cohortscope.operators.cube import ALL
from cohortscope.operators.quantiles import compute_exact_summary
from cohortscope.patients.variables import (
    COHORT_DOMAINS,
    age_bin,
    reordered_pressures,
    pressures_swapped,
    valid_value,
)
from cohortscope.patients.vocabulary import MEASUREMENT_COLUMNS, PLAUSIBLE_RANGES
from cohortscope.runtime import materialize

# Common data-entry errors for each measurement and their corrections, most likely first.
_PRESSURE_TYPO_CORRECTIONS = {
    "minus sign": lambda value: -value,
    "last digit lost": lambda value: value * 10,
    "digit too many": lambda value: value / 10,
    "two digits too many": lambda value: value / 100,
}
TYPO_CORRECTIONS = {
    "height": {
        "millimetres": lambda value: value / 10,
        "first digit lost": lambda value: F.when(value < 100, value + 100),
    },
    "weight": {"decimal point lost": lambda value: value / 10},
    "ap_hi": _PRESSURE_TYPO_CORRECTIONS,
    "ap_lo": _PRESSURE_TYPO_CORRECTIONS,
}
PAIRED_PRESSURE_COLUMN = {"ap_hi": "ap_lo", "ap_lo": "ap_hi"}
UNEXPLAINED_FAULT = "unexplained"


def suggest_repairs(prepared: DataFrame) -> DataFrame:
    """List swapped or out-of-range measurements with their likely `fault` and a `suggested` value.

    The first fault whose correction gives a plausible value is reported. If there is none, or if the
    corrections would put systolic pressure below diastolic, the value is marked "unexplained" with
    no suggestion. Suggestions are for manual review and are not applied.
    """
    findings = {name: F.col(f"{name}_finding") for name in MEASUREMENT_COLUMNS}
    with_findings = prepared.withColumns(
        {f"{name}_finding": _finding(name) for name in findings}
    )
    systolic, diastolic = (
        F.ifnull(findings[name]["suggested"], valid_value(name))
        for name in PAIRED_PRESSURE_COLUMN
    )
    for name in PAIRED_PRESSURE_COLUMN:
        unexplained = findings[name].withField("fault", F.lit(UNEXPLAINED_FAULT))
        unexplained = unexplained.withField("suggested", F.lit(None).cast("double"))
        findings[name] = F.when(systolic < diastolic, unexplained).otherwise(
            findings[name]
        )
    unpivoted = stack_values(with_findings, ["row_pos"], findings, "measure", "finding")
    return drop_missing(unpivoted, ["finding"]).select(
        "row_pos", "measure", "finding.*"
    )


def impute_measurements(prepared: DataFrame) -> DataFrame:
    """Impute missing and implausible measurements so that no record violates a plausibility rule.

    Swapped pressures are reordered. Other invalid values get the median for their age band and
    gender, falling back to the overall median, then null. If that would put systolic below diastolic,
    the imputed pressure is offset from the other by the difference between their medians. `imputed`
    lists every changed column.
    """
    with_age_bin = prepared.withColumn("age_bin", age_bin())
    # Also assign each value to an overall cohort to compute the fallback medians.
    overall_cohort = F.struct(*(F.lit(ALL).alias(name) for name in COHORT_DOMAINS))
    valid_values = {name: valid_value(name) for name in MEASUREMENT_COLUMNS}
    unpivoted = stack_values(
        with_age_bin, list(COHORT_DOMAINS), valid_values, "measure", "value"
    ).select(
        "measure", "value", F.inline(F.array(F.struct(*COHORT_DOMAINS), overall_cohort))
    )
    medians = materialize(
        compute_exact_summary(unpivoted, [*COHORT_DOMAINS, "measure"], "value")
        .groupBy(*COHORT_DOMAINS)
        .pivot("measure", list(MEASUREMENT_COLUMNS))
        .max("median")
    )
    overall_medians = medians.filter(F.col("age_bin") == ALL).first() or dict.fromkeys(
        MEASUREMENT_COLUMNS
    )
    cohort_medians = medians.select(
        *COHORT_DOMAINS, F.struct(*MEASUREMENT_COLUMNS).alias("_median")
    )
    fill_values = {
        name: F.ifnull(F.col("_median")[name], F.lit(overall_medians[name]))
        for name in valid_values
    }

    filled = {
        name: F.ifnull(value, fill_values[name]) for name, value in valid_values.items()
    }
    changed = {
        name: ~F.col(name).eqNullSafe(F.col("_recorded")[name]) for name in valid_values
    }
    return (
        join_totals(with_age_bin, cohort_medians, COHORT_DOMAINS)
        .withColumns(
            {"_recorded": F.struct(*MEASUREMENT_COLUMNS), **reordered_pressures()}
        )
        .withColumns(
            filled
            | _enforce_pressure_order(
                filled, fill_values["ap_hi"] - fill_values["ap_lo"]
            )
        )
        .select(
            *map(quoted, prepared.columns),
            join_matching_names(changed).alias("imputed"),
        )
    )


def _enforce_pressure_order(
    filled: dict[str, Column], pulse_pressure: Column
) -> dict[str, Column]:
    """Return both pressures, adjusting the imputed one if systolic is below diastolic."""
    systolic = filled["ap_hi"]
    diastolic = filled["ap_lo"]
    pulse_pressure = F.greatest(pulse_pressure, F.lit(0))
    adjusted_systolic = F.least(
        diastolic + pulse_pressure, F.lit(PLAUSIBLE_RANGES["ap_hi"].high)
    )
    adjusted_diastolic = F.greatest(
        systolic - pulse_pressure, F.lit(PLAUSIBLE_RANGES["ap_lo"].low)
    )
    has_valid_systolic = valid_value("ap_hi").isNotNull()
    return {
        "ap_hi": F.when(
            (systolic < diastolic) & ~has_valid_systolic, adjusted_systolic
        ).otherwise(systolic),
        "ap_lo": F.when(
            (systolic < diastolic) & has_valid_systolic, adjusted_diastolic
        ).otherwise(diastolic),
    }


def _finding(name: str) -> Column:
    value = F.col(name).cast("double")
    limits = PLAUSIBLE_RANGES[name]

    def build_finding(fault: str, suggested: Column) -> Column:
        fields = {
            "value": value,
            "fault": F.lit(fault),
            "suggested": suggested.cast("double"),
        }
        return F.struct(*alias_columns(fields))

    finding = F.when(value.isNull(), None)
    if name in PAIRED_PRESSURE_COLUMN:
        finding = finding.when(
            pressures_swapped(),
            build_finding("swapped", F.col(PAIRED_PRESSURE_COLUMN[name])),
        )
    finding = finding.when(limits.contains(value), None)
    for fault, correct in TYPO_CORRECTIONS[name].items():
        finding = finding.when(
            limits.contains(correct(value)), build_finding(fault, correct(value))
        )
    return finding.otherwise(build_finding(UNEXPLAINED_FAULT, F.lit(None)))
