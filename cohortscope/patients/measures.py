"""Distribution statistics for age, height, weight and blood pressure."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cohortscope.functions.bands import Bands
from cohortscope.functions.labels import decode
from cohortscope.functions.numbers import safe_ratio
from cohortscope.operators import correlation
from cohortscope.operators.columns import drop_missing, stack_values
from cohortscope.operators.counts import (
    join_totals,
    count_and_sum,
    with_group_share,
    tally,
)
from cohortscope.operators.grids import fill_declared_groups
from cohortscope.operators.quantiles import compute_exact_summary
from cohortscope.operators.roc import compute_roc_summary
from cohortscope.operators.trimming import TOLERANCE, compute_sigma_clipped_ranges
from cohortscope.patients.variables import (
    COHORT_DOMAINS,
    VALID_CODES,
    age_bin,
    body_mass_index,
    finite_measurements,
    plausible_measures,
    status,
    valid_value,
)
from cohortscope.patients.vocabulary import (
    FLAG_COLUMNS,
    GENDERS,
    MEASUREMENT_COLUMNS,
    PLAUSIBLE_RANGES,
    STATUS_CODES,
)

# World Health Organization body-mass index (BMI) classes.
BMI_CLASSES = Bands(
    (0, 18.5, 25, 30, math.inf), ("underweight", "normal", "overweight", "obese")
)


def measure_summary(prepared: DataFrame) -> DataFrame:
    """Compute mean, spread and exact quartiles per plausible measure, gender and diagnosis."""
    group_keys = ["measure", "gender_label", "status_code"]
    return compute_exact_summary(
        _unpivot_diagnosed_measures(prepared), group_keys, "value"
    )


def compute_measure_histograms(prepared: DataFrame, bin_width: int = 5) -> DataFrame:
    """Compute zero-filled histograms over each measure's plausible range, by diagnosis."""
    lower_bounds = {name: limits.low for name, limits in PLAUSIBLE_RANGES.items()}
    n_bins = {
        name: math.ceil((r.high - r.low) / bin_width)
        for name, r in PLAUSIBLE_RANGES.items()
    }
    # Values equal to the upper bound occur only in closed ranges and go in the last bin.
    bin_exprs = {
        name: F.when(value == PLAUSIBLE_RANGES[name].high, n_bins[name] - 1).otherwise(
            ((value - lower_bounds[name]) / bin_width).cast("int")
        )
        for name, value in plausible_measures().items()
    }
    with_status = prepared.withColumn("status_code", status("cardio"))
    grid = {
        "measure": list(bin_exprs),
        "status_code": STATUS_CODES,
        "bin": range(max(n_bins.values())),
    }
    counts = tally(
        stack_values(with_status, ["status_code"], bin_exprs, "measure", "bin"),
        list(grid),
    )
    measure = F.col("measure")
    bin_index = F.col("bin")
    filled_counts = fill_declared_groups(counts, grid).filter(
        bin_index < decode(measure, n_bins)
    )
    bin_start = (decode(measure, lower_bounds) + bin_index * bin_width).alias(
        "bin_start"
    )
    shares = with_group_share(filled_counts, ["measure", "status_code"])
    return shares.select("measure", "status_code", bin_start, "count", "perc")


def predictor_roc(prepared: DataFrame) -> DataFrame:
    """Compute each plausible measure's ROC summary and best threshold for predicting heart disease."""
    return compute_roc_summary(
        _unpivot_diagnosed_measures(prepared), ["measure"], "value", "status_code"
    )


def correlation_matrix(prepared: DataFrame) -> DataFrame:
    """Compute pairwise correlations of the twelve variables over rows where both are valid."""
    variables = {name: valid_value(name) for name in (*VALID_CODES, *FLAG_COLUMNS)}
    for name, limits in PLAUSIBLE_RANGES.items():
        variables[name] = valid_value(name) - (limits.low + limits.high) // 2
    integer_columns = [
        field.name
        for field in prepared.schema
        if isinstance(field.dataType, IntegralType)
    ]
    return correlation.correlation_matrix(
        prepared, variables, [*integer_columns, *FLAG_COLUMNS]
    )


def bmi_class_rates(prepared: DataFrame) -> DataFrame:
    """Compute the heart-disease rate and mean BMI per BMI class and gender."""
    # Round to six decimals so floating-point error can't push a BMI across a class boundary.
    with_bmi = drop_missing(prepared, ["cardio"]).withColumn(
        "bmi", F.round(body_mass_index(), 6)
    )
    counts = with_bmi.groupBy(
        BMI_CLASSES.position(F.col("bmi")).alias("position"), "gender_label"
    ).agg(*count_and_sum(status("cardio")), F.sum("bmi").alias("bmi_sum"))
    grid = {"position": BMI_CLASSES.positions, "gender_label": GENDERS}
    return fill_declared_groups(counts, grid).select(
        "position",
        BMI_CLASSES.label_at(F.col("position")).alias("bmi_class"),
        "gender_label",
        "n_total",
        F.col("n_sel").alias("n_status"),
        safe_ratio("n_sel", "n_total").alias("proportion"),
        F.try_divide("bmi_sum", "n_total").alias("mean_bmi"),
    )


def cohort_outliers(prepared: DataFrame, iqr_multiplier: float = 3) -> DataFrame:
    """Return measurements more than `iqr_multiplier` IQRs outside their cohort's quartiles."""
    with_age_bin = prepared.withColumn("age_bin", age_bin())
    values = stack_values(
        with_age_bin,
        ["row_pos", *COHORT_DOMAINS],
        finite_measurements(),
        "measure",
        "value",
    )
    group_domains = {**COHORT_DOMAINS, "measure": MEASUREMENT_COLUMNS}
    quartiles = compute_exact_summary(values, list(group_domains), "value").select(
        *group_domains, "q1", "q3"
    )
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = (q3 - q1) * iqr_multiplier
    side = F.when(q1 - margin - value > TOLERANCE, "low").when(
        value - (q3 + margin) > TOLERANCE, "high"
    )
    flagged = join_totals(values, quartiles, group_domains).withColumn("side", side)
    return drop_missing(flagged, ["side"]).select(
        "row_pos", "measure", "value", "side", "q1", "q3"
    )


def suggest_sanity_ranges(prepared: DataFrame, sigmas: float = 4) -> DataFrame:
    """Suggest a plausible range per measurement and gender using sigma clipping."""
    values = stack_values(
        prepared, ["gender_label"], finite_measurements(), "measure", "value"
    )
    group_domains = {"measure": MEASUREMENT_COLUMNS, "gender_label": GENDERS}
    return compute_sigma_clipped_ranges(values, group_domains, "value", sigmas)


def _unpivot_diagnosed_measures(prepared: DataFrame) -> DataFrame:
    diagnosed = drop_missing(prepared, ["cardio"]).withColumn(
        "status_code", status("cardio")
    )
    id_columns = ["gender_label", "status_code"]
    return stack_values(diagnosed, id_columns, plausible_measures(), "measure", "value")
