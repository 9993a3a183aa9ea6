"""Comparisons of heart disease and its risk factors across patient cohorts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.expressions import all_of, alias_columns
from cohortscope.functions.labels import join_matching_names
from cohortscope.functions.numbers import safe_ratio, total
from cohortscope.operators.columns import drop_missing
from cohortscope.operators.counts import group_counts, tally
from cohortscope.operators.cube import Dimension, cube_with_distinct
from cohortscope.operators.grids import fill_declared_groups
from cohortscope.patients.variables import COHORT_DOMAINS, age_bin, status, valid_value
from cohortscope.patients.vocabulary import (
    AGE_BANDS,
    FLAG_COLUMNS,
    GENDER_LABELS,
    GENDERS,
    LEVELS,
)

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96


def risk_factor_indicators() -> dict[str, Column]:
    """Return a boolean expression per risk factor for prepared records, null where unknown."""
    return {
        "smoke": status("smoke") == 1,
        "alco": status("alco") == 1,
        "inactive": status("active") == 0,
        "high_chol": valid_value("cholesterol") > 1,
        "high_gluc": valid_value("gluc") > 1,
    }


def compute_gender_gap_by_age(prepared: DataFrame) -> DataFrame:
    """Compute the male minus female proportion per flag and age band, with a 95% Wald interval."""
    flags = {name: status(name) for name in FLAG_COLUMNS}
    flag_counts = tally(
        prepared, [age_bin().alias("age_bin"), "gender_label", *alias_columns(flags)]
    )
    unpivoted = flag_counts.unpivot(
        [*COHORT_DOMAINS, "count"], list(flags), "metric", "status"
    )
    agg_exprs = {}
    for name, code in (("female", 1), ("male", 2)):
        gender_count = F.when(
            F.col("gender_label") == GENDER_LABELS[code], F.col("count")
        )
        agg_exprs[f"n_{name}"] = F.sum(gender_count)
        agg_exprs[f"positive_{name}"] = F.sum(gender_count * F.col("status"))
    counts = (
        drop_missing(unpivoted, ["status"])
        .groupBy("metric", "age_bin")
        .agg(*alias_columns(agg_exprs))
    )
    n_female = F.nullifzero("n_female")
    n_male = F.nullifzero("n_male")
    p_female = F.col("positive_female") / n_female
    p_male = F.col("positive_male") / n_male
    variance = p_female * (1 - p_female) / n_female + p_male * (1 - p_male) / n_male
    gap = F.col("gap")
    margin = F.col("std_error") * Z_95
    return (
        fill_declared_groups(
            counts, {"metric": FLAG_COLUMNS, "age_bin": AGE_BANDS.labels}
        )
        .withColumns({"gap": p_male - p_female, "std_error": F.sqrt(variance)})
        .withColumns({"ci_low": gap - margin, "ci_high": gap + margin})
        .drop("positive_female", "positive_male")
    )


def compute_risk_factor_odds(prepared: DataFrame) -> DataFrame:
    """Compute each factor's risk ratio, odds ratio and cohort-stratified Mantel-Haenszel odds ratio."""
    factors = risk_factor_indicators()
    with_factors = prepared.withColumns(
        {"age_bin": age_bin(), "is_case": status("cardio") == 1, **factors}
    )
    counts = tally(
        drop_missing(with_factors, [*COHORT_DOMAINS, "is_case"]),
        [*COHORT_DOMAINS, "is_case", *factors],
    )
    unpivoted = counts.unpivot(
        [*COHORT_DOMAINS, "is_case", "count"], list(factors), "factor", "exposed"
    )
    exposed = F.col("exposed")
    is_case = F.col("is_case")
    contingency_cells = {
        "exposed_cases": exposed & is_case,
        "exposed_controls": exposed & ~is_case,
        "unexposed_cases": ~exposed & is_case,
        "unexposed_controls": ~exposed & ~is_case,
    }
    strata = unpivoted.groupBy("factor", *COHORT_DOMAINS).agg(
        *(
            total(F.when(condition, F.col("count"))).alias(name)
            for name, condition in contingency_cells.items()
        )
    )
    a, b, c, d = (F.col(name).cast("double") for name in contingency_cells)
    pooled = strata.groupBy("factor").agg(
        *(F.sum(name).alias(name) for name in contingency_cells),
        F.sum(F.try_divide(a * d, a + b + c + d)).alias("concordant"),
        F.sum(F.try_divide(b * c, a + b + c + d)).alias("discordant"),
    )
    return fill_declared_groups(pooled, {"factor": list(factors)}).select(
        "factor",
        *contingency_cells,
        F.try_divide(F.try_divide(a, a + b), F.try_divide(c, c + d)).alias(
            "risk_ratio"
        ),
        F.try_divide(a * d, b * c).alias("odds_ratio"),
        F.try_divide("concordant", "discordant").alias("adjusted_odds_ratio"),
    )


def summarize_risk_factor_combinations(prepared: DataFrame) -> DataFrame:
    """Compute support, heart-disease rate and lift for every observed risk-factor itemset."""
    factors = risk_factor_indicators()
    with_factors = prepared.withColumns({"case": status("cardio"), **factors})
    # In the cube, a factor is true if it is in the itemset and null if it is rolled up.
    itemsets = (
        group_counts(with_factors, ["case", *factors])
        .cube(*factors)
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.col("count") * F.col("case")).alias("n_cases"),
        )
        .filter(all_of(~F.col(name).eqNullSafe(False) for name in factors))
    )
    # The empty itemset holds the grand totals. The unpartitioned window has at most 32 rows, one per itemset.
    total_rows, total_cases = (
        F.max(name).over(Window.partitionBy()) for name in ("n_rows", "n_cases")
    )
    case_rate = F.col("n_cases") / F.col("n_rows")
    return itemsets.select(
        join_matching_names({name: F.col(name) for name in factors}, "+").alias(
            "factors"
        ),
        F.array_size(F.array_compact(F.array(*factors))).alias("n_factors"),
        "n_rows",
        "n_cases",
        (F.col("n_rows") / total_rows).alias("support"),
        case_rate.alias("case_rate"),
        F.try_divide(case_rate, total_cases / total_rows).alias("lift"),
    ).filter(F.col("n_factors") > 0)


def cohort_cube(prepared: DataFrame) -> DataFrame:
    """Count records, patients and cases by age, gender, cholesterol and glucose, with all subtotals."""
    dimensions = {
        "age_bin": Dimension(AGE_BANDS.position(F.col("age_years")), AGE_BANDS.labels),
        "gender_label": Dimension(valid_value("gender").cast("int"), GENDERS),
        "chol_label": Dimension(valid_value("cholesterol").cast("int"), LEVELS),
        "gluc_label": Dimension(valid_value("gluc").cast("int"), LEVELS),
    }
    agg_exprs = {
        "n_records": F.count("*"),
        "n_total": F.count("cardio"),
        "n_status": F.sum(status("cardio")),
    }
    return cube_with_distinct(
        prepared, dimensions, "id", "n_patients", agg_exprs
    ).select(
        *dimensions,
        "n_records",
        "n_patients",
        "n_total",
        "n_status",
        safe_ratio("n_status", "n_total").alias("proportion"),
    )
