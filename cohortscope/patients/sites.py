"""Reports that compare the screening sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.numbers import safe_ratio
from cohortscope.operators import cohorts
from cohortscope.operators.columns import drop_missing, stack_values
from cohortscope.operators.counts import (
    join_totals,
    group_counts,
    group_totals,
    with_group_share,
    tally,
)
from cohortscope.operators.grids import cross_join_domains
from cohortscope.operators.ordering import with_position
from cohortscope.patients.prepare import severity_rank
from cohortscope.patients.quality import is_implausible, is_incomplete
from cohortscope.patients.variables import status, valid_value
from cohortscope.patients.vocabulary import (
    AGE_BANDS,
    BP_CLASS_COLUMN,
    GENDERS,
    SEVERITIES,
)
from cohortscope.runtime import materialize

_SITE_GROUP_KEYS = ("site_id", "gender_label")
_COHORT_GRID = {"position": AGE_BANDS.positions, "gender_label": GENDERS}


def site_quality_scorecard(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute quality metrics for every site in either input, ranked worst first per district."""
    counts = (
        drop_missing(records, ["site_id"])
        .groupBy("site_id")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(is_incomplete(records)).alias("n_incomplete"),
            (
                F.count("*")
                - F.count_distinct("id")
                - F.max(F.isnull("id").cast("int"))
            ).alias("duplicate_ids"),
            F.count_if(is_implausible(records)).alias("n_invalid"),
        )
    )
    scorecards = (
        sites.select("site_id", "site_name", "district")
        .join(counts, "site_id", "full")
        .fillna(0, counts.columns[1:])
        .withColumn("invalid_share", safe_ratio("n_invalid", "n_records"))
    )
    return with_position(
        scorecards, [F.desc("invalid_share")], ["district"], "district_rank"
    )


def compute_site_rate_by_age(prepared: DataFrame) -> DataFrame:
    """Compute per-site and overall heart-disease rates by age band and gender."""
    counts = _count_by_site_and_cohort(prepared)
    rates = cohorts.band_rates(counts, AGE_BANDS, _SITE_GROUP_KEYS)
    return join_totals(rates, _compute_overall_rates(counts), _COHORT_GRID).select(
        "site_id",
        F.col("band").alias("age_bin"),
        "gender_label",
        "n_total",
        F.col("n_sel").alias("n_status"),
        "proportion",
        F.zeroifnull("overall").alias("overall_proportion"),
    )


def compute_standardized_site_rates(prepared: DataFrame) -> DataFrame:
    """Compare observed and expected cases per site using indirect standardization by age and gender."""
    counts = _count_by_site_and_cohort(prepared)
    with_overall_rates = join_totals(
        counts, _compute_overall_rates(counts), _COHORT_GRID
    )
    valid_strata = drop_missing(with_overall_rates, ["site_id", "overall"]).filter(
        F.col("n_total") > 0
    )
    with_expected = valid_strata.withColumn(
        "expected", F.col("n_total") * F.col("overall")
    )
    sum_columns = {"n_total": "n_total", "observed": "n_sel", "expected": "expected"}
    return group_totals(with_expected, ["site_id"], **sum_columns).select(
        "site_id",
        "n_total",
        "observed",
        safe_ratio("observed", "n_total").alias("crude_rate"),
        "expected",
        F.try_divide("observed", "expected").alias("ratio"),
    )


def site_bp_distribution(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Count records by blood-pressure severity for each site in `sites`, normalizing label variants."""
    label_counts = group_counts(records, ["site_id", BP_CLASS_COLUMN])
    severity = severity_rank(F.col(BP_CLASS_COLUMN)).alias("severity")
    counts = tally(label_counts, ["site_id", severity], "count")
    grid = cross_join_domains(
        sites.select("site_id", "site_name"), {"severity": SEVERITIES}
    )
    filled_counts = grid.join(counts, ["site_id", "severity"], "left").fillna(
        0, ["count"]
    )
    return with_group_share(
        filled_counts.select(*grid.columns, "count"), ["site_id"], "total_site"
    )


def compute_site_digit_preference(records: DataFrame) -> DataFrame:
    """Measure terminal digit preference in each site's plausible blood-pressure readings.

    The `score` is `100 * sqrt(chi_squared / (9 * n))`: 0 if all ten digits are equally common, and
    100 if every reading ends in the same digit.
    """
    last_digits = {
        name: valid_value(name).cast("int") % 10 for name in ("ap_hi", "ap_lo")
    }
    readings = stack_values(records, ["site_id"], last_digits, "measure", "digit")
    count, n = F.col("count"), F.sum("count")
    chi_squared_per_reading = F.sum(F.pow(count, 2)) * 10 / F.pow(n, 2) - 1
    return (
        group_counts(readings, readings.columns)
        .groupBy("site_id", "measure")
        .agg(
            n.alias("n"),
            safe_ratio(F.sum(F.when(F.col("digit") == 0, count)), n).alias(
                "share_ending_in_0"
            ),
            (F.sqrt(F.abs(chi_squared_per_reading) / 9) * 100).alias("score"),
        )
    )


def _count_by_site_and_cohort(prepared: DataFrame) -> DataFrame:
    """Count diagnosed records and cases per site and cohort, materialized for reuse by two plans."""
    age_years = F.col("age_years")
    is_case = status("cardio")
    return materialize(
        cohorts.count_by_band(prepared, age_years, AGE_BANDS, _SITE_GROUP_KEYS, is_case)
    )


def _compute_overall_rates(counts: DataFrame) -> DataFrame:
    rate = safe_ratio(F.sum("n_sel"), F.sum("n_total"))
    return counts.groupBy(*_COHORT_GRID).agg(rate.alias("overall"))
