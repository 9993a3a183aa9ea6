"""Sketch-based estimates for tables where exact aggregation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from cohortscope.jobs import monthly
from cohortscope.operators import sketches
from cohortscope.operators.columns import drop_missing
from cohortscope.patients.vocabulary import MEASUREMENT_COLUMNS
from cohortscope.plans.inputs import read_raw_records

PERCENTILES = (1, 25, 50, 75, 99)
SCREENED_COLUMNS = ("id", "age", "height", "ap_hi", "ap_lo", "site_id")
FREQUENT_VALUE_THRESHOLD = 0.01


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column of the records."""
    return sketches.approx_distinct_profile(read_raw_records(spark, data_dir))


def approx_site_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate measurement percentiles per site to help detect incorrect units."""
    records = drop_missing(read_raw_records(spark, data_dir), ["site_id"])
    return sketches.approx_percentiles(
        records, ["site_id"], MEASUREMENT_COLUMNS, PERCENTILES
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values (1% threshold), such as placeholder ids and rounded blood pressures."""
    records = read_raw_records(spark, data_dir)
    return sketches.approx_frequent_values(
        records, SCREENED_COLUMNS, FREQUENT_VALUE_THRESHOLD
    )


def approx_cohort_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate monthly and cumulative patient counts per age band from stored sketches."""
    stored_sketches = monthly.write_patient_sketches(
        read_raw_records(spark, data_dir), output_dir
    )
    return monthly.estimate_patient_counts(stored_sketches)
