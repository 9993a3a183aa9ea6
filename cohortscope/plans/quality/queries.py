"""Data quality checks and cleaning for patient records."""

from pyspark.sql import DataFrame, SparkSession

from cohortscope.jobs import records
from cohortscope.operators import profile
from cohortscope.patients import cleaning, histories, measures, quality, repairs
from cohortscope.patients.vocabulary import LOADER_COLUMNS, MEASUREMENT_COLUMNS
from cohortscope.plans.inputs import read_prepared_records, read_raw_records
from cohortscope.sources.tables import read_table


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the prepared records: data type, present and missing value counts."""
    return profile.column_profile(
        read_prepared_records(spark, data_dir).drop(*LOADER_COLUMNS)
    )


def sanity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that fail each plausibility check on blood pressure, height and weight."""
    return quality.sanity_report(read_raw_records(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the prepared table's shape, missing values, duplicates and violations."""
    return quality.quality_report(read_prepared_records(spark, data_dir))


def recode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that preparation clips, cannot parse or cannot map to a label or band."""
    return quality.audit_recoded_columns(read_raw_records(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing-value patterns across columns and the heart-disease rate for each."""
    return quality.missing_patterns(read_prepared_records(spark, data_dir))


def configured_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each range check configured by data stewards in `range_rules`."""
    rules = read_table(spark, data_dir, "range_rules")
    return quality.configured_rule_violations(read_raw_records(spark, data_dir), rules)


def bp_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the recorded blood-pressure class with the one derived from the readings."""
    return quality.compute_bp_label_agreement(read_raw_records(spark, data_dir))


def cohort_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier measurements within each age band and gender."""
    return measures.cohort_outliers(read_prepared_records(spark, data_dir))


def suggest_sanity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive plausible ranges from the data for comparison with the fixed ranges."""
    return measures.suggest_sanity_ranges(read_prepared_records(spark, data_dir))


def monthly_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly distribution drift in the coded columns to detect encoding changes."""
    return histories.monthly_category_drift(read_raw_records(spark, data_dir))


def quarantine_invalid_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write plausible records and quarantine the rest, listing each record's failed checks."""
    routed_df = records.quarantine_implausible(
        read_raw_records(spark, data_dir), output_dir
    )
    return routed_df.select("row_pos", "id", "broken_rules", "destination")


def suggest_measure_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely data-entry error and corrected value for each implausible measurement."""
    return repairs.suggest_repairs(read_prepared_records(spark, data_dir))


def impute_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and implausible measurements with the median of the patient's cohort."""
    imputed_df = repairs.impute_measurements(read_prepared_records(spark, data_dir))
    return imputed_df.select("row_pos", *MEASUREMENT_COLUMNS, "imputed")


def drop_duplicate_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated records, keeping the first of each, and return their occurrence counts."""
    deduplicated_df = records.write_distinct(
        read_raw_records(spark, data_dir), output_dir
    )
    return deduplicated_df.select("row_pos", "id", "n_copies")


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with conflicting values for each duplicate id."""
    return cleaning.find_duplicate_id_conflicts(read_raw_records(spark, data_dir))


def link_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve patient identities by linking ids that share an exam."""
    return histories.link_duplicate_ids(read_raw_records(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and patients remaining after each cleaning stage."""
    return cleaning.build_cleaning_funnel(read_raw_records(spark, data_dir))


def clean_versus_raw_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate and implausible records affect each cohort's heart-disease rate."""
    return cleaning.compare_clean_and_raw_rates(read_raw_records(spark, data_dir))
