"""Descriptive analysis of patients and their risk factors."""

from pyspark.sql import DataFrame, SparkSession

from cohortscope.jobs import records
from cohortscope.patients import histories, measures, risk_factors
from cohortscope.plans.inputs import read_prepared_records, read_raw_records


def cohort_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cube of record, patient and case counts by age, gender and levels, with subtotals."""
    return records.write_cohort_cube(read_raw_records(spark, data_dir), output_dir)


def bmi_class_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heart-disease rate by BMI class and gender."""
    return measures.bmi_class_rates(read_prepared_records(spark, data_dir))


def bp_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blood-pressure class transitions between each patient's consecutive exams."""
    return histories.bp_transitions(read_raw_records(spark, data_dir))


def cardio_onset_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heart-disease-free survival curve for each cohort."""
    return histories.compute_onset_curves(read_prepared_records(spark, data_dir))


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each measure by gender and diagnosis, with exact quartiles."""
    return measures.measure_summary(read_prepared_records(spark, data_dir))


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's histogram for patients with and without heart disease."""
    return measures.compute_measure_histograms(read_prepared_records(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations over the records in which both variables are valid."""
    return measures.correlation_matrix(read_prepared_records(spark, data_dir))


def predictor_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ROC analysis on each measure as a heart-disease predictor and find its best threshold."""
    return measures.predictor_roc(read_prepared_records(spark, data_dir))


def gender_gap_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gender gap for each flag and age band, with its confidence interval."""
    return risk_factors.compute_gender_gap_by_age(
        read_prepared_records(spark, data_dir)
    )


def risk_factor_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each risk factor's odds ratio, crude and adjusted for age band and gender."""
    return risk_factors.compute_risk_factor_odds(read_prepared_records(spark, data_dir))


def risk_factor_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the prevalence and case-rate increase for each combination of risk factors."""
    return risk_factors.summarize_risk_factor_combinations(
        read_prepared_records(spark, data_dir)
    )
