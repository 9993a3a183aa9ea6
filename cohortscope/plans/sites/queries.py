"""Comparisons across sites and between the registries and the questionnaire."""

from pyspark.sql import DataFrame, SparkSession

from cohortscope.patients import encodings, sites
from cohortscope.plans.inputs import read_prepared_records, read_raw_records
from cohortscope.sources.tables import read_table

SOURCE_ENCODINGS = {
    "patient_records": encodings.REGISTRY_ENCODING,
    "coded_records": encodings.REGISTRY_ENCODING,
    "survey_records": encodings.QUESTIONNAIRE_ENCODING,
}


def site_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each site's data quality and rank the sites within each district, worst first."""
    sites_df = read_table(spark, data_dir, "sites")
    return sites.site_quality_scorecard(read_raw_records(spark, data_dir), sites_df)


def site_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-site and overall heart-disease rates by age band and gender."""
    return sites.compute_site_rate_by_age(read_prepared_records(spark, data_dir))


def site_bp_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's records by blood-pressure severity, combining spelling variants."""
    sites_df = read_table(spark, data_dir, "sites")
    return sites.site_bp_distribution(read_raw_records(spark, data_dir), sites_df)


def site_digit_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites that round blood pressure to the nearest ten, which can misclassify patients."""
    return sites.compute_site_digit_preference(read_raw_records(spark, data_dir))


def standardized_site_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's observed cases with those expected from its age and gender mix."""
    return sites.compute_standardized_site_rates(read_prepared_records(spark, data_dir))


def pooled_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flag's rate by age band and gender, per source and pooled across all three."""
    sources = {
        name: (read_table(spark, data_dir, name), encoding)
        for name, encoding in SOURCE_ENCODINGS.items()
    }
    return encodings.compute_pooled_rate_by_age(sources)


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate registry and questionnaire values for the same patients."""
    return encodings.reconcile_sources(
        registry=_read_harmonized(spark, data_dir, "patient_records"),
        questionnaire=_read_harmonized(spark, data_dir, "survey_records"),
    )


def survey_raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rake the questionnaire to the registry's marginals so that their rates are comparable."""
    return encodings.compute_questionnaire_weights(
        questionnaire=_read_harmonized(spark, data_dir, "survey_records"),
        registry=_read_harmonized(spark, data_dir, "patient_records"),
    )


def _read_harmonized(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return encodings.harmonize(
        read_table(spark, data_dir, name), SOURCE_ENCODINGS[name]
    )
