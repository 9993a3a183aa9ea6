"""Queries that validate and load the CSV files that sites upload."""

from pyspark.sql import DataFrame, SparkSession

from cohortscope.jobs import uploads as jobs
from cohortscope.patients import uploads
from cohortscope.plans.inputs import site_uploads
from cohortscope.sources.tables import read_table


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file can be prepared, with its shape, malformed lines and duplicates."""
    return uploads.validate_uploads(site_uploads(spark, data_dir))


def sanity_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sanity checks on each file, reporting where required columns are missing."""
    return uploads.build_upload_sanity_report(site_uploads(spark, data_dir))


def upload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's schema drift: missing, extra, duplicate, empty and mistyped columns."""
    return uploads.upload_schema_drift(site_uploads(spark, data_dir))


def upload_bp_options(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each file's blood-pressure classes in order, as codes or as labels."""
    return jobs.publish_bp_options(site_uploads(spark, data_dir), output_dir).latest(
        "options"
    )


def refused_bp_code_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files rejected for non-integer blood-pressure codes, which yield no options."""
    files = uploads.parse_uploads(site_uploads(spark, data_dir))
    return uploads.summarize_rejected_files(uploads.extract_bp_classes(files))


def merge_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each file's records once to a single typed table, regardless of column layout."""
    files = read_table(spark, data_dir, "site_uploads")
    return jobs.merge_uploads(files, output_dir).accumulated("records")


def load_standard_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the files as standard CSV, which allows multiline fields and unescaped quotes."""
    return jobs.load_standard(site_uploads(spark, data_dir), output_dir)


def inspect_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each file's columns, regardless of schema, and write its preview and options."""
    return jobs.inspect_uploads(site_uploads(spark, data_dir), output_dir).latest(
        "profile"
    )
