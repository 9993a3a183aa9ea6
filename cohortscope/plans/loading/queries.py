"""Loading, preparation, preview and export of patient records."""

from pyspark.sql import DataFrame, SparkSession

from cohortscope.jobs import dashboard, exports, records
from cohortscope.operators import preview
from cohortscope.plans.inputs import (
    read_patient_export,
    read_prepared_records,
    read_raw_records,
)
from cohortscope.sources.files import compute_fingerprint
from cohortscope.sources.tables import repartition_if_needed, table_path


def load_patient_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV export into a typed table, quarantining malformed lines."""
    return exports.load_patients(read_patient_export(spark, data_dir), output_dir)


def malformed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the export's malformed lines so that the sender can correct them."""
    return read_patient_export(spark, data_dir).malformed_lines()


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the CSV export from all of its values."""
    return read_patient_export(spark, data_dir).column_types()


def csv_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the CSV export with inferred types, prepare it and report its quality."""
    return exports.report_quality(read_patient_export(spark, data_dir), output_dir)


def cardio_rate_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heart-disease rate by age band and gender directly from the CSV export."""
    return exports.cardio_rate(read_patient_export(spark, data_dir))


def publish_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the data for every dashboard section and return the four default charts."""
    fingerprint = compute_fingerprint(spark, table_path(data_dir, "patient_lines"))
    return dashboard.publish_dashboard(
        read_patient_export(spark, data_dir), output_dir, fingerprint
    )


def prepare_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the records with clipped flags, age in years and readable labels."""
    return records.write_prepared(read_raw_records(spark, data_dir), output_dir)


def preview_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 200 prepared records in file order, ten per page."""
    return preview.preview_pages(
        read_prepared_records(spark, data_dir).drop("received_ts"), "row_pos"
    )


def export_json_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the prepared records as JSON Lines with explicit nulls."""
    return records.export_json(
        repartition_if_needed(read_raw_records(spark, data_dir)), output_dir
    )
