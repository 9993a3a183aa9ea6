"""Incremental queries. Rerunning one with the same `output_dir` processes any new data."""

from pyspark.sql import DataFrame, SparkSession

from cohortscope.jobs.monthly import MonthlyRates
from cohortscope.jobs.registry import PatientRegistry
from cohortscope.plans.inputs import read_prepared_records, read_raw_records
from cohortscope.sources.csv_export import to_numbered_lines
from cohortscope.sources.tables import read_table, stream_table, table_path
from cohortscope.streaming.current_status import CurrentStatusJob
from cohortscope.streaming.distinct import DeduplicationJob
from cohortscope.streaming.ingest import CsvIngestJob, UploadIngestJob
from cohortscope.streaming.monitors import DailyQualityMonitor, RateByAgeMonitor
from cohortscope.streaming.risk import CardioRiskJob


def upsert_patient_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store one record per patient, then merge in the change feed of corrections and deletions."""
    registry = PatientRegistry(spark, output_dir)
    registry.initialize(read_raw_records(spark, data_dir))
    registry.merge(read_table(spark, data_dir, "patient_updates"))
    return registry.patients()


def refresh_monthly_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Incrementally refresh the stored monthly heart-disease rates, one batch at a time."""
    monthly_rates = MonthlyRates(spark, output_dir)
    monthly_rates.catch_up(table_path(data_dir, "patient_records"), n_batches)
    return monthly_rates.rates()


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV export as a stream, accounting for every line of each file."""
    lines = to_numbered_lines(stream_table(spark, data_dir, "patient_lines"))
    return CsvIngestJob(spark, output_dir).catch_up(lines)


def stream_rate_by_age(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the heart-disease rate by age band and gender from the record stream."""
    return RateByAgeMonitor(spark, output_dir).catch_up(
        stream_table(spark, data_dir, "patient_records")
    )


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count late, incomplete and implausible records per exam day as they stream in."""
    records = stream_table(spark, data_dir, "patient_records")
    return DailyQualityMonitor(spark, output_dir).catch_up(records)


def stream_distinct_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the coded registry stream, regardless of the delay between duplicates."""
    records = stream_table(spark, data_dir, "coded_records")
    return DeduplicationJob(spark, output_dir).catch_up(records)


def stream_current_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count current patients by diagnosis and gender from a stream of out-of-order updates."""
    updates = stream_table(spark, data_dir, "patient_updates")
    return CurrentStatusJob(spark, output_dir).catch_up(updates)


def stream_upload_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and prepare incoming files using their own headers, preserving extra columns."""
    return UploadIngestJob(spark, output_dir).catch_up(
        stream_table(spark, data_dir, "site_uploads")
    )


def stream_cardio_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh each current patient's predicted risk from the update stream."""
    job = CardioRiskJob(spark, read_prepared_records(spark, data_dir), output_dir)
    return job.catch_up(stream_table(spark, data_dir, "patient_updates"))
