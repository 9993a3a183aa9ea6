"""Readers that load query inputs from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cohortscope.patients.prepare import prepare_patients
from cohortscope.patients.vocabulary import PATIENT_HEADER
from cohortscope.sources.csv_export import CsvExport
from cohortscope.sources.tables import read_table, repartition_if_needed


def read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `patient_records` as stored."""
    return read_table(spark, data_dir, "patient_records")


def read_prepared_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and prepare `patient_records`."""
    return prepare_patients(read_raw_records(spark, data_dir))


def read_prepared_coded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and prepare `coded_records`, the registry with numeric blood-pressure classes."""
    return prepare_patients(read_table(spark, data_dir, "coded_records"))


def read_patient_export(spark: SparkSession, data_dir: str) -> CsvExport:
    """Read the CSV export from the lines stored in `patient_lines`."""
    export = CsvExport.from_table(
        read_table(spark, data_dir, "patient_lines"), PATIENT_HEADER
    )
    return CsvExport(repartition_if_needed(export.lines), export.header)


def site_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `site_uploads`, repartitioning if needed so that parsing uses all cores."""
    return repartition_if_needed(read_table(spark, data_dir, "site_uploads"))
