"""Jobs that process a registry's CSV export, each with a path-based entry point."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cohortscope.operators.columns import require_columns
from cohortscope.patients.charts import Charts
from cohortscope.patients.prepare import (
    age_in_years,
    clean_values,
    decode_gender,
    prepare_patients,
)
from cohortscope.patients.quality import quality_report
from cohortscope.patients.vocabulary import PATIENT_SCHEMA, REQUIRED_COLUMNS
from cohortscope.runtime import materialize
from cohortscope.sources.csv_export import CsvExport, warn_malformed_lines
from cohortscope.sources.output import TABLE_COLUMN, OutputFolder

_RATE_SCHEMA = StructType(
    [StructField(name, DoubleType()) for name in ("age", "gender", "cardio")]
)


def load_patients(export: CsvExport, output_dir: str | None = None) -> DataFrame:
    """Commit and return the typed `patients` table, routing malformed lines to `quarantine`.

    Missing optional columns are filled with null, and extra columns are appended as strings.
    Both tables are fully overwritten in a single pass, so reruns are idempotent.
    """
    require_columns(export.names, REQUIRED_COLUMNS)
    routed = export.routed(PATIENT_SCHEMA, "patients")
    quarantine_cols = export.quarantine_columns
    patient_cols = [
        name for name in routed.columns if name not in (TABLE_COLUMN, *quarantine_cols)
    ]
    with OutputFolder(routed.sparkSession, output_dir).commit() as commit:
        output_rows = routed.filter(F.col(TABLE_COLUMN) != "skipped")
        return commit.write_routed(
            output_rows, patients=patient_cols, quarantine=quarantine_cols
        )[0]


def load_patient_files(
    spark: SparkSession, csv_path: str, output_dir: str, standard: bool = False
) -> DataFrame:
    """Load CSV files into a typed patient table and quarantine malformed lines."""
    return load_patients(
        CsvExport.from_files(spark, csv_path, standard=standard), output_dir
    )


def report_quality(export: CsvExport, output_dir: str | None = None) -> DataFrame:
    """Infer the schema, prepare the records, then commit and return their `quality` report.

    Lines excluded from the report are counted in `malformed`.
    """
    require_columns(export.names, REQUIRED_COLUMNS)
    spark = export.lines.sparkSession
    inferred = export.infer()
    report = quality_report(prepare_patients(export.records(inferred.schema)))
    with OutputFolder(spark, output_dir).commit() as commit:
        return commit.write_all(quality=report, malformed=inferred.malformed(spark))[0]


def report_file_quality(
    spark: SparkSession, csv_path: str, output_dir: str, standard: bool = False
) -> DataFrame:
    """Build a data-quality report for CSV files using an inferred schema."""
    return report_quality(
        CsvExport.from_files(spark, csv_path, standard=standard), output_dir
    )


def cardio_rate(export: CsvExport, observation: Observation | None = None) -> DataFrame:
    """Compute the heart-disease rate by age band and gender in one pass over three columns."""
    records = clean_values(
        export.records(_RATE_SCHEMA, observation=observation)
    ).withColumns(
        {
            "age_years": age_in_years(F.col("age")),
            "gender_label": decode_gender(F.col("gender")),
        }
    )
    return Charts(records).status_rate_by_age("cardio", 1).drop("metric", "status_code")


def cardio_rate_from_files(
    spark: SparkSession, csv_path: str, standard: bool = False
) -> DataFrame:
    """Compute the heart-disease rate by age band and gender from CSV files.

    Malformed lines are counted in the same pass and reported in a warning.
    """
    export = CsvExport.from_files(spark, csv_path, standard=standard)
    observation = Observation()
    rates = materialize(cardio_rate(export, observation))
    # Spark optimizes away the plan of an empty result, which also drops the observed metric.
    n_malformed = (
        export.malformed_lines().count()
        if rates.isEmpty()
        else observation.get["n_malformed"]
    )
    warn_malformed_lines(n_malformed)
    return rates
