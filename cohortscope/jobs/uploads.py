"""Jobs that validate, load and inspect files uploaded by sites."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.patients import inspection
from cohortscope.patients import uploads as checks
from cohortscope.patients.vocabulary import PATIENT_COLUMNS, PATIENT_SCHEMA
from cohortscope.runtime import ROWS_PER_TASK, materialize
from cohortscope.sources.csv_documents import parse_standard_csv
from cohortscope.sources.files import MAX_BYTES_PER_BATCH, create_file_stream_reader
from cohortscope.sources.output import TABLE_COLUMN, OutputFolder
from cohortscope.sources.tables import repartition_if_needed


def read_uploads(
    spark: SparkSession, csv_path: str, streaming: bool = False
) -> DataFrame:
    """Read small CSV files as uploads, with the file path as `upload_id` and a null `site_id`."""
    stream_reader = create_file_stream_reader(spark).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    reader = stream_reader if streaming else spark.read
    return reader.text(csv_path, wholetext=True).select(
        F.col("_metadata.file_path").alias("upload_id"),
        F.lit(None).cast("bigint").alias("site_id"),
        F.col("value").alias("csv_text"),
    )


def check_files(spark: SparkSession, csv_path: str) -> DataFrame:
    """Check whether each small CSV file can be prepared, regardless of its column layout."""
    return checks.validate_uploads(read_uploads(spark, csv_path))


def merge_files(spark: SparkSession, csv_path: str, output_dir: str) -> DataFrame:
    """Append small CSV files with varying schemas to one typed table, skipping duplicate files."""
    return merge_uploads(read_uploads(spark, csv_path), output_dir).accumulated(
        "records"
    )


def merge_uploads(uploads: DataFrame, output_dir: str | None = None) -> OutputFolder:
    """Append records from new uploads, deduplicating files by a hash of their site and content.

    One commit appends to four tables: `records` (typed rows), `rejected` (files and their missing
    columns), `quarantine` (malformed lines) and `seen` (digests of processed files).
    """
    output = OutputFolder(uploads.sparkSession, output_dir)
    digest = F.sha2(F.to_json(F.struct("site_id", "csv_text")), 256).alias("digest")
    new_uploads = uploads.groupBy(digest).agg(F.min("upload_id").alias("upload_id"))
    if output.newest() is not None:
        new_uploads = new_uploads.join(
            output.accumulated("seen"), "digest", "left_anti"
        )
    with output.commit() as commit:
        new_ids = commit.write("seen", new_uploads).select("upload_id")
        new_ids = F.broadcast(new_ids) if new_ids.count() <= ROWS_PER_TASK else new_ids
        files = checks.parse_uploads(
            repartition_if_needed(uploads).join(new_ids, "upload_id", "left_semi")
        )
        routed = checks.route_uploads(
            files, F.nullif(checks.missing_required(), F.lit(""))
        )
        commit.write_routed(
            routed.withColumnRenamed("reason", "missing_required").drop("extras"),
            records=["upload_id", "record_no", *PATIENT_COLUMNS],
            rejected=["upload_id", "missing_required"],
            quarantine=["upload_id", "line"],
        )
    return output


def load_standard(uploads: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Load uploads as standard CSV and return all records, with null fields for `malformed` ones.

    Commits `patients` (typed rows), `quarantine` (the full text of malformed records) and `report`
    (loaded and malformed counts per file). All columns are optional.
    """
    key_cols = ["upload_id", "record_no"]
    files = uploads.select("upload_id", "csv_text")
    target_table = F.when(F.col("malformed"), "quarantine").otherwise("patients")
    routed = parse_standard_csv(files, "csv_text", PATIENT_SCHEMA).withColumn(
        TABLE_COLUMN, target_table
    )
    with OutputFolder(uploads.sparkSession, output_dir).commit() as commit:
        patients, quarantine = commit.write_routed(
            routed,
            patients=[*key_cols, *PATIENT_COLUMNS],
            quarantine=[*key_cols, "record"],
        )
        malformed = quarantine.select(*key_cols, F.lit(True).alias("malformed"))
        all_records = malformed.unionByName(
            patients.withColumn("malformed", F.lit(False)), True
        )
        per_file = all_records.unionByName(uploads.select("upload_id"), True).groupBy(
            "upload_id"
        )
        counts = F.count_if(~F.col("malformed")), F.count_if("malformed")
        commit.write(
            "report", per_file.agg(*counts).toDF("upload_id", "n_loaded", "n_malformed")
        )
    return all_records


def load_standard_files(
    spark: SparkSession, csv_path: str, output_dir: str
) -> DataFrame:
    """Load small standard CSV files using per-file headers and quarantine malformed records."""
    return load_standard(read_uploads(spark, csv_path), output_dir)


def inspect_uploads(
    uploads: DataFrame,
    output_dir: str | None = None,
    sections: Iterable[str] = tuple(inspection.SECTIONS),
) -> OutputFolder:
    """Commit the requested per-file sections: any of `profile`, `preview`, `options`, `refused`."""
    output = OutputFolder(uploads.sparkSession, output_dir)
    output.publish(**{name: inspection.SECTIONS[name](uploads) for name in sections})
    return output


def inspect_files(
    spark: SparkSession,
    csv_path: str,
    section: str = "profile",
    output_dir: str | None = None,
) -> DataFrame:
    """Return each small CSV file's profile, preview or options, or list the refused files."""
    if section not in inspection.SECTIONS:
        raise ValueError(
            f"unknown section {section!r}; choose from {list(inspection.SECTIONS)}"
        )
    uploads = read_uploads(spark, csv_path)
    return inspect_uploads(uploads, output_dir, {section, "refused"}).latest(section)


def publish_bp_options(
    uploads: DataFrame, output_dir: str | None = None
) -> OutputFolder:
    """Commit each file's blood-pressure class `options` and files `refused` for invalid codes."""
    output = OutputFolder(uploads.sparkSession, output_dir)
    bp_classes = materialize(checks.extract_bp_classes(checks.parse_uploads(uploads)))
    output.publish(
        options=checks.bp_options(bp_classes),
        refused=checks.summarize_rejected_files(bp_classes),
    )
    return output
