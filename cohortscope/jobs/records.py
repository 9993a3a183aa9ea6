"""Jobs that transform and write patient records. Reruns overwrite the output and never append."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.patients.cleaning import first_records, route_records
from cohortscope.patients.prepare import prepare_patients
from cohortscope.patients.risk_factors import cohort_cube
from cohortscope.runtime import limit_task_size
from cohortscope.sources.json_lines import to_json_records
from cohortscope.sources.output import OutputFolder


def write_prepared(records: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Commit and return the `prepared` table."""
    return _write_table("prepared", prepare_patients(records), output_dir)


def write_distinct(records: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Commit and return the deduplicated `distinct` table, keeping first occurrences in full."""
    # Limit task size because each task sorts full rows both before and after the shuffle.
    with limit_task_size(records):
        return _write_table("distinct", first_records(records), output_dir)


def write_cohort_cube(records: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Commit and return the `cube` of cohorts and their subtotals."""
    return _write_table("cube", cohort_cube(prepare_patients(records)), output_dir)


def quarantine_implausible(
    records: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Split the records into `routed/destination=plausible` and `routed/destination=quarantine`.

    One write makes both tables, so every record lands in exactly one. Their union is returned.
    """
    return _write_table(
        "routed", route_records(records), output_dir, partition_by="destination"
    )


def export_json(
    records: DataFrame, output_dir: str | None = None, compression: str = "gzip"
) -> DataFrame:
    """Commit the prepared records to `json` as JSON Lines and return each line with its keys.

    Every line repeats all field names, so the files are compressed unless `compression` is "none".
    """
    spark = records.sparkSession
    lines = to_json_records(prepare_patients(records))
    with OutputFolder(spark, output_dir).commit() as commit:
        lines.write.text(commit.path("json"), compression)
    written = spark.read.text(commit.path("json")).toDF("record")
    keys = F.from_json("record", "row_pos bigint, id bigint")
    return written.select(F.inline(F.array(keys)), "record")


def _write_table(
    table: str, df: DataFrame, output_dir: str | None, partition_by: str | None = None
) -> DataFrame:
    with OutputFolder(df.sparkSession, output_dir).commit() as commit:
        return commit.write(table, df, partition_by)
