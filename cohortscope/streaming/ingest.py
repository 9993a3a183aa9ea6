"""Streaming CSV ingestion jobs."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.numbers import total
from cohortscope.patients import uploads
from cohortscope.patients.prepare import prepare_patients
from cohortscope.patients.quality import is_implausible
from cohortscope.patients.variables import status
from cohortscope.patients.vocabulary import (
    PATIENT_HEADER,
    PATIENT_SCHEMA,
    PREPARED_COLUMNS,
    REQUIRED_COLUMNS,
)
from cohortscope.runtime import create_small_dataframe
from cohortscope.sources.csv_export import (
    FILE_NAME_COLUMN,
    ORIGIN_COLUMN,
    read_file_lines,
    collect_first_lines,
    header_layout,
    route_lines,
)
from cohortscope.sources.files import escape_glob
from cohortscope.sources.output import Commit
from cohortscope.sources.tables import repartition_if_needed
from cohortscope.streaming.base import StreamJob

LEDGER_COUNT_COLUMNS = (
    "n_lines",
    "n_skipped",
    "n_quarantined",
    "n_loaded",
    "n_invalid",
    "n_cases",
)


class CsvIngestJob(StreamJob):
    """Appends prepared `records`, a `quarantine` of malformed lines, and per-file `ledger` counts.

    The stream comes from `to_numbered_lines`. Lines may arrive in any order, so all must match the
    given header. The ledger is computed from the written tables and committed atomically with them.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        header: str = PATIENT_HEADER,
    ) -> None:
        super().__init__(spark, output_dir)
        self.header = header

    def laid_out(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's lines with a `layout` column derived from the header."""
        return repartition_if_needed(batch_df).withColumn(
            "layout", _patient_layout(F.lit(self.header))
        )

    def publish(self, batch_df: DataFrame, commit: Commit) -> None:
        """Parse each line once, route it to its target table, and count it in the ledger."""
        lines_df = self.laid_out(batch_df)
        origin_cols = lines_df.schema[ORIGIN_COLUMN].dataType.names
        records_df, quarantine_df, skipped_df = commit.write_routed(
            prepare_patients(route_lines(lines_df, PATIENT_SCHEMA)),
            records=[*origin_cols, *PREPARED_COLUMNS],
            quarantine=[*origin_cols, "line"],
            skipped=origin_cols,
        )
        one = F.lit(1)
        count_dfs = [
            skipped_df.select("file_name", one.alias("n_skipped")),
            quarantine_df.select("file_name", one.alias("n_quarantined")),
            records_df.select(
                "file_name",
                one.alias("n_loaded"),
                is_implausible(records_df).cast("int").alias("n_invalid"),
                status("cardio").alias("n_cases"),
            ),
        ]
        ledger_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
        )
        commit.write(
            "ledger", _sum_counts_by_file(ledger_df.withColumn("n_lines", one))
        )

    def result(self) -> DataFrame:
        """Return ingestion counts per file across all committed batches."""
        return _sum_counts_by_file(self.output.accumulated("ledger"))


class FileIngestJob(CsvIngestJob):
    """Ingests CSV files of any size from `stream_file_paths`, using each file's own header.

    Columns are matched by name; missing ones are null and extra ones are dropped. If a header is
    malformed or lacks a required column, all of that file's data lines are quarantined.
    """

    def laid_out(self, batch_df: DataFrame) -> DataFrame:
        """Read the batch's files with their layouts. The per-batch file limit bounds the broadcast."""
        spark = self.output.spark
        paths = [escape_glob(row.path) for row in batch_df.collect()]
        first_lines = collect_first_lines(spark, paths, FILE_NAME_COLUMN, "line")
        headers_df = create_small_dataframe(
            spark, first_lines, "file string, header string"
        )
        layouts_df = F.broadcast(
            headers_df.withColumn("layout", _patient_layout(F.col("header")))
        )
        return read_file_lines(spark, paths).join(
            layouts_df, F.col(FILE_NAME_COLUMN) == F.col("file"), "left"
        )


class UploadIngestJob(StreamJob):
    """Ingests small CSV files streamed as `upload_id` and `csv_text`, using each file's own header.

    Appends prepared `records` with their `extras`, `rejected` files with the rejection reason, and a
    `quarantine` of malformed lines from accepted files. Repeated uploads are not deduplicated.
    """

    def publish(self, batch_df: DataFrame, commit: Commit) -> None:
        """Parse each file once and route its contents to the three output tables."""
        routed_df = uploads.route_uploads(
            uploads.parse_uploads(repartition_if_needed(batch_df)),
            uploads.rejection_reason(),
        )
        commit.write_routed(
            prepare_patients(routed_df),
            records=["upload_id", "record_no", *PREPARED_COLUMNS, "extras"],
            rejected=["upload_id", "reason"],
            quarantine=["upload_id", "line"],
        )

    def result(self) -> DataFrame:
        """Return all records committed so far."""
        return self.output.accumulated("records")


def _patient_layout(header: Column) -> Column:
    return header_layout(header, PATIENT_SCHEMA.names, REQUIRED_COLUMNS)


def _sum_counts_by_file(ledger_df: DataFrame) -> DataFrame:
    return ledger_df.groupBy("file_name").agg(
        *(total(name).alias(name) for name in LEDGER_COUNT_COLUMNS)
    )
