"""Profile, check and compare patient records on Spark."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cohortscope.jobs import dashboard, exports, uploads
from cohortscope.operators.preview import preview_pages
from cohortscope.operators.profile import column_profile
from cohortscope.patients.chart_report import chart_cells
from cohortscope.patients.charts import CATEGORY_COLUMNS, Charts, CategorySelector
from cohortscope.patients.prepare import prepare_patients
from cohortscope.plans.catalog import get_queries
from cohortscope.session import build_session
from cohortscope.sources.csv_export import ORIGIN_COLUMN, CsvExport, scan_csv
from cohortscope.sources.files import stream_file_paths
from cohortscope.sources.output import OutputFolder
from cohortscope.streaming.base import StreamJob
from cohortscope.streaming.ingest import FileIngestJob, UploadIngestJob

# Options added to every command whose handler has a parameter of the same name.
SHARED_OPTIONS = {
    "standard": {
        "action": "store_true",
        "help": "allow quoted line breaks and stray quotes",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, and look this often, as in '1 minute'",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    handler, master, n_rows, save_path = (
        arguments.pop(name) for name in ("run", "master", "rows", "save")
    )
    if handler is None:
        for name, query in sorted(get_queries().items()):
            print(f"{name:30}{_docstring_summary(query)}")
        return
    spark = build_session(master)
    try:
        result = handler(spark, **arguments)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if save_path is not None:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    if "position" in result.columns:
        result = result.orderBy(*result.columns[: result.columns.index("position") + 1])
    result.show(n_rows, truncate=60)


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Run a named query on a directory of Parquet tables."""
    query = get_queries().get(name)
    if query is None:
        raise ValueError(f"unknown query {name!r}; the command 'list' shows them all")
    if output_dir is None:
        return query(spark, data_dir)
    if "output_dir" not in inspect.signature(query).parameters:
        raise ValueError(f"{name} stores nothing; use --save to keep its result")
    return query(spark, data_dir, output_dir)


def counts_by_gender(
    spark: SparkSession, csv_path: str, variable: str, standard: bool
) -> DataFrame:
    """Count a flag (such as cardio) or a category (bp, chol, gluc) by gender in CSV files."""
    charts = Charts(_load_prepared(spark, csv_path, standard))
    if variable in CATEGORY_COLUMNS:
        return charts.category_by_gender(variable)
    return charts.status_by_gender(variable)


def rates_by_age(
    spark: SparkSession, csv_path: str, variable: str, value: str | None, standard: bool
) -> DataFrame:
    """Compute the rate of a flag status or category value by age and gender in CSV files."""
    charts = Charts(_load_prepared(spark, csv_path, standard))
    if variable in CATEGORY_COLUMNS:
        return charts.category_rate_by_age(
            variable, CategorySelector.FIRST if value is None else value
        )
    return charts.status_rate_by_age(variable, 1 if value is None else int(value))


def labelled_chart(
    spark: SparkSession,
    csv_path: str,
    chart: str,
    variable: str,
    labels: bool,
    standard: bool,
) -> DataFrame:
    """Build labelled chart data (by_gender, by_age) for all values of a variable."""
    return chart_cells(
        Charts(_load_prepared(spark, csv_path, standard)), chart, variable, labels
    )


def list_options(
    spark: SparkSession, csv_path: str, variable: str, standard: bool
) -> DataFrame:
    """List the values of a category (bp, chol, gluc) in CSV files and flag the default."""
    return Charts(_load_prepared(spark, csv_path, standard)).options(variable)


def profile_columns(spark: SparkSession, csv_path: str, standard: bool) -> DataFrame:
    """Profile each prepared column of CSV files: data type, present and missing value counts."""
    return column_profile(_load_prepared(spark, csv_path, standard))


def preview_records(spark: SparkSession, csv_path: str, standard: bool) -> DataFrame:
    """Preview the first 200 prepared records of CSV files in file order, ten per page."""
    records = CsvExport.from_files(spark, csv_path, standard=standard).records(
        keep_origin=True
    )
    return preview_pages(prepare_patients(records), ORIGIN_COLUMN).drop(ORIGIN_COLUMN)


def ingest_files(
    spark: SparkSession, csv_path: str, output_dir: str, every: str | None
) -> DataFrame:
    """Incrementally ingest new CSV files from a directory, each exactly once."""
    return _await_stream(
        FileIngestJob(spark, output_dir), stream_file_paths(spark, csv_path), every
    )


def ingest_uploads(
    spark: SparkSession, csv_path: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Ingest new small CSV files, preserving extra columns and recording rejected files."""
    files = uploads.read_uploads(spark, csv_path, streaming=True)
    return _await_stream(UploadIngestJob(spark, output_dir), files, every)


def show_table(
    spark: SparkSession, output_dir: str, table: str, accumulated: bool
) -> DataFrame:
    """Read one of a job's output tables."""
    output = OutputFolder(spark, output_dir)
    return output.accumulated(table) if accumulated else output.latest(table)


def _load_prepared(spark: SparkSession, csv_path: str, standard: bool) -> DataFrame:
    return prepare_patients(scan_csv(spark, csv_path, standard=standard))


def _await_stream(job: StreamJob, stream: DataFrame, every: str | None) -> DataFrame:
    if every is None:
        return job.catch_up(stream)
    job.start(stream, processingTime=every).awaitTermination()
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortscope", description=__doc__)
    parser.add_argument(
        "--master", help="where to run, unless spark-submit has said so"
    )
    parser.add_argument("--rows", type=int, default=50, help="how many rows to print")
    parser.add_argument(
        "--save", metavar="PATH", help="also write the whole result as Parquet"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(run=None)

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
        )
        for positional in positionals:
            command.add_argument(positional)
        for option in (
            inspect.signature(handler).parameters.keys() & SHARED_OPTIONS.keys()
        ):
            command.add_argument(f"--{option}", **SHARED_OPTIONS[option])
        command.set_defaults(run=handler)
        return command

    add_command("query", run_query, "name", "data_dir").add_argument(
        "--output-dir", help="where a job keeps its tables"
    )
    add_command("cardio-rate", exports.cardio_rate_from_files, "csv_path")
    add_command("by-gender", counts_by_gender, "csv_path", "variable")
    add_command("by-age", rates_by_age, "csv_path", "variable").add_argument(
        "--value", help="the status or category value; by default 1 or the first option"
    )
    add_command("chart", labelled_chart, "csv_path", "chart", "variable").add_argument(
        "--no-labels", dest="labels", action="store_false", help="give the numbers only"
    )
    add_command("options", list_options, "csv_path", "variable")
    add_command("profile", profile_columns, "csv_path")
    add_command("preview", preview_records, "csv_path")
    add_command("load", exports.load_patient_files, "csv_path", "output_dir")
    add_command("quality", exports.report_file_quality, "csv_path", "output_dir")
    add_command(
        "dashboard", dashboard.publish_dashboard_from_files, "csv_path", "output_dir"
    )
    add_command("check", uploads.check_files, "csv_path")
    add_command("merge", uploads.merge_files, "csv_path", "output_dir")
    add_command("inspect", uploads.inspect_files, "csv_path", "section").add_argument(
        "--output-dir", help="where to keep the section and the list of refused files"
    )
    add_command("load-standard", uploads.load_standard_files, "csv_path", "output_dir")
    add_command("ingest", ingest_files, "csv_path", "output_dir")
    add_command("ingest-uploads", ingest_uploads, "csv_path", "output_dir")
    add_command("show", show_table, "output_dir", "table").add_argument(
        "--accumulated",
        action="store_true",
        help="the rows of all commits, not just the newest",
    )
    return parser


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]
