"""Build and publish the tables for every dashboard section from a raw CSV export.

The job commits twice: the prepared table under `prepared`, then all sections under `sections`.
Both commits are tagged with an input key, so a restart reruns only the unfinished steps.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.operators.columns import require_columns
from cohortscope.operators.preview import preview_pages
from cohortscope.operators.profile import column_profile
from cohortscope.patients.charts import CATEGORY_COLUMNS, Charts, CategorySelector
from cohortscope.patients.prepare import prepare_patients
from cohortscope.patients.quality import quality_report
from cohortscope.patients.vocabulary import FLAG_COLUMNS, REQUIRED_COLUMNS, STATUS_CODES
from cohortscope.runtime import new_scratch_path, run_concurrently
from cohortscope.sources.csv_export import ORIGIN_COLUMN, CsvExport
from cohortscope.sources.files import compute_fingerprint
from cohortscope.sources.output import Commit, OutputFolder

PANEL_COLUMNS = ("panel", "category", "gender_label", "n", "total", "share")


def publish_dashboard(
    export: CsvExport, output_dir: str | None = None, input_key: str = ""
) -> DataFrame:
    """Write the data for every dashboard selection and read back the four default charts.

    The inferred schema determines whether blood-pressure classes are codes or labels. Their
    charts are empty if any code is not an integer. Dropped lines are counted in `malformed`.
    Steps already committed under a non-empty `input_key` are skipped.
    """
    require_columns(export.names, REQUIRED_COLUMNS)
    spark = export.lines.sparkSession
    base_dir = new_scratch_path(spark) if output_dir is None else output_dir
    prepared_output = OutputFolder(spark, f"{base_dir}/prepared")
    if not prepared_output.is_current(input_key):
        inferred = export.infer()
        prepared = prepare_patients(export.records(inferred.schema, keep_origin=True))
        prepared_output.publish(
            input_key, prepared=prepared, malformed=inferred.malformed(spark)
        )
    sections = OutputFolder(spark, f"{base_dir}/sections")
    if not sections.is_current(input_key):
        builders = _section_builders(prepared_output.latest("prepared"))
        with sections.commit(input_key) as commit:
            run_concurrently(
                spark,
                [
                    partial(_write_section, commit, *section)
                    for section in builders.items()
                ],
            )
    return default_panels(sections)


def publish_dashboard_from_files(
    spark: SparkSession, csv_path: str, output_dir: str, standard: bool = False
) -> DataFrame:
    """Publish dashboard data for CSV files, resuming if the files and CSV mode are unchanged."""
    export = CsvExport.from_files(spark, csv_path, standard=standard)
    fingerprint = compute_fingerprint(spark, csv_path)
    return publish_dashboard(
        export, output_dir, f"{fingerprint}-standard" if standard else fingerprint
    )


def default_panels(sections: OutputFolder) -> DataFrame:
    """Read the dashboard's default charts from the published sections."""
    is_cardio = F.col("metric") == "cardio"
    status_counts = sections.latest("status_by_gender").filter(is_cardio)
    status_rates = sections.latest("status_rate_by_age").filter(
        is_cardio & (F.col("status_code") == 1)
    )
    default_level = sections.latest("chol_options").filter("is_default")
    chol_rates = sections.latest("chol_rate_by_age").join(
        default_level, "value", "left_semi"
    )
    panels = {
        "status": (status_counts, "status", "count", "total_status", "perc"),
        "bp": (sections.latest("bp_by_gender"), "cat", "count", "total_cat", "perc"),
        "status_by_age": (status_rates, "age_bin", "n_status", "n_total", "proportion"),
        "chol_by_age": (chol_rates, "age_bin", "n_sel", "n_total", "proportion"),
    }
    charts = (
        chart.select(F.lit(panel), category, "gender_label", *measures).toDF(
            *PANEL_COLUMNS
        )
        for panel, (chart, category, *measures) in panels.items()
    )
    return reduce(DataFrame.union, charts)


def _section_builders(prepared: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Map each output table to its builder. All charts share one small pre-aggregated table."""
    records = prepared.drop(ORIGIN_COLUMN)
    missing_flags = {
        name: F.lit(None).cast("double")
        for name in FLAG_COLUMNS
        if name not in records.columns
    }
    charts = Charts(records.withColumns(missing_flags)).condensed().without_bad_codes()
    builders = {
        "quality_report": partial(quality_report, records),
        "column_profile": partial(column_profile, records),
        "preview": lambda: preview_pages(prepared, ORIGIN_COLUMN).drop(ORIGIN_COLUMN),
        "status_by_gender": partial(charts.status_by_gender, FLAG_COLUMNS),
        "status_rate_by_age": partial(
            charts.status_rate_by_age, FLAG_COLUMNS, STATUS_CODES
        ),
    }
    for name in CATEGORY_COLUMNS:
        builders[f"{name}_options"] = partial(charts.options, name)
        builders[f"{name}_by_gender"] = partial(charts.category_by_gender, name)
        builders[f"{name}_rate_by_age"] = partial(
            charts.category_rate_by_age, name, CategorySelector.EVERY
        )
    return builders


def _write_section(commit: Commit, table: str, build: Callable[[], DataFrame]) -> None:
    commit.write(table, build())
