"""Tests that batch jobs persist their results, are idempotent, and recover from interruptions."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from cohortscope import runtime
from cohortscope.jobs import dashboard, exports
from cohortscope.jobs.monthly import MonthlyRates
from cohortscope.jobs.records import quarantine_implausible, write_distinct
from cohortscope.jobs.registry import PatientRegistry
from cohortscope.jobs.uploads import merge_uploads, publish_bp_options
from cohortscope.patients.charts import Charts, CategorySelector
from cohortscope.patients.prepare import prepare_patients
from cohortscope.plans.catalog import load_reference_sql
from cohortscope.plans.inputs import read_patient_export, read_raw_records
from cohortscope.runtime import create_small_dataframe
from cohortscope.sources.csv_export import MalformedCsvWarning, scan_csv
from cohortscope.sources.output import OutputFolder
from cohortscope.sources.tables import read_table
from tests.edge_cases import CARDIO_RATES, rates_by_gender
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_bytes_read,
    collect_column,
    rows,
    stop_after_writing,
)

SQL = load_reference_sql()


@pytest.fixture
def records(spark, awkward_dir):
    return read_raw_records(spark, awkward_dir)


def test_cardio_rate_is_computed_from_csv(spark, edge_csv):
    rates = exports.cardio_rate_from_files(spark, edge_csv)
    assert rates_by_gender(rates, "n_status") == CARDIO_RATES


def test_file_jobs_raise_on_missing_column(spark, tmp_path):
    path = str(tmp_path / "a.csv")
    output_dir = tmp_path / "out"
    (tmp_path / "a.csv").write_text("age,gender,cholesterol\n20000,1,1\n")
    with pytest.raises(ValueError, match="cardio"):
        exports.cardio_rate_from_files(spark, path)
    jobs = exports.load_patient_files, exports.report_file_quality
    for job in (*jobs, dashboard.publish_dashboard_from_files):
        with pytest.raises(ValueError, match="gluc"):
            job(spark, path, str(output_dir))
    assert not output_dir.exists()


def test_load_reconciles_line_counts_and_is_idempotent(spark, awkward_dir, tmp_path):
    export = read_patient_export(spark, awkward_dir)
    n_loaded, n_rerun = (
        exports.load_patients(export, tmp_path).count() for _ in range(2)
    )
    quarantine = OutputFolder(spark, tmp_path).latest("quarantine")
    skipped = export.lines.filter(export.is_skipped())
    assert (
        n_loaded
        == n_rerun
        == export.lines.count() - quarantine.count() - skipped.count()
    )
    assert_matches_sql(quarantine, SQL["malformed_csv_lines"], awkward_dir)


def test_quality_report_is_persisted(spark, edge_csv, tmp_path):
    report = exports.report_file_quality(spark, edge_csv, tmp_path)
    assert report.count() == 27
    assert rows(OutputFolder(spark, tmp_path).latest("quality")) == rows(report)


def test_interrupted_dashboard_job_resumes_from_prepared_table(
    spark, edge_csv, tmp_path
):
    with stop_after_writing("bp_options"):
        dashboard.publish_dashboard_from_files(spark, edge_csv, tmp_path)
    sections = OutputFolder(spark, tmp_path / "sections")
    assert not sections.commits()
    panels = rows(dashboard.publish_dashboard_from_files(spark, edge_csv, tmp_path))
    assert (
        rows(dashboard.publish_dashboard_from_files(spark, edge_csv, tmp_path))
        == panels
    )
    assert (
        len(OutputFolder(spark, tmp_path / "prepared").commits())
        == len(sections.commits())
        == 1
    )
    preview = sections.latest("preview").orderBy("page", "position")
    assert collect_column(preview, "id") == [1, 2, 3, 4, 4, 5, 5, 6, 7, 8, None, None]
    assert sections.latest("quality_report").count() == 27
    assert sections.latest("column_profile").count() == 18
    charts = Charts(prepare_patients(scan_csv(spark, edge_csv)))
    expected = charts.category_rate_by_age("gluc", CategorySelector.EVERY)
    assert rows(sections.latest("gluc_rate_by_age")) == rows(expected)


def test_dashboard_refreshes_on_file_change_and_handles_missing_optional_columns(
    spark, tmp_path
):
    path = tmp_path / "a.csv"
    output_dir = tmp_path / "out"
    path.write_text("age,gender,cholesterol,gluc\n20000,1,2,1\n")
    panels = dashboard.publish_dashboard_from_files(spark, str(path), output_dir)
    assert rows(panels.filter("n > 0")) == [
        ("chol_by_age", "50–59", "Feminino", 1, 1, 1.0)
    ]
    path.write_text(
        "age,gender,cholesterol,gluc,bp_category_encoded\n1,1,2,1,10\n1,2,2,1,2.0\n"
    )
    dashboard.publish_dashboard_from_files(spark, str(path), output_dir)
    options = OutputFolder(spark, output_dir / "sections").latest("bp_options")
    assert rows(options, "position", "label") == [(1, "Código 2"), (2, "Código 10")]
    path.write_text(
        "age,gender,cholesterol,gluc,bp_category_encoded\n1,1,2,1,1\n1,2,2,1,2.5\n"
    )
    panels = dashboard.publish_dashboard_from_files(spark, str(path), output_dir)
    assert set(collect_column(panels, "panel")) == {
        "status",
        "status_by_age",
        "chol_by_age",
    }


def test_records_are_routed_unchanged_to_plausible_or_quarantine(
    spark, records, tmp_path
):
    for _ in range(2):
        quarantine_implausible(records, tmp_path)
    routed_path = OutputFolder(spark, tmp_path).latest_path("routed")
    plausible = spark.read.parquet(f"{routed_path}/destination=plausible")
    quarantine = spark.read.parquet(f"{routed_path}/destination=quarantine")
    assert set(collect_column(plausible, "broken_rules")) == {""}
    assert all(collect_column(quarantine, "broken_rules"))
    assert_same_rows(
        plausible.union(quarantine).drop("broken_rules").collect(), records.collect()
    )


def test_deduplication_preserves_source_values(records, tmp_path):
    deduplicated = write_distinct(records, tmp_path)
    expected = records.join(deduplicated, "row_pos", "left_semi")
    assert_same_rows(deduplicated.drop("n_copies").collect(), expected.collect())
    assert set(collect_column(write_distinct(deduplicated), "n_copies")) == {1}


def test_deduplication_limits_rows_per_task(records, awkward_dir, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 30)
    deduplicated = write_distinct(records)
    assert (
        max(collect_column(deduplicated.groupBy(F.input_file_name()).count(), "count"))
        < 60
    )
    actual = deduplicated.select("row_pos", "id", "n_copies")
    assert_matches_sql(actual, SQL["drop_duplicate_records"], awkward_dir)


def test_merge_uploads_loads_each_upload_exactly_once(spark, awkward_dir, tmp_path):
    uploads = read_table(spark, awkward_dir, "site_uploads")
    merge_uploads(uploads.filter("upload_id < 80"), tmp_path)
    with stop_after_writing("records"):
        merge_uploads(uploads, tmp_path)
    for _ in range(2):
        merged = merge_uploads(uploads, tmp_path).accumulated("records")
        assert_matches_sql(merged, SQL["merge_uploads"], awkward_dir)


def test_invalid_uploads_and_malformed_lines_are_reported(spark):
    # Intentionally malformed test data.
    malformed_csv = 'gluc,age,gender,cholesterol\n1,2,3,4,5\n1,2\n"'
    csv_texts = [malformed_csv, "age,gluc", "bp_category_encoded\n.5"]
    upload_rows = [(upload_id, 1, text) for upload_id, text in enumerate(csv_texts)]
    uploads = create_small_dataframe(
        spark, upload_rows, "upload_id bigint, site_id bigint, csv_text string"
    )
    output = merge_uploads(uploads)
    assert rows(output.accumulated("records"), "record_no", "age", "gender") == [
        (1, 2, None)
    ]
    assert rows(output.accumulated("quarantine")) == [(0, '"'), (0, "1,2,3,4,5")]
    assert rows(output.accumulated("rejected")) == [
        (1, "gender,cholesterol"),
        (2, "age,gender,cholesterol,gluc"),
    ]
    assert rows(publish_bp_options(uploads).latest("refused")) == [(2, 1, 0.5)]


def test_registry_handles_late_duplicate_and_interrupted_updates(
    spark, awkward_dir, records, tmp_path
):
    updates = read_table(spark, awkward_dir, "patient_updates")
    registry = PatientRegistry(spark, tmp_path)
    registry.initialize(records)
    registry.merge(updates.filter("changed_ts >= TIMESTAMP_NTZ '2026-01-03'"))
    snapshot = registry.patients().collect()
    with stop_after_writing("states"):
        registry.merge(updates)
    registry = PatientRegistry(spark, tmp_path)
    registry.initialize(records)
    assert_same_rows(registry.patients().collect(), snapshot)
    registry.merge(
        updates.filter("changed_ts IS NULL OR changed_ts <= TIMESTAMP_NTZ '2026-01-03'")
    )
    assert_matches_sql(registry.patients(), SQL["upsert_patient_updates"], awkward_dir)
    invalid_updates_sql = """SELECT DISTINCT * FROM patient_updates
                 WHERE id IS NULL OR op IS NULL OR op NOT IN ('upsert', 'delete')"""
    assert_matches_sql(registry.invalid_updates(), invalid_updates_sql, awkward_dir)


def test_batch_is_counted_exactly_once_after_interruption(
    spark, awkward_dir, records, tmp_path
):
    batches = [
        records.filter(F.pmod("row_pos", F.lit(2)) == parity) for parity in (0, 1)
    ]
    MonthlyRates(spark, tmp_path).merge(batches[0], "monday")
    with stop_after_writing("counts"):
        MonthlyRates(spark, tmp_path).merge(batches[1], "tuesday")
    monthly = MonthlyRates(spark, tmp_path)
    for batch, batch_id in zip(batches * 2, ["monday", "tuesday"] * 2):
        monthly.merge(batch, batch_id)
    assert_matches_sql(monthly.rates(), SQL["refresh_monthly_rates"], awkward_dir)


def test_backfill_does_not_reread_processed_files(
    spark, awkward_dir, records, tmp_path
):
    table_dir = tmp_path / "the table"
    output_dir = tmp_path / "out"
    initial, backfill = (
        records.filter(F.pmod("row_pos", F.lit(2)) == parity) for parity in (0, 1)
    )
    initial.coalesce(1).write.parquet(str(table_dir))
    MonthlyRates(spark, output_dir).catch_up(str(table_dir), n_deliveries=2)
    (part_file,) = table_dir.glob("part-*")
    # Intentionally corrupt the processed file: only the Parquet footer (schema) stays readable.
    part_file.write_bytes(
        part_file.read_bytes()[:4] + bytes(2000) + part_file.read_bytes()[2004:]
    )
    (table_dir / f".{part_file.name}.crc").unlink()
    backfill.write.parquet(str(table_dir), mode="append")
    failing_add = mock.patch.object(MonthlyRates, "_add", side_effect=ConnectionError)
    with failing_add, pytest.raises(ConnectionError):
        MonthlyRates(spark, output_dir).catch_up(str(table_dir), n_deliveries=3)
    monthly = MonthlyRates(spark, output_dir)
    for _ in range(2):
        monthly.catch_up(str(table_dir), n_deliveries=5)
        assert_matches_sql(monthly.rates(), SQL["refresh_monthly_rates"], awkward_dir)
    part_file.unlink()
    with pytest.raises(ValueError, match="left the table"):
        monthly.catch_up(str(table_dir))


def test_single_update_writes_one_bucket(spark, awkward_dir, records, tmp_path):
    registry = PatientRegistry(spark, tmp_path, n_buckets=4, max_parts=2)
    registry.initialize(records)
    existing_id = registry.patients().agg(F.min("id")).first()[0]
    upsert = (
        read_table(spark, awkward_dir, "patient_updates")
        .filter("op = 'upsert'")
        .limit(1)
    )
    row_counts = []
    for update_id in (1, 2):
        update = upsert.withColumns(
            {"id": F.lit(existing_id), "update_id": F.lit(update_id)}
        )
        registry.merge(update.to(upsert.schema))
        written_buckets = collect_column(registry.output.latest("states"), "bucket")
        assert len(set(written_buckets)) == 1
        row_counts.append(len(written_buckets))
    assert 1 == row_counts[0] < row_counts[1] < registry.patients().count()
    assert rows(registry.patients().filter("origin <> 'kept'"), "id") == [
        (existing_id,)
    ]


def test_directory_load_scans_once_and_preserves_source_columns(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    line = f"1,{'x' * 100},20000,2,1,here\n"
    input_dir.mkdir()
    for name in "ab":
        (input_dir / name).write_text(
            "gluc,note,age,gender,cholesterol,line\n" + line * 30_000
        )
    bytes_before = get_bytes_read(spark)
    patients = exports.load_patient_files(spark, str(input_dir), tmp_path / "out")
    assert 1 <= (get_bytes_read(spark) - bytes_before) / (60_000 * len(line)) < 1.2
    first_row = patients.first()
    assert (first_row.age, first_row.height, first_row.source_line) == (
        20000,
        None,
        "here",
    )
    assert patients.count() == 60_000


def test_file_jobs_warn_about_malformed_lines(spark, tmp_path):
    path = tmp_path / "a.csv"
    output_dir = tmp_path / "out"
    # Intentionally malformed test data.
    path.write_text('age,gender,cholesterol,gluc,cardio\n1,1,1,1,1\n1,1,1,1,1,1\n"\n')
    with pytest.warns(MalformedCsvWarning, match="2 malformed"):
        exports.cardio_rate_from_files(spark, str(path))
    with pytest.warns(MalformedCsvWarning, match="2 malformed"):
        exports.report_file_quality(spark, str(path), output_dir)
    assert rows(OutputFolder(spark, output_dir).latest("malformed")) == [(2,)]
