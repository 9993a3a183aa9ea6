"""Tests that streaming and batch results match regardless of batching, arrival order and restarts."""

from unittest import mock

import pytest

from cohortscope.plans.catalog import load_reference_sql, get_queries
from cohortscope.sources.files import read_text
from cohortscope.sources.output import OutputFolder
from cohortscope.sources.tables import read_table, stream_table
from cohortscope.streaming.current_status import CurrentStatusJob
from cohortscope.streaming.distinct import DeduplicationJob
from cohortscope.streaming.monitors import RateByAgeMonitor
from tests.helpers import (
    assert_matches_sql,
    collect_column,
    deliver_in_batches,
    stop_after_writing,
)

QUERIES, SQL = get_queries(), load_reference_sql()


@pytest.mark.parametrize(
    ("name", "source", "last_written"),
    [
        ("stream_csv_ingest", "patient_lines", "ledger"),
        ("stream_rate_by_age", "patient_records", "rates"),
        ("stream_daily_quality", "patient_records", "days"),
        ("stream_distinct_records", "coded_records", "records"),
        ("stream_current_status", "patient_updates", "counts"),
        ("stream_upload_ingest", "site_uploads", "records"),
    ],
)
def test_stream_recovers_from_failures(
    spark, awkward_dir, tmp_path, name, source, last_written
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    for batch_id in deliver_in_batches(awkward_dir, source, input_dir, 3):
        if batch_id == 1:
            with stop_after_writing(last_written):
                QUERIES[name](spark, input_dir, output_dir)
        if batch_id == 2:
            # Simulate a crash after the sink commit but before Spark updates its commit log.
            for commit_file in (output_dir / "_checkpoint" / "commits").glob("*1*"):
                commit_file.unlink()
        result_df = QUERIES[name](spark, input_dir, output_dir)
    assert_matches_sql(result_df, SQL[name], awkward_dir)
    keys = [commit.key for commit in OutputFolder(spark, output_dir).commits()]
    assert keys == ["batch-0", "batch-1", "batch-2"]


def test_rates_are_published_after_every_batch(spark, awkward_dir, tmp_path):
    list(deliver_in_batches(awkward_dir, "patient_records", tmp_path, 3))
    job = RateByAgeMonitor(spark)
    stream_df = stream_table(spark, tmp_path, "patient_records", max_bytes_per_batch=1)
    with mock.patch.object(
        job.output, "commits", wraps=job.output.commits
    ) as commits_spy:
        query = job.start(stream_df, processingTime="100 milliseconds")
        query.processAllAvailable()
        query.stop()
    assert commits_spy.call_count == 1
    snapshots = (job.output.read("rates", [commit]) for commit in job.output.commits())
    first, second, third = (
        sum(collect_column(rates_df, "n_total")) for rates_df in snapshots
    )
    assert 0 < first < second < third


def test_stream_includes_partition_column(spark, awkward_dir, tmp_path):
    records_df = read_table(spark, awkward_dir, "patient_records")
    records_df.write.parquet(
        f"{tmp_path}/patient_records.parquet", partitionBy="gender"
    )
    rates_df = QUERIES["stream_rate_by_age"](spark, tmp_path)
    assert_matches_sql(rates_df, SQL["stream_rate_by_age"], awkward_dir)


def test_redelivered_rows_are_deduplicated(spark, awkward_dir, tmp_path):
    records_df = read_table(spark, awkward_dir, "coded_records")
    job = DeduplicationJob(spark)
    for _ in range(2):
        records_df.write.mode("append").parquet(f"{tmp_path}/coded_records.parquet")
        job.catch_up(stream_table(spark, tmp_path, "coded_records"))
    assert job.output.latest("records").isEmpty()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert "RocksDB" in read_text(spark, f"{job.output.folder}/_checkpoint/offsets/0")
    assert_matches_sql(job.result(), SQL["stream_distinct_records"], awkward_dir)


def test_compaction_preserves_current_patients_and_counts(spark, awkward_dir, tmp_path):
    list(deliver_in_batches(awkward_dir, "patient_updates", tmp_path, 4))
    job = CurrentStatusJob(spark, n_buckets=2, max_parts=2)
    counts_df = job.catch_up(
        stream_table(spark, tmp_path, "patient_updates", max_bytes_per_batch=1)
    )
    assert_matches_sql(counts_df, SQL["stream_current_status"], awkward_dir)
    assert len(job.patients().inputFiles()) <= 4
    current_patients_sql = """
        SELECT * EXCLUDE (update_id, op, changed_ts) FROM patient_updates
        WHERE id IS NOT NULL AND op IN ('upsert', 'delete')
        QUALIFY op = 'upsert' AND 1 = row_number() OVER (
            PARTITION BY id ORDER BY changed_ts DESC NULLS LAST, update_id DESC)"""
    assert_matches_sql(job.patients(), current_patients_sql, awkward_dir)


def test_empty_stream_returns_zero_counts(spark, awkward_dir, tmp_path):
    schema = read_table(spark, awkward_dir, "patient_updates").schema
    counts_df = CurrentStatusJob(spark).catch_up(
        spark.readStream.schema(schema).parquet(str(tmp_path))
    )
    assert collect_column(counts_df, "count") == [0, 0, 0, 0]
