"""Tests that catalog profiling returns exact counts with bounded memory per task."""

import hashlib
from unittest import mock

from pyspark.sql import functions as F

from cohortscope import runtime
from cohortscope.operators import profile
from cohortscope.runtime import create_small_dataframe
from tests.helpers import rows

COUNT_COLUMNS = ("table_name", "column_name", "n_rows", "missing", "n_distinct")


def test_distinct_count_is_exact_for_strings_of_any_length(spark):
    # Synthetic data: strings that differ only by suffix, and one that is another's SHA-256 digest.
    prefix = "word " * 500
    texts = [prefix + suffix for suffix in ("", " ", "a", "A", "é", "é")]
    texts += [
        "",
        "NA",
        "x" * 63,
        "x" * 64,
        "x" * 65,
        hashlib.sha256(prefix.encode()).hexdigest(),
    ]
    df = create_small_dataframe(
        spark, [(text,) for text in [*texts, *texts, None]], "text string"
    )
    actual = profile.catalog_profile({"notes": df})
    assert rows(actual, *COUNT_COLUMNS) == [("notes", "text", 25, 1, 12)]


def test_profile_handles_missing_values_duplicates_and_empty_tables(spark):
    values = [
        (0.0, None),
        (0.0, None),
        (-0.0, None),
        (float("nan"), None),
        (None, None),
    ]
    df = create_small_dataframe(spark, values, "number double, text string")
    assert rows(
        profile.catalog_profile({"odd": df, "empty": df.limit(0)}), *COUNT_COLUMNS
    ) == [
        ("empty", "number", 0, 0, 0),
        ("empty", "text", 0, 0, 0),
        ("odd", "number", 5, 2, 1),
        ("odd", "text", 5, 5, 0),
    ]


def test_distinct_count_respects_collation_of_long_strings(spark):
    df = create_small_dataframe(spark, [("a" * 100,), ("A" * 100,)], "text string")
    case_insensitive = df.select(F.collate("text", "UTF8_LCASE").alias("text"))
    assert rows(profile.catalog_profile({"notes": case_insensitive}), "n_distinct") == [
        (1,)
    ]


def test_string_length_is_bounded_before_aggregation(spark):
    df = create_small_dataframe(spark, [("word " * 500,)], "text string")
    with mock.patch.object(profile, "tally", wraps=profile.tally) as tally_spy:
        profile.catalog_profile({"notes": df})
    (row,) = tally_spy.call_args.args[0].collect()
    assert max(len(str(value)) for value in row) <= 64


def test_task_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 100)
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    tables = {name: spark.range(50 * n_tasks) for name in ("left", "right")}
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert rows(profile.catalog_profile(tables), "n_distinct") == [(50 * n_tasks,)] * 2
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    assert n_tasks in {tracker.getStageInfo(max(job.stageIds)).numTasks for job in jobs}
