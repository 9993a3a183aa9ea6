"""Test blood-pressure transitions on edge-case records and check which columns are shuffled."""

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from cohortscope.operators.sequences import with_previous_row
from cohortscope.patients.histories import bp_transitions
from cohortscope.plans.inputs import read_raw_records
from cohortscope.runtime import create_small_dataframe
from tests.helpers import assert_same_rows, collect_column, rows

EXAMS_SCHEMA = (
    "row_pos bigint, id bigint, exam_ts timestamp_ntz, bp_category_encoded string"
)


def get_exchange_column_types(plan):
    """Yield the column types of each Exchange node in a physical plan, from the scan upwards."""
    for index in range(plan.children().size()):
        yield from get_exchange_column_types(plan.children().apply(index))
    if plan.nodeName() == "Exchange":
        yield [field.dataType().typeName() for field in plan.schema().fields()]


def test_previous_row_lookup_does_not_shuffle_redundant_exam_data(spark, small_dir):
    transitions_df = bp_transitions(read_raw_records(spark, small_dir))
    plan = transitions_df._jdf.queryExecution().executedPlan().executedPlan()
    _, within_hour_types, cross_hour_types, *_ = get_exchange_column_types(plan)
    assert within_hour_types == ["long", "timestamp_ntz", "integer"]
    assert cross_hour_types.count("struct") == 1


def test_transitions_skip_incomplete_and_superseded_records(spark):
    exams = [
        (1, 1, datetime(2024, 1, 1, 23, 0), "crisis"),
        (2, 1, datetime(2024, 1, 1, 23, 0), " Normal"),
        (3, 1, datetime(2024, 1, 1, 23, 0), None),
        (4, 1, datetime(2024, 1, 1, 23, 10), "elevated"),
        (5, 1, datetime(2024, 1, 1, 23, 20), "normal"),
        (6, 1, datetime(2024, 1, 2, 0, 5), ""),
        (7, 1, None, "crisis"),
        (8, 2, datetime(2024, 1, 3), "crisis"),
        (9, None, datetime(2024, 1, 3), "crisis"),
        (10, None, datetime(2024, 1, 4), "crisis"),
    ]
    records_df = create_small_dataframe(spark, exams * 2, EXAMS_SCHEMA)
    expected = [(0, 1, 1, 0.5, 0.0), (0, 99, 1, 0.5, 1.0), (1, 0, 1, 1.0, 0.0)]
    assert_same_rows(bp_transitions(records_df).collect(), expected)
    assert rows(bp_transitions(records_df.limit(0))) == []


def test_previous_row_with_null_values_is_non_null_struct(spark):
    timestamps = [
        datetime(2024, 1, 1, 8, 0),
        datetime(2024, 1, 1, 8, 30),
        datetime(2024, 1, 2),
    ]
    history = [(None, ts, None) for ts in timestamps]
    df = create_small_dataframe(
        spark, history, "id bigint, time timestamp_ntz, value bigint"
    )
    lagged_df = with_previous_row(df, "id", "time", ["value"]).orderBy("time")
    assert collect_column(lagged_df, "previous") == [None, (None,), (None,)]


def test_skewed_history_is_distributed_across_partitions(spark):
    history_df = spark.range(12_001).selectExpr(
        "id > 0 AS id", "timestamp_seconds(id * 60) AS time"
    )
    lagged_df = with_previous_row(history_df, "id", "time", ["time"]).filter(
        F.col("previous").isNotNull()
    )
    partition_sizes = Counter(collect_column(lagged_df, F.spark_partition_id()))
    assert partition_sizes.total() == 11_999 and max(partition_sizes.values()) < 3000
