"""Test that key conflict detection gives the same results with and without salting."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortscope.operators.duplicates import find_key_conflicts
from cohortscope.operators.salting import is_skewed_key
from cohortscope.runtime import create_small_dataframe
from tests.helpers import rows

NAN = float("nan")
SCHEMA = "id bigint, weight double, label string, pos bigint"
EDGE_CASE_ROWS = [
    *[(None, 1.0, "a"), (None, 2.0, "a")],
    *[(-1, 1.0, "a")],
    *[(-2, 1.0, "a"), (-2, 1.0, "a")],
    *[(-3, NAN, None), (-3, None, None)],
    *[(-4, -0.0, "b"), (-4, 0.0, "a"), (-4, 0.0, "b")],
    *[(-5, 1.0, ""), (-5, NAN, None), (-5, 1.0, ""), (-5, 1.0, None)],
]


def make_unique_rows(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "id", "0D AS weight", "'a' AS label", "id AS pos"
    )


@pytest.mark.parametrize("copies", [1, 500])
def test_skewed_and_unskewed_keys_have_same_conflicts(spark, many_partitions, copies):
    edge_case_df = create_small_dataframe(
        spark, [(*row, pos) for pos, row in enumerate(EDGE_CASE_ROWS)] * copies, SCHEMA
    )
    df = edge_case_df.union(make_unique_rows(spark, 10_000))
    assert rows(edge_case_df.select(is_skewed_key(df, "id")).distinct()) == [
        (copies > 1,)
    ]
    expected = [
        (-5, 4 * copies, 3, "weight,label", 10, 13),
        (-4, 3 * copies, 2, "label", 7, 9),
        (-3, 2 * copies, 1, "", 5, 6),
        (-2, 2 * copies, 1, "", 3, 4),
        (-1, copies, 1, "", 2, 2),
    ]
    conflicts_df = find_key_conflicts(df, "id", ["weight", "label"], "pos")
    assert rows(conflicts_df) == [row for row in expected if row[1] > 1]


def test_empty_table_has_no_conflicts(spark):
    assert (
        rows(
            find_key_conflicts(
                make_unique_rows(spark, 0), "id", ["weight", "label"], "pos"
            )
        )
        == []
    )


def test_conflicts_match_expected_schema(spark):
    conflicts_df = find_key_conflicts(
        make_unique_rows(spark, 10), "id", ["weight", "label"], "pos"
    )
    assert conflicts_df.schema == StructType.fromDDL(
        "id bigint NOT NULL, n_rows bigint, n_versions bigint NOT NULL, differing string NOT NULL, "
        "first_pos bigint, last_pos bigint"
    )


def test_key_grouping_respects_collation(spark):
    df = create_small_dataframe(
        spark, [("a", 1)] * 500 + [("A", 2)], "name string, pos bigint"
    )
    case_insensitive_df = df.withColumn("name", F.collate("name", "UTF8_LCASE"))
    assert rows(
        find_key_conflicts(case_insensitive_df, "name", [], "pos"), "n_rows", "last_pos"
    ) == [(501, 2)]


def test_unskewed_keys_are_shuffled_and_sorted_once(spark, capsys):
    df = make_unique_rows(spark, 10_000).withColumn("id", F.col("id") % 5000)
    find_key_conflicts(df, "id", ["pos", "label"], "pos").explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange "), plan.count("Sort ")) == (1, 1)
