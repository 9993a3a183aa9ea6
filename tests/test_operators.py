"""Tests that skew-resistant operators match pure Python reference implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from cohortscope.operators.components import connected_components
from cohortscope.operators.correlation import correlation_matrix
from cohortscope.operators.ordering import with_position, with_running_totals
from cohortscope.operators.roc import compute_roc_summary
from cohortscope.operators.salting import lookup_join
from cohortscope.operators.sequences import with_previous_row
from cohortscope.operators.trimming import compute_sigma_clipped_ranges
from cohortscope.patients import histories
from cohortscope.patients.vocabulary import GENDER_LABELS, MEASUREMENT_COLUMNS
from cohortscope.plans.catalog import load_reference_sql, get_queries
from cohortscope.plans.inputs import read_raw_records
from cohortscope.runtime import session_settings, create_small_dataframe
from tests.helpers import (
    age_band,
    assert_matches_sql,
    assert_same_rows,
    rows,
    read_table_rows,
)

QUERIES = get_queries()


def reference_connected_components(edges):
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_ranks_continue_across_partitions(spark, many_partitions):
    rng = random.Random(1)
    values = [
        (rng.choice(["hot"] * 5 + ["rare", None]), rng.randrange(200))
        for _ in range(900)
    ]
    df = create_small_dataframe(spark, values, "grp string, value bigint").repartition(
        5
    )
    expected = [(g, v, 1 + sum(h == g and w > v for h, w in values)) for g, v in values]
    assert_same_rows(with_position(df, [F.desc("value")], ["grp"]).collect(), expected)


def test_running_totals_continue_across_partitions(spark, many_partitions):
    df = spark.range(500, numPartitions=3).withColumn("amount", F.col("id") * 2)
    expected = [(n, 2 * n, n * (n - 1), 500 * 499) for n in range(500)]
    assert rows(with_running_totals(df, ["id"], [], ["amount"])) == expected


@pytest.mark.parametrize(
    "name",
    [
        "bp_label_by_gender",
        "cohort_outliers",
        "configured_rule_violations",
        "measure_summary",
        "predictor_roc",
        "site_quality_scorecard",
    ],
)
def test_queries_match_reference_sql_with_many_partitions(
    spark, awkward_dir, many_partitions, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), load_reference_sql()[name], awkward_dir
    )


def test_previous_row_is_found_within_and_across_hours(spark):
    minutes = sorted(random.Random(2).sample(range(6000), 300))
    timestamps = [
        datetime(2024, 3, 9) + timedelta(minutes=minute) for minute in minutes
    ]
    history = [(1, ts, step) for step, ts in enumerate(timestamps)] + [
        (2, timestamps[5], 0)
    ]
    df = create_small_dataframe(
        spark, history, "id bigint, time timestamp_ntz, step bigint"
    )
    actual = with_previous_row(df, "id", "time", ["step"]).select(
        "id", "step", "previous.step"
    )
    expected = [(key, step, step - 1 if step else None) for key, _, step in history]
    assert_same_rows(actual.collect(), expected)


@pytest.mark.parametrize("rows_per_task", [100, 10**6])
def test_connected_components_handles_long_chains_and_large_hubs(spark, rows_per_task):
    shuffled = random.Random(3).sample(range(1000, 1200), 200)
    hub = [(9000, spoke) for spoke in range(5000, 5300)]
    edges = [
        *pairwise(range(-20, 100)),
        *pairwise(shuffled),
        *hub,
        *hub[:5],
        (5001, 5002),
    ]
    df = create_small_dataframe(
        spark, [*edges, (777, 777), (778, None)], "a bigint, b bigint"
    )
    actual = connected_components(df, "a", "b", rows_per_task)
    assert rows(actual) == sorted(reference_connected_components(edges).items())


def test_non_broadcast_lookup_join_salts_hot_key(spark, many_partitions):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    lookup = spark.range(3000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = spark.range(6000).select("id", join_key)
        joined = lookup_join(df, lookup, ["key"], "id", 64, "left", max_broadcast=0)
        actual = joined.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.id for row in actual) == list(range(6000))
    assert all(row.found == (-row.key if row.key < 3000 else None) for row in actual)
    assert max(Counter(row.task for row in actual if row.key == 0).values()) < 600


@pytest.mark.parametrize(
    ("folder", "rows_per_task"),
    [("medium_dir", 10**6), ("awkward_dir", 20), ("empty_dir", 10**6)],
)
def test_duplicate_ids_are_linked_through_shared_exams(
    request, spark, folder, rows_per_task
):
    data_dir = request.getfixturevalue(folder)
    records = [
        row
        for row in read_table_rows(data_dir, "patient_records")
        if row["id"] is not None
    ]
    ids_by_exam = defaultdict(list)
    for row in records:
        ids_by_exam[row["site_id"], row["exam_ts"], row["age"], row["gender"]].append(
            row["id"]
        )
    edges = [
        pair
        for exam, ids in ids_by_exam.items()
        if None not in exam
        for pair in pairwise(ids)
    ]
    roots = reference_connected_components(
        [*edges, *((row["id"], row["id"]) for row in records)]
    )
    n_ids = Counter(roots.values())
    n_records = Counter(roots[row["id"]] for row in records)
    expected = [
        (key, root, n_ids[root], n_records[root]) for key, root in roots.items()
    ]
    actual = histories.link_duplicate_ids(
        read_raw_records(spark, data_dir), rows_per_task
    )
    assert_same_rows(actual.collect(), expected)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_sigma_clipping_stops_when_no_outliers_remain(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for row in read_table_rows(data_dir, "patient_records"):
        for name in MEASUREMENT_COLUMNS:
            if (
                row["gender"] in (1, 2)
                and row[name] is not None
                and math.isfinite(row[name])
            ):
                groups[name, GENDER_LABELS[row["gender"]]].append(float(row[name]))
    expected = []
    for key, values in groups.items():
        inliers, n_iter = values, 0
        while True:
            mean, threshold = (
                statistics.fmean(inliers),
                4 * statistics.pstdev(inliers) + 1e-6,
            )
            remaining = [value for value in inliers if abs(value - mean) <= threshold]
            if remaining == inliers:
                break
            inliers, n_iter = remaining, n_iter + 1
        expected.append(
            (*key, len(values), len(inliers), min(inliers), max(inliers), mean, n_iter)
        )
    assert_same_rows(
        QUERIES["suggest_sanity_ranges"](spark, data_dir).collect(), expected
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_cell_level_raking_matches_row_level_raking(request, spark, folder):
    data_dir = request.getfixturevalue(folder)

    def iter_cells(table_name, units_per_year, gender_labels):
        for row in read_table_rows(data_dir, table_name):
            band = (
                None if row["age"] is None else age_band(row["age"] // units_per_year)
            )
            if (
                band
                and row["gender"] in gender_labels
                and row["cholesterol"] in (1, 2, 3)
            ):
                yield (band, gender_labels[row["gender"]], row["cholesterol"]), row[
                    "cardio"
                ]

    registry = [cell for cell, _ in iter_cells("patient_records", 365, GENDER_LABELS)]
    responses = iter_cells("survey_records", 1, {1: "Masculino", 2: "Feminino"})
    sample = [(cell, cardio >= 1) for cell, cardio in responses if cardio is not None]
    weights = [1.0] * len(sample)
    for margin in [0, 1, 2] * 50:
        targets, totals = Counter(cell[margin] for cell in registry), Counter()
        for (cell, _), weight in zip(sample, weights):
            totals[cell[margin]] += weight
        factors = {
            value: targets[value] / total if total else 0
            for value, total in totals.items()
        }
        weights = [
            weight * factors[cell[margin]] for (cell, _), weight in zip(sample, weights)
        ]
    sizes = Counter(cell for cell, _ in sample)
    cases = Counter(sample)
    cell_weights = {cell: weight for (cell, _), weight in zip(sample, weights)}
    expected = [
        (*cell, sizes[cell], w, w * cases[cell, True])
        for cell, w in cell_weights.items()
    ]
    assert_same_rows(
        QUERIES["survey_raking_weights"](spark, data_dir).collect(), expected
    )


def test_sigma_clipping_handles_values_whose_squares_overflow(spark):
    values = [("a", float(value)) for value in [*range(100), 1e300, -1e150]] + [
        ("b", 0.0)
    ]
    df = create_small_dataframe(spark, values, "grp string, value double")
    expected = [("a", 102, 100, 0.0, 99.0, 49.5, 2), ("b", 1, 1, 0.0, 0.0, 0.0, 0)]
    assert (
        rows(
            compute_sigma_clipped_ranges(
                df, {"grp": ["a", "b", "c"]}, "value", sigmas=4
            )
        )
        == expected
    )


@pytest.mark.parametrize(("constant", "whole"), [(0.1, ""), (0.1, "bc"), (7.0, "abc")])
def test_correlation_is_null_for_column_constant_on_pairwise_complete_rows(
    spark, constant, whole
):
    values = [(constant, b, 2 * b) for b in (1.0, 2.0, 4.0)] + [(3.0, None, None)]
    df = create_small_dataframe(spark, values, "a double, b double, c double")
    matrix = correlation_matrix(df, {name: F.col(name) for name in "cab"}, list(whole))
    expected = [("a", "b", 3, None), ("a", "c", 3, None), ("b", "c", 3, 1.0)]
    assert_same_rows(matrix.collect(), expected)


def test_roc_summary_breaks_ties_by_smallest_cutoff(spark):
    scores = [("both", float(score), score % 2) for score in range(6)] + [
        ("cases", 1.0, 1)
    ]
    df = create_small_dataframe(spark, scores, "grp string, score double, label int")
    summary = compute_roc_summary(df, ["grp"], "score", "label")
    assert_same_rows(summary.collect(), [("both", 3, 3, 6 / 9, 1.0, 1.0, 1 / 3)])
