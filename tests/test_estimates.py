"""Test that sketch estimates match exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortscope.jobs.monthly import estimate_patient_counts, write_patient_sketches
from cohortscope.operators.sketches import approx_frequent_values
from cohortscope.patients.vocabulary import MEASUREMENT_COLUMNS
from cohortscope.plans.estimates import queries
from cohortscope.plans.inputs import read_raw_records
from cohortscope.sources.output import OutputFolder
from tests.helpers import age_band, rows, read_table_rows


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def records(data_dir):
    return read_table_rows(data_dir, "patient_records")


def get_non_missing_values(records, column):
    return [
        row[column]
        for row in records
        if row[column] is not None and row[column] == row[column]
    ]


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_approx_distinct_counts_per_column(spark, data_dir, records):
    profile = queries.approx_distinct_profile(spark, data_dir).collect()
    assert len(profile) == 19
    for column, non_null, estimate in profile:
        values = get_non_missing_values(records, column)
        assert non_null == len(values)
        assert estimate == approx_estimate(len(set(values)))
        assert min(1, non_null) <= estimate <= non_null


def test_approx_percentiles_per_site(spark, data_dir, records):
    groups = defaultdict(list)
    for row in records:
        for column in MEASUREMENT_COLUMNS:
            if None not in (row["site_id"], row[column]) and math.isfinite(row[column]):
                groups[row["site_id"], column].append(float(row[column]))
    estimates = defaultdict(list)
    for site, column, pct, n, estimate in rows(
        queries.approx_site_quantiles(spark, data_dir)
    ):
        values = sorted(groups[site, column])
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.005 * n + 1
        assert n == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= n * pct / 100 <= max_rank + tolerance
        estimates[site, column].append(estimate)
    assert estimates.keys() == groups.keys()
    assert all(
        len(quantiles) == 5 and quantiles == sorted(quantiles)
        for quantiles in estimates.values()
    )


def test_approx_frequent_values_per_column(spark, data_dir, records):
    frequent_rows = queries.approx_frequent_values(spark, data_dir).collect()
    for column in queries.SCREENED_COLUMNS:
        exact_counts = Counter(get_non_missing_values(records, column))
        n, estimates = exact_counts.total(), {
            row.value: row for row in frequent_rows if row.column_name == column
        }
        assert {
            value for value, count in exact_counts.items() if count >= 0.01 * n
        } <= estimates.keys()
        for value, row in estimates.items():
            assert row.non_null == n and exact_counts[value] >= 0.005 * n
            assert abs(row.approx_count - exact_counts[value]) <= 0.005 * n


def test_finds_frequent_value_among_rare_values_and_nulls(spark):
    value = F.expr(
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 500 = 2 THEN -2 ELSE id END"
    )
    df = spark.range(400_000).select(F.when(F.col("id") % 2 == 0, value).alias("x"))
    (result,) = approx_frequent_values(df, ["x"], share=0.01).collect()
    assert (result.value, result.non_null) == (-1, 200_000)
    assert abs(result.approx_count - 2000) <= 500


def test_approx_monthly_and_cumulative_patient_counts(spark, data_dir, records):
    patient_ids = defaultdict(list)
    for row in records:
        if None not in (row["id"], row["exam_ts"], row["age"]) and age_band(
            row["age"] // 365
        ):
            for band in (age_band(row["age"] // 365), "all"):
                patient_ids[row["exam_ts"].date().replace(day=1), band].append(
                    row["id"]
                )
    estimates = rows(queries.approx_cohort_patients(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(patient_ids)
    cumulative_ids = defaultdict(set)
    for month, band, n_records, n_patients, n_cumulative in estimates:
        cumulative_ids[band].update(patient_ids[month, band])
        assert n_records == len(patient_ids[month, band])
        assert n_patients >= 1 and n_patients == approx_estimate(
            len(set(patient_ids[month, band]))
        )
        assert n_cumulative == approx_estimate(len(cumulative_ids[band]))


def test_merged_batch_sketches_match_full_dataset_estimates(
    spark, awkward_dir, tmp_path
):
    for condition in ("row_pos < 700", "row_pos >= 700"):
        write_patient_sketches(
            read_raw_records(spark, awkward_dir).filter(condition), tmp_path
        )
    merged_df = estimate_patient_counts(
        OutputFolder(spark, tmp_path).accumulated("sketches")
    )
    assert rows(merged_df) == rows(queries.approx_cohort_patients(spark, awkward_dir))
