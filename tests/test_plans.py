"""Tests that physical plans stay scalable: column pruning, no Python UDFs, no nested loop joins."""

import re

import pytest

from cohortscope.plans.catalog import get_queries

QUERIES = get_queries()
SLOW_NODES = (
    "BatchEvalPython",
    "ArrowEvalPython",
    "CartesianProduct",
    "NestedLoopJoin",
)

# Queries expected to use a single scan, mapped to the columns that scan should read.
SINGLE_SCAN_COLUMNS = {
    "sanity_report": {"height", "weight", "ap_hi", "ap_lo"},
    "status_by_gender": {"gender", "smoke", "alco", "active", "cardio"},
    "status_rate_by_age": {"age", "gender", "smoke", "alco", "active", "cardio"},
    "cholesterol_by_gender": {"gender", "cholesterol"},
    "level_options": {"cholesterol", "gluc"},
    "bmi_class_rates": {"gender", "height", "weight", "cardio"},
    "bp_transitions": {"row_pos", "id", "exam_ts", "bp_category_encoded"},
    "cardio_rate_from_csv": {"line"},
    "validate_uploads": {"upload_id", "csv_text"},
    "return_rate_by_quantity": {"l_quantity", "l_returnflag", "l_linestatus"},
}


@pytest.fixture
def plan(spark, small_dir, capsys):
    def explain_query(name):
        QUERIES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(("name", "columns"), SINGLE_SCAN_COLUMNS.items())
def test_single_scan_reads_only_required_columns(plan, name, columns):
    plan_text = plan(name)
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert set(re.findall(r"(\w+):", schema)) == columns
    assert not any(node in plan_text for node in SLOW_NODES)


@pytest.mark.parametrize(
    "name",
    [
        "bp_label_rate_by_age",
        "cohort_outliers",
        "configured_rule_violations",
        "correlation_matrix",
        "missing_patterns",
        "monthly_category_drift",
        "site_bp_distribution",
    ],
)
def test_grids_and_totals_avoid_cross_joins(plan, name):
    plan_text = plan(name)
    assert not any(node in plan_text for node in SLOW_NODES)


def test_not_null_filters_are_pushed_down(plan):
    assert "PushedFilters: [IsNotNull(" in plan("drop_missing")


def test_csv_line_is_parsed_once(plan):
    assert plan("cardio_rate_from_csv").count("regexp_replace") == 1


@pytest.mark.parametrize(
    "name", ["validate_uploads", "sanity_missing_columns", "upload_schema_drift"]
)
def test_per_file_checks_avoid_hash_partitioning(plan, name):
    assert "hashpartitioning" not in plan(name)
