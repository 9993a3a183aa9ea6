"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from cohortscope.operators import counts, preview
from cohortscope.patients import (
    encodings,
    histories,
    inspection,
    measures,
    repairs,
    sites,
)
from cohortscope.patients.chart_report import chart_cells, build_chart_report
from cohortscope.patients.charts import Charts
from cohortscope.patients.prepare import prepare_patients
from cohortscope.patients.quality import is_implausible
from cohortscope.patients.risk_factors import compute_risk_factor_odds
from cohortscope.patients.vocabulary import PATIENT_COLUMNS, PATIENT_SCHEMA
from cohortscope.plans.inputs import read_prepared_records
from cohortscope.plans.steps import queries as steps
from cohortscope.runtime import create_small_dataframe
from tests.helpers import assert_same_rows, rows

# Baseline record: a healthy 54-year-old woman.
DEFAULT_PATIENT = dict(
    zip(PATIENT_COLUMNS, (1, 20000, 1, 160, 60.0, 120, 80, 1, 1, 0, 0, 1, 0, "Normal"))
)
DEFAULT_PATIENT |= {"site_id": 1, "exam_ts": datetime(2024, 1, 1)}


@pytest.fixture
def records(spark):
    schema = f"row_pos bigint, {PATIENT_SCHEMA.toDDL()}, site_id bigint, exam_ts timestamp_ntz"

    def create_records(*overrides):
        """Create one prepared record for each dict of overrides to DEFAULT_PATIENT."""
        data = [
            (row_pos, *(DEFAULT_PATIENT | override).values())
            for row_pos, override in enumerate(overrides)
        ]
        return prepare_patients(create_small_dataframe(spark, data, schema).coalesce(1))

    return create_records


def test_systolic_and_diastolic_bp_are_imputed_jointly(records):
    df = records(
        *[{}] * 4,
        {"height": None},
        {"ap_hi": 80, "ap_lo": 120},
        {"ap_hi": 0, "ap_lo": 140},
        {"gender": 9, "weight": 900.0},
        {"gender": 2, "ap_hi": 230, "ap_lo": 130},
        {"gender": 2, "ap_hi": 90, "ap_lo": None},
    )
    imputed_df = repairs.impute_measurements(df).filter("imputed <> ''")
    assert rows(
        imputed_df, "row_pos", "height", "weight", "ap_hi", "ap_lo", "imputed"
    ) == [
        (4, 160, 60, 120, 80, "height"),
        (5, 160, 60, 120, 80, "ap_hi,ap_lo"),
        (6, 160, 60, 180, 140, "ap_hi"),
        (7, 160, 60, 120, 80, "weight"),
        (9, 160, 60, 90, 60, "ap_lo"),
    ]


def test_imputed_records_pass_plausibility_checks(spark, medium_dir):
    imputed_df = repairs.impute_measurements(read_prepared_records(spark, medium_dir))
    assert imputed_df.filter(is_implausible(imputed_df)).isEmpty()


def test_suggested_repairs_keep_systolic_above_diastolic(records):
    df = records(
        {"height": 65}, {"ap_hi": 12}, {"ap_hi": 80, "ap_lo": 120}, {"ap_lo": 1400}
    )
    assert rows(repairs.suggest_repairs(df)) == [
        (0, "height", 65, "first digit lost", 165),
        (1, "ap_hi", 12, "last digit lost", 120),
        (2, "ap_hi", 80, "swapped", 120),
        (2, "ap_lo", 120, "swapped", 80),
        (3, "ap_lo", 1400, "unexplained", None),
    ]


def test_digit_preference_scores_0_for_uniform_and_100_for_constant_digits(records):
    df = records(*({"ap_hi": 120 + digit} for digit in range(10)))
    scores = {
        row.measure: tuple(row)[2:]
        for row in sites.compute_site_digit_preference(df).collect()
    }
    assert scores == {"ap_hi": (10, 0.1, 0), "ap_lo": (10, 1, 100)}


def test_adjusting_for_gender_removes_confounding(records):
    # Counts of exposed cases, exposed controls, unexposed cases and unexposed controls.
    # Within each gender the odds ratio is 1.
    contingency_tables = {1: (1, 2, 2, 4), 2: (4, 2, 2, 1)}
    df = records(
        *(
            {"gender": gender, "smoke": smoke, "cardio": cardio}
            for gender, cell_counts in contingency_tables.items()
            for (smoke, cardio), n in zip([(1, 1), (1, 0), (0, 1), (0, 0)], cell_counts)
            for _ in range(n)
        )
    )
    odds = compute_risk_factor_odds(df).filter("factor = 'smoke'").collect()
    assert_same_rows(odds, [("smoke", 5, 4, 4, 5, 5 / 4, 25 / 16, 1.0)])


def test_category_drift_equals_total_variation_distance(records):
    february_exams = [
        {"exam_ts": datetime(2024, 2, 9), "gluc": level} for level in (1, 3)
    ]
    drift_df = histories.monthly_category_drift(
        records({}, {}, {}, {"gluc": 2}, *february_exams)
    )
    assert rows(drift_df.filter("column_name = 'gluc'")) == [
        (date(2024, 1, 1), "gluc", 4, 0, None, 2),
        (date(2024, 2, 1), "gluc", 2, 4, 0.5, 1),
    ]


def test_quartiles_are_interpolated_and_iqr_outliers_are_flagged(records):
    df = records(*({"height": height} for height in (150, 160, 170, 180, 900)))
    summary = measures.measure_summary(df).filter("measure = 'height'").first()
    expected = (4, 165, (500 / 3) ** 0.5, 150, 157.5, 165, 172.5, 180)
    assert tuple(summary)[3:] == pytest.approx(expected)
    assert rows(measures.cohort_outliers(df)) == [(4, "height", 900, "high", 160, 180)]


def test_expected_cases_are_adjusted_for_site_case_mix(records):
    # One of the four women and both men are cases.
    site_1_records = [{"cardio": 1}, {}, {}]
    site_2_records = [{"site_id": 2}, *[{"site_id": 2, "gender": 2, "cardio": 1}] * 2]
    rates = sites.compute_standardized_site_rates(
        records(*site_1_records, *site_2_records)
    ).collect()
    assert_same_rows(
        rates, [(1, 3, 1, 1 / 3, 0.75, 4 / 3), (2, 3, 2, 2 / 3, 2.25, 8 / 9)]
    )


def test_reconcile_sources_compares_decoded_values(records):
    registry_df = records({"id": 1}, {"id": 2}, {"id": 2, "gender": 2}, {"id": 3})
    questionnaire_df = records(
        {"id": 1, "gender": 2}, {"id": 2, "gender": 9}, {"id": 4}
    )
    crosstab_df = encodings.reconcile_sources(
        encodings.harmonize(registry_df, encodings.REGISTRY_ENCODING),
        encodings.harmonize(questionnaire_df, encodings.QUESTIONNAIRE_ENCODING),
    )
    assert rows(crosstab_df.filter("field = 'gender'").drop("field")) == [
        ("Feminino", "Feminino", 1),
        ("Feminino", "absent", 1),
        ("absent", "Masculino", 1),
        ("mixed", "unknown", 1),
    ]


def test_censored_patients_leave_the_risk_set(records):
    outcomes = [(1, 11, 1), (1, 30, 0), (2, 11, 0), (3, 21, 1), (4, 31, 0)]
    follow_ups = (
        {"id": i, "exam_ts": datetime(2024, 1, day), "cardio": cardio}
        for i, day, cardio in outcomes
    )
    df = records(*({"id": i} for i in range(1, 6)), {"id": 6, "cardio": 1}, *follow_ups)
    assert rows(histories.compute_onset_curves(df).drop("age_bin", "gender_label")) == [
        (0, 5, 0, 1, 1.0),
        (10, 4, 1, 1, 0.75),
        (20, 2, 1, 0, 0.375),
        (30, 1, 0, 1, 0.375),
    ]


def test_chart_labels_use_half_up_rounding(records):
    df = records(*[{}] * 15, {"gender": 2, "smoke": 1})
    report = {
        tuple(row)[:5]: tuple(row)[5:] for row in build_chart_report(df).collect()
    }
    assert len(report) == (3 + 3 + 1) * 2 + (3 + 4 * 2) * 12
    gender_cell = report["by_gender", "chol", "Normal", "all", "Masculino"]
    assert gender_cell == (1, 16, 1 / 16, "Total: 16", "6.3%")
    age_cell = report["by_age", "smoke", "Fumantes", "50–59", "Masculino"]
    assert age_cell == (1, 1, 1, "Total na faixa/gênero: 1", "100.0%")
    assert report["by_age", "bp", "Normal", "70+", "Feminino"][-1] == "0.0%"
    charts_without_bp = Charts(df.drop("bp_category_encoded"))
    for chart in ("by_gender", "by_age"):
        cells_df = chart_cells(charts_without_bp, chart, "bp", labels=False)
        assert cells_df.isEmpty() and cells_df.columns[-1] == "share"


def test_inspection_returns_preview_options_and_rejection_reason_per_upload(spark):
    lines = [
        "gluc,pulse,age,gender,cholesterol,smoke,bp_category_encoded",
        "3,high,730,2,9,7,10",
    ]
    files = [(1, "\n".join([*lines, *["2,NA,,1,1,x,2.0"] * 300])), (2, "age\n1")]
    files.append((3, "age,gender,cholesterol,gluc\nold,1,1,1"))
    uploads_df = create_small_dataframe(
        spark, files, "upload_id bigint, csv_text string"
    )
    first_row, *remaining_rows = inspection.preview(uploads_df).collect()
    assert tuple(remaining_rows[-1])[:3] == (1, 19, 10) and len(remaining_rows) == 199
    preview_values = [
        first_row.record[name] for name in ("pulse", "smoke", "age_years", "chol_label")
    ]
    assert preview_values == ["high", "1.0", "2.0", None]
    assert rows(
        inspection.options(uploads_df).filter("is_default"), "variable", "label"
    ) == [
        ("bp", "Código 2"),
        ("chol", "Normal"),
        ("gluc", "Acima do normal"),
    ]
    assert rows(inspection.refused(uploads_df)) == [
        (2, "lacks gender,cholesterol,gluc"),
        (3, "has an age that is no number"),
    ]


def test_decode_levels_handles_string_columns(spark, tmp_path):
    df = create_small_dataframe(
        spark, [(1, "2", "high")], "row_pos long, cholesterol string, gluc string"
    )
    df.write.parquet(f"{tmp_path}/patient_records.parquet")
    assert rows(steps.decode_levels(spark, tmp_path)) == [
        (1, "2", "high", "Acima do normal", None)
    ]


def test_operators_support_column_names_with_dots(spark):
    df = create_small_dataframe(
        spark, [(2, "x"), (1, "x"), (3, None)], "`no.` bigint, `a.b` string"
    )
    assert rows(counts.distinct_values(df, "a.b")) == [("x",)]
    assert rows(counts.group_counts(df, ["a.b"])) == [("x", 2)]
    assert rows(preview.preview_pages(df, "no.", n=1)) == [(0, 1, 1, "x")]
