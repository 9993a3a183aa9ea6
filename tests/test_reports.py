"""Tests for preparation, quality reports and charts on hand-verified records and incomplete schemas."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortscope.operators import duplicates, preview, profile
from cohortscope.patients.charts import Charts, CategorySelector
from cohortscope.patients.prepare import prepare_patients
from cohortscope.patients.quality import quality_report, sanity_report
from cohortscope.patients.vocabulary import (
    BP_CLASS_COLUMN,
    FLAG_COLUMNS,
    REQUIRED_COLUMNS,
)
from cohortscope.runtime import materialize
from cohortscope.sources.csv_export import scan_csv
from tests.edge_cases import CARDIO_RATES, rates_by_gender
from tests.helpers import rows

BP_LABELS = [
    "Normal",
    "normal",
    "Elevated",
    "Hypertension Stage 1",
    "stage 1",
    "Hypertension Stage 2",
    "Hypertensive Crisis",
    "Unknown",
]


@pytest.fixture(scope="module")
def raw(spark, edge_csv):
    return materialize(scan_csv(spark, edge_csv))


@pytest.fixture(scope="module")
def prepared(raw):
    return prepare_patients(raw)


@pytest.fixture(scope="module")
def coded(prepared):
    codes = F.expr(
        "CASE id WHEN 1 THEN 10D WHEN 2 THEN 2D WHEN 4 THEN 1D WHEN 5 THEN 'NaN' END"
    )
    return prepared.withColumn(BP_CLASS_COLUMN, codes)


def section(report, name):
    return {item: value for section_name, item, value in report if section_name == name}


def get_ordered_counts(chart_df):
    return [count for *_, count in rows(chart_df, "position", "gender_label", "count")]


def test_prepare_patients_is_idempotent(prepared):
    reprocessed_df = prepare_patients(prepared)
    assert reprocessed_df.dtypes == prepared.dtypes
    assert rows(reprocessed_df) == rows(prepared)


@pytest.mark.parametrize("name", REQUIRED_COLUMNS)
def test_prepare_patients_raises_on_missing_required_column(raw, name):
    with pytest.raises(ValueError, match=name):
        prepare_patients(raw.drop(name))


def test_derived_column_overwrites_input_column_with_same_name(raw, prepared):
    result_df = prepare_patients(raw.withColumn("age_years", F.lit("old")))
    assert rows(result_df, *prepared.columns) == rows(prepared)


def test_quality_report_computes_metrics_on_prepared_records(prepared):
    report = quality_report(prepared).collect()
    single_null_columns = "age height weight ap_hi cholesterol smoke cardio age_years gender_label".split()
    assert section(report, "shape") == {"rows": 12, "columns": 18}
    assert section(report, "duplicates") == {"rows": 1, "id": 3}
    assert list(section(report, "sanity").values()) == [1, 3, 3, 3, 3]
    assert section(report, "missing") == {
        **dict.fromkeys(prepared.columns, 0),
        **dict.fromkeys(single_null_columns, 1),
        **dict.fromkeys(["id", BP_CLASS_COLUMN, "chol_label"], 2),
    }


def test_quality_report_handles_missing_optional_columns(raw):
    report = quality_report(
        prepare_patients(raw.drop("id", "height", *FLAG_COLUMNS))
    ).collect()
    assert section(report, "duplicates") == {"rows": 1}
    assert section(report, "sanity")["height: coluna ausente"] is None
    assert rows(duplicates.duplicate_keys(raw.drop("id"), ["id"])) == [(None,)]


def test_missing_bp_column_replaces_bp_checks_with_single_notice(raw):
    assert rows(sanity_report(raw.drop("ap_lo", "weight"))) == [
        (1, "ap_hi/ap_lo: coluna(s) ausente(s)", None, True),
        (4, "height fora [120, 220] cm", 3, False),
        (5, "weight: coluna ausente", None, True),
    ]


def test_sanity_report_returns_three_notices_without_measurement_columns(raw):
    assert rows(sanity_report(raw.select("id")), "position") == [(1,), (4,), (5,)]


def test_column_names_with_dots_and_backticks_are_profiled(prepared):
    df = prepared.withColumns(
        {"a.b": F.lit(float("nan")), "c`d e": F.lit(1), "count": F.lit(1)}
    )
    missing = section(quality_report(df).collect(), "missing")
    assert (missing["a.b"], missing["c`d e"]) == (12, 0)
    assert dict(rows(profile.null_counts(df), "column_name", "missing")) == missing
    assert (
        dict(rows(profile.catalog_profile({"odd": df}), "column_name", "missing"))
        == missing
    )


def test_status_charts_default_to_cardio(prepared):
    counts = rows(
        Charts(prepared).status_by_gender(), "status_code", "gender_label", "count"
    )
    assert [count for *_, count in counts] == [3, 0, 3, 4]
    assert (
        rates_by_gender(Charts(prepared).status_rate_by_age(), "n_status")
        == CARDIO_RATES
    )


def test_status_counts_sum_to_cohort_total(prepared):
    rates_df = Charts(prepared).status_rate_by_age(FLAG_COLUMNS, [1, 0])
    totals_df = rates_df.groupBy("metric", "age_bin", "gender_label", "n_total").sum(
        "n_status"
    )
    assert all(row[-1] == row.n_total for row in totals_df.collect())


def test_status_chart_accepts_custom_flag_column(prepared):
    charts = Charts(
        prepared.withColumn("diabetes", (F.col("cardio") * 1.2).cast("string"))
    )
    rates_df = charts.status_rate_by_age("diabetes")
    assert rates_by_gender(rates_df, "n_status") == CARDIO_RATES
    assert set(rows(rates_df, "cohort")) == {("Positivos",)}


def test_charts_raise_on_invalid_selection(prepared):
    charts = Charts(prepared.drop("smoke"))
    for chart in (charts.status_by_gender, charts.status_rate_by_age):
        with pytest.raises(ValueError, match="smoke"):
            chart("smoke")
    for chart in (
        charts.category_by_gender,
        charts.options,
        charts.category_rate_by_age,
    ):
        with pytest.raises(ValueError, match="pulse"):
            chart("pulse")
    with pytest.raises(ValueError, match="2"):
        charts.status_rate_by_age(status=2)


def test_unobserved_level_has_zero_count_and_is_excluded_from_options(prepared):
    assert get_ordered_counts(Charts(prepared).category_by_gender("chol")) == [
        4,
        1,
        0,
        0,
        0,
        4,
    ]
    assert rows(
        Charts(prepared).options("chol"), "position", "value", "is_default"
    ) == [
        (1, "Normal", True),
        (2, "Muito acima do normal", False),
    ]


def test_bp_labels_are_sorted_by_severity(prepared):
    assert rows(Charts(prepared).options("bp"), "position", "value") == [
        *enumerate(BP_LABELS, 1)
    ]
    counts = get_ordered_counts(Charts(prepared).category_by_gender())
    assert counts == [1, 0, 0, 1, 0, 2, 1, 0, 1, 0, 0, 2, 1, 0, 0, 0]


def test_category_rate_uses_selected_label(prepared):
    assert rates_by_gender(
        Charts(prepared).category_rate_by_age("bp", "Elevated"), "n_sel"
    ) == {
        "Feminino": [(0, 1), (0, 1), (0, 0), (0, 1), (0, 1), (0, 0)],
        "Masculino": [(0, 0), (0, 0), (1, 1), (1, 3), (0, 0), (0, 0)],
    }


@pytest.mark.parametrize(
    ("table", "variable", "first"),
    [
        ("prepared", "gluc", "Normal"),
        ("prepared", "bp", "Normal"),
        ("coded", "bp", "1"),
    ],
)
def test_category_rate_defaults_to_first_option(request, table, variable, first):
    charts = Charts(request.getfixturevalue(table))
    rates_df = charts.category_rate_by_age(variable, CategorySelector.EVERY)
    assert rows(charts.category_rate_by_age(variable)) == rows(
        rates_df.filter(rates_df.value == first)
    )
    empty_df = charts.category_rate_by_age(variable, None)
    assert empty_df.isEmpty() and empty_df.dtypes == rates_df.dtypes


def test_float_codes_are_ordered_and_counted_as_integers(coded):
    options = rows(Charts(coded).options("bp"), "position", "label", "value")
    assert options == [
        (1, "Código 1", "1"),
        (2, "Código 2", "2"),
        (3, "Código 10", "10"),
    ]
    assert get_ordered_counts(Charts(coded).category_by_gender("bp")) == [
        0,
        2,
        1,
        0,
        1,
        0,
    ]


def test_denominator_includes_records_with_missing_code(coded):
    rates = rates_by_gender(Charts(coded).category_rate_by_age("bp", 1), "n_sel")
    assert (rates["Feminino"][3], rates["Masculino"][3]) == ((0, 2), (2, 3))


def test_fractional_codes_are_rejected(coded):
    with pytest.raises(PySparkException, match="not a whole number: 0.5"):
        Charts(
            coded.withColumn(BP_CLASS_COLUMN, F.col(BP_CLASS_COLUMN) / 2)
        ).category_by_gender("bp").collect()


def test_bp_charts_are_empty_without_bp_class_column(prepared):
    def build_bp_charts(df):
        charts = Charts(df)
        rate_dfs = [
            charts.category_rate_by_age("bp", value)
            for value in (*CategorySelector, "Normal")
        ]
        return [charts.category_by_gender("bp"), charts.options("bp"), *rate_dfs]

    for empty_df, baseline_df in zip(
        build_bp_charts(prepared.drop(BP_CLASS_COLUMN)), build_bp_charts(prepared)
    ):
        assert empty_df.isEmpty() and empty_df.dtypes == baseline_df.dtypes


def test_unobserved_gender_appears_in_counts_but_not_rates(prepared):
    female_charts = Charts(prepared.filter("gender = 1"))
    assert female_charts.status_by_gender().count() == 4
    assert female_charts.status_rate_by_age().count() == 6
    assert (
        female_charts.category_rate_by_age("chol", CategorySelector.EVERY).count() == 6
    )


def test_preaggregated_charts_match_row_level_charts(prepared):
    def build_sample_charts(charts):
        rates_df = charts.category_rate_by_age("bp", CategorySelector.EVERY)
        return [
            charts.status_rate_by_age(FLAG_COLUMNS, [1, 0]),
            charts.category_by_gender("gluc"),
            rates_df,
        ]

    baseline = Charts(prepared)
    for expected, actual in zip(
        build_sample_charts(baseline), build_sample_charts(baseline.condensed())
    ):
        assert rows(actual) == rows(expected)


def test_preview_page_returns_requested_page(spark):
    df = spark.range(75, 0, -3, numPartitions=4)
    last_page = [(2, position, 60 + 3 * position) for position in range(1, 6)]
    assert rows(preview.preview_page(df, "id", 2)) == last_page
    assert preview.preview_page(df, "id", 3).isEmpty()
    with pytest.raises(ValueError):
        preview.preview_page(df, "id", -1)


def test_preview_prefixes_conflicting_source_columns(spark):
    df = spark.range(7, 8).select(
        F.col("id").alias("position"), F.lit("iv").alias("page")
    )
    preview_row = preview.preview_pages(df, "position").first().asDict()
    assert preview_row == {
        "page": 0,
        "position": 1,
        "source_position": 7,
        "source_page": "iv",
    }
