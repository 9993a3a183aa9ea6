"""Test column expressions on edge cases that naive Spark expressions get wrong."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortscope.functions import labels, numbers, predicates
from cohortscope.functions.bands import Bands
from cohortscope.patients import prepare
from cohortscope.patients.vocabulary import AGE_BANDS
from cohortscope.runtime import create_small_dataframe
from tests.helpers import collect_column


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, data_type, cases):
        df = create_small_dataframe(
            spark, [(value,) for value in cases], f"value {data_type}"
        )
        assert dict(zip(cases, collect_column(df, column_fn(F.col("value"))))) == cases

    return assert_outputs


def test_parse_number_accepts_only_finite_decimals(check):
    valid_cases = {"1": 1.0, " +1. ": 1.0, ".5": 0.5, "-2E-1": -0.2, "1e308": 1e308}
    invalid_inputs = [
        "",
        " ",
        ".",
        "1d",
        "1,0",
        "1\n",
        "\t1",
        "inf",
        "NaN",
        "1e999",
        "１",
        "0x1",
        None,
    ]
    check(
        numbers.parse_number, "string", {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )


def test_parse_number_rejects_long_invalid_input_without_backtracking(check):
    check(numbers.parse_number, "string", {"1" * 200_000 + "x": None})


def test_parse_integer_accepts_only_in_range_integer_literals(check):
    cases = {
        " +07": 7,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "1.0": None,
        "1e0": None,
    }
    check(lambda text: numbers.parse_integer(text, "int"), "string", cases)


def test_clip_preserves_nulls_and_fractions(check):
    cases = {None: None, -1.0: 0.0, 0.7: 0.7, 2.0: 1.0, math.inf: 1.0}
    check(lambda number: numbers.clip(number, 0, 1), "double", cases)


def test_flag_to_int_maps_fraction_to_zero(check):
    check(numbers.flag_to_int, "double", {0.7: 0, 1.0: 1, None: None})


def test_safe_ratio_returns_zero_for_zero_denominator(check):
    check(
        lambda denominator: numbers.safe_ratio(F.lit(1), denominator),
        "bigint",
        {0: 0.0, 4: 0.25},
    )


def test_outside_range_is_false_for_bounds_and_nulls(check):
    cases = {79: True, 80: False, 250: False, 251: True, None: False}
    check(lambda number: predicates.outside_range(number, 80, 250), "bigint", cases)


def test_bands_include_lower_bound_and_exclude_upper_bound(check):
    out_of_range = dict.fromkeys([-0.1, 120.0, math.nan, math.inf, None])
    check(
        AGE_BANDS.label,
        "double",
        {0.0: "<30", 29.99: "<30", 30.0: "30–39", **out_of_range},
    )


@pytest.mark.parametrize(
    ("edges", "names"), [((0, 1), ("a", "b")), ((0, 2, 2), ("a", "b"))]
)
def test_invalid_bands_raise_value_error(edges, names):
    with pytest.raises(ValueError):
        Bands(edges, names)


def test_strip_label_removes_only_leading_and_trailing_whitespace(check):
    zero_width = "\N{ZERO WIDTH SPACE}a"
    cases = {
        "\t A  b\xa0\r\n": "A  b",
        "\N{IDEOGRAPHIC SPACE}": "",
        zero_width: zero_width,
    }
    check(labels.strip_label, "string", {**cases, None: None})


def test_severity_ignores_case_and_padding_but_not_inner_spaces(check):
    check(
        prepare.severity_rank,
        "string",
        {" NORMAL": 0, "HTN Stage 2": 3, "Stage  1": 99, "": 99},
    )


def test_code_to_text_drops_decimal_point(check):
    check(labels.code_to_text, "double", {2.0: "2", -1.0: "-1", -0.0: "0", None: None})


@pytest.mark.parametrize("code", [0.5, math.inf, 1e30])
def test_code_to_text_raises_on_invalid_integer(check, code):
    with pytest.raises(PySparkException, match="not a whole number"):
        check(labels.code_to_text, "double", {code: None})


def test_percent_label_rounds_half_up(check):
    cases = {0: "0.0%", 1: "0.1%", 125: "6.3%", 1003: "50.2%", 2000: "100.0%"}
    check(lambda count: labels.percent_label(count, F.lit(2000)), "bigint", cases)
    check(lambda count: labels.percent_label(count, count), "bigint", {0: "0.0%"})


def test_cohort_label_falls_back_to_default_for_unknown_flag(check):
    cases = {"alco": "Quem não consome álcool", "diabetes": "Negativos"}
    check(lambda metric: prepare.cohort_label(metric, F.lit(0)), "string", cases)
