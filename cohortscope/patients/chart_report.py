"""Category and rate chart data in a common schema, with dashboard display labels."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.labels import percent_label, add_prefix
from cohortscope.patients.charts import CATEGORY_COLUMNS, Charts, CategorySelector
from cohortscope.patients.vocabulary import (
    COHORT_TOTAL_PREFIX,
    FLAG_COLUMNS,
    STATUS_CODES,
    TOTAL_PREFIX,
)
from cohortscope.runtime import run_concurrently

BY_GENDER, BY_AGE = "by_gender", "by_age"
CELL_COLUMNS = (
    "chart",
    "variable",
    "value",
    "age_bin",
    "gender_label",
    "n",
    "total",
    "share",
)


def chart_cells(
    charts: Charts, chart: str, variable: str, labels: bool = True
) -> DataFrame:
    """Return chart data for all values of a category by gender, or of a category or flag by age.

    If `labels` is true, also add the formatted total and share, such as "Total: 16" and "6.3%".
    """
    if chart == BY_GENDER:
        cells_df = charts.category_by_gender(variable)
        columns = ["cat", F.lit("all"), "gender_label", "count", "total_cat", "perc"]
    elif chart != BY_AGE:
        raise ValueError(f"unknown chart {chart!r}; choose {BY_GENDER} or {BY_AGE}")
    elif variable in CATEGORY_COLUMNS:
        cells_df = charts.category_rate_by_age(variable, CategorySelector.EVERY)
        columns = ["value", "age_bin", "gender_label", "n_sel", "n_total", "proportion"]
    else:
        cells_df = charts.status_rate_by_age(variable, STATUS_CODES)
        columns = [
            "cohort",
            "age_bin",
            "gender_label",
            "n_status",
            "n_total",
            "proportion",
        ]
    standardized_df = cells_df.select(F.lit(chart), F.lit(variable), *columns).toDF(
        *CELL_COLUMNS
    )
    return _with_labels(standardized_df) if labels else standardized_df


def build_chart_report(prepared_df: DataFrame, labels: bool = True) -> DataFrame:
    """Union `chart_cells` for every chart whose columns are present, scanning the input once."""
    charts = Charts(prepared_df).condensed()
    flag_cols = [name for name in FLAG_COLUMNS if name in prepared_df.columns]
    variables_by_chart = {
        BY_GENDER: CATEGORY_COLUMNS,
        BY_AGE: [*CATEGORY_COLUMNS, *flag_cols],
    }
    builders = [
        partial(chart_cells, charts, chart, variable, labels=False)
        for chart, variables in variables_by_chart.items()
        for variable in variables
    ]
    report_df = reduce(
        DataFrame.union, run_concurrently(prepared_df.sparkSession, builders)
    )
    return _with_labels(report_df) if labels else report_df


def _with_labels(cells_df: DataFrame) -> DataFrame:
    total = F.col("total")
    category_total_label = F.when(
        F.col("chart") == BY_GENDER, add_prefix(TOTAL_PREFIX, total)
    )
    return cells_df.withColumns(
        {
            "total_label": category_total_label.otherwise(
                add_prefix(COHORT_TOTAL_PREFIX, total)
            ),
            "share_label": percent_label(F.col("n"), total),
        }
    )
