"""Dashboard chart data: counts by gender, rates by age, and filter options."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.expressions import array_of, alias_columns
from cohortscope.functions.labels import is_invalid_code, percent_label, add_prefix
from cohortscope.functions.predicates import match_indicator
from cohortscope.operators import cohorts
from cohortscope.operators.columns import (
    clip_flags,
    is_numeric,
    normalize_category,
    require_columns,
)
from cohortscope.operators.counts import tally
from cohortscope.operators.grids import cross_join_domains
from cohortscope.operators.ordering import code_order
from cohortscope.patients import variables
from cohortscope.patients.prepare import cohort_label, severity_order, status_label
from cohortscope.patients.vocabulary import (
    AGE_BANDS,
    BP_CLASS_COLUMN,
    CODE_PREFIX,
    FLAG_COLUMNS,
    GENDERS,
    LEVELS,
    STATUS_CODES,
    TOTAL_PREFIX,
)
from cohortscope.runtime import materialize

# Maps each supported categorical variable to its column in the prepared table.
CATEGORY_COLUMNS = {"bp": BP_CLASS_COLUMN, "chol": "chol_label", "gluc": "gluc_label"}
LEVEL_VARIABLES = ("chol", "gluc")


class CategorySelector(Enum):
    """Sentinels for selecting the first or all values of a category."""

    FIRST = "the first option"
    EVERY = "every option"


@dataclass(frozen=True)
class Charts:
    """Chart queries over a prepared table, with an optional frequency `weight` column.

    Duplicate and implausible records are included. Counts always list both genders; rates
    list all age bands for the genders that occur anywhere in the table.
    """

    prepared: DataFrame
    weight: str | None = None

    def condensed(self) -> Self:
        """Return equivalent charts over a summary materialized in one scan, for repeated use."""
        columns = self.prepared.columns
        statuses = {
            name: variables.status(name) for name in FLAG_COLUMNS if name in columns
        }
        category_cols = [name for name in CATEGORY_COLUMNS.values() if name in columns]
        summary_df = self._count(
            _age_band_lower_bound(), *alias_columns(statuses), *category_cols
        )
        return type(self)(materialize(summary_df), "count")

    def without_bad_codes(self) -> Self:
        """Return charts without the blood-pressure class column if it has a non-integer code."""
        if (
            self._has_bp_codes
            and not self.prepared.filter(
                is_invalid_code(F.col(BP_CLASS_COLUMN))
            ).isEmpty()
        ):
            return type(self)(self.prepared.drop(BP_CLASS_COLUMN), self.weight)
        return self

    def status_by_gender(self, metric: str | Sequence[str] = "cardio") -> DataFrame:
        """Count positives and negatives per flag, with each gender's share of the status."""
        metrics = _as_list(metric)
        cells_df = cohorts.declared_distribution(
            self._statuses(metrics).withColumnRenamed("observed", "status_code"),
            {"metric": metrics, "status_code": STATUS_CODES},
            "gender_label",
            GENDERS,
            "count",
        )
        status_total = F.col("total_cat")
        return cells_df.select(
            "metric",
            "gender_label",
            "status_code",
            status_label(F.col("status_code")).alias("status"),
            "count",
            status_total.alias("total_status"),
            "perc",
            add_prefix(TOTAL_PREFIX, status_total).alias("total_label"),
            percent_label(F.col("count"), status_total).alias("perc_label"),
        )

    def status_rate_by_age(
        self, metric: str | Sequence[str] = "cardio", status: int | Sequence[int] = 1
    ) -> DataFrame:
        """Compute the rate of a status per age band and gender, excluding missing flags."""
        status_codes = _as_list(status)
        if not set(status_codes) <= set(STATUS_CODES):
            raise ValueError(f"a status is 1 or 0, not {status!r}")
        counts_df = self._statuses(_as_list(metric), _age_band_lower_bound())
        rates_df = _rate_by_age(
            cross_join_domains(counts_df, {"status_code": status_codes}),
            (F.col("observed") == F.col("status_code")).cast("int"),
            "metric",
            "status_code",
        )
        cohort = cohort_label(F.col("metric"), F.col("status_code"))
        return rates_df.withColumnRenamed("n_sel", "n_status").withColumn(
            "cohort", cohort
        )

    def category_by_gender(self, variable: str = "bp") -> DataFrame:
        """Count records per category and gender, with each gender's share of the category.

        The result lists all three cholesterol or glucose levels, but only the observed
        blood-pressure classes.
        """
        counts_df = self._categories(variable).withColumnRenamed("value", "cat")
        if variable not in LEVEL_VARIABLES:
            return cohorts.observed_distribution(
                counts_df, "cat", "gender_label", GENDERS, self._bp_order, "count"
            )
        domains = {"cat": LEVELS}
        cells_df = cohorts.declared_distribution(
            counts_df, domains, "gender_label", GENDERS, "count"
        )
        position = F.array_position(array_of(LEVELS), F.col("cat")).cast("int")
        return cells_df.select(position.alias("position"), "*")

    def level_options(
        self, level_variables: Sequence[str] = LEVEL_VARIABLES
    ) -> DataFrame:
        """Return each variable's observed levels in declared order; the first is the default."""
        labels = {name: F.col(CATEGORY_COLUMNS[name]) for name in level_variables}
        distinct_df = self.prepared.select(*alias_columns(labels)).distinct()
        unpivoted_df = distinct_df.unpivot([], list(labels), "variable", "value")
        levels_df = cohorts.observed_levels(
            unpivoted_df, "value", LEVELS, within=["variable"]
        )
        return levels_df.select("variable", *option_columns(F.col("value")))

    def options(self, variable: str = "chol") -> DataFrame:
        """Return a category's selectable values in order; the first is the default."""
        if variable in LEVEL_VARIABLES:
            return self.level_options([variable]).drop("variable")
        value = F.col("value")
        values_df = cohorts.observed_values(
            self._categories(variable), "value", self._bp_order
        )
        label = add_prefix(CODE_PREFIX, value) if self._has_bp_codes else value
        return values_df.select(*option_columns(label))

    def category_rate_by_age(
        self,
        variable: str = "chol",
        value: str | int | CategorySelector | None = CategorySelector.FIRST,
    ) -> DataFrame:
        """Compute the proportion of records with a category value, per age band and gender.

        Returns no rows if `value` is None. Records with a missing level or label are excluded from
        the denominator, while records with a missing numeric class code are included.
        """
        counts_df = self._categories(variable, _age_band_lower_bound())
        include_missing = variable == "bp" and self._has_bp_codes
        if value is CategorySelector.EVERY:
            rates_df = cohorts.category_rates_by_band(
                counts_df,
                F.col("age_years"),
                AGE_BANDS,
                "gender_label",
                GENDERS,
                "value",
                include_missing,
                "count",
            )
            return rates_df.withColumnRenamed("band", "age_bin")
        if CATEGORY_COLUMNS[variable] not in self.prepared.columns:
            value = None
        if value is CategorySelector.FIRST:
            value = cohorts.default_option(self.options(variable)).first().value
        in_denominator = F.col("value").isNotNull() | F.lit(include_missing)
        indicator = F.when(in_denominator, match_indicator(F.col("value"), str(value)))
        rates_df = _rate_by_age(counts_df, indicator).select(
            F.lit(str(value)).alias("value"), "*"
        )
        return rates_df.limit(0) if value is None else rates_df

    @property
    def _has_bp_codes(self) -> bool:
        return BP_CLASS_COLUMN in self.prepared.columns and is_numeric(
            self.prepared, BP_CLASS_COLUMN
        )

    @property
    def _bp_order(self) -> cohorts.Ordering:
        return code_order if self._has_bp_codes else severity_order

    def _count(self, *group_cols: Column | str) -> DataFrame:
        return tally(self.prepared, ["gender_label", *group_cols], self.weight)

    def _statuses(self, metrics: Sequence[str], *group_cols: Column) -> DataFrame:
        """Count records by gender, `metric` and `observed` status in a single pass."""
        require_columns(self.prepared.columns, metrics)
        clipped_df = clip_flags(
            self.prepared, [name for name in metrics if name not in FLAG_COLUMNS]
        )
        statuses = {name: variables.status(name) for name in metrics}
        counts_df = tally(
            clipped_df,
            ["gender_label", *group_cols, *alias_columns(statuses)],
            self.weight,
        )
        id_cols = [name for name in counts_df.columns if name not in metrics]
        return counts_df.unpivot(id_cols, list(metrics), "metric", "observed")

    def _categories(self, variable: str, *group_cols: Column) -> DataFrame:
        """Count by gender and `value`, normalizing after aggregation to avoid per-record work."""
        if variable not in CATEGORY_COLUMNS:
            raise ValueError(
                f"unknown variable {variable!r}; choose from {list(CATEGORY_COLUMNS)}"
            )
        category_col = CATEGORY_COLUMNS[variable]
        if category_col not in self.prepared.columns:
            return (
                self._count(*group_cols)
                .withColumn("value", F.lit(None).cast("string"))
                .limit(0)
            )
        counts_df = self._count(*group_cols, category_col)
        value = (
            F.col(category_col)
            if variable in LEVEL_VARIABLES
            else normalize_category(counts_df, category_col)
        )
        return counts_df.withColumn("value", value).drop(category_col)


def option_columns(label: Column) -> list[Column | str]:
    """Return the columns of an option list, for rows that have a `position` and a `value`."""
    return [
        "position",
        label.alias("label"),
        "value",
        (F.col("position") == 1).alias("is_default"),
    ]


def _age_band_lower_bound() -> Column:
    """Round age down to its band's lower bound, since charts need no finer granularity."""
    position = AGE_BANDS.position(F.col("age_years"))
    return F.try_element_at(array_of(AGE_BANDS.edges), position).alias("age_years")


def _rate_by_age(counts_df: DataFrame, indicator: Column, *keys: str) -> DataFrame:
    group_cols = [*keys, "gender_label"]
    rates_df = cohorts.rate_by_band(
        counts_df, F.col("age_years"), AGE_BANDS, group_cols, indicator, "count"
    )
    other_cols = [name for name in rates_df.columns if name not in keys]
    return rates_df.select(*keys, *other_cols).withColumnRenamed("band", "age_bin")


def _as_list(selection: str | int | Sequence) -> list:
    return (
        [selection]
        if isinstance(selection, (str, int))
        else list(dict.fromkeys(selection))
    )
