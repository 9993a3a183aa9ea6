"""Data quality checks that report issues in patient records without modifying them."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.expressions import any_of, zip_rows
from cohortscope.functions.numbers import total
from cohortscope.functions.predicates import column_less_than, outside_range
from cohortscope.operators import profile
from cohortscope.operators.columns import numeric, missing_to_null
from cohortscope.operators.counts import with_group_share, tally
from cohortscope.operators.duplicates import (
    COPY_COUNT_COLUMN,
    distinct_with_counts,
    duplicate_keys,
    count_duplicates,
)
from cohortscope.operators.grids import fill_declared_groups
from cohortscope.operators.rules import (
    Rule,
    RuleGroup,
    count_range_violations,
    build_report_entries,
    build_rule_report,
)
from cohortscope.patients.prepare import (
    add_derived_columns,
    age_in_years,
    severity_rank,
)
from cohortscope.patients.variables import VALID_CODES, status, valid_value
from cohortscope.patients.vocabulary import (
    BP_CLASS_COLUMN,
    DERIVED_COLUMNS,
    FLAG_COLUMNS,
    LOADER_COLUMNS,
    PATIENT_COLUMNS,
    PLAUSIBLE_RANGES,
    SEVERITIES,
)


def _build_range_rule(name: str, unit: str = "") -> Rule:
    low = PLAUSIBLE_RANGES[name].low
    high = PLAUSIBLE_RANGES[name].high
    label = f"{name} fora [{low}, {high}] {unit}".rstrip()
    return Rule(label, (name,), partial(outside_range, low=low, high=high))


# Plausibility rules with their report labels, and the messages reported for missing columns.
SANITY_GROUPS = (
    RuleGroup(
        (
            Rule("ap_hi < ap_lo", ("ap_hi", "ap_lo"), column_less_than),
            _build_range_rule("ap_hi"),
            _build_range_rule("ap_lo"),
        ),
        "ap_hi/ap_lo: coluna(s) ausente(s)",
    ),
    RuleGroup((_build_range_rule("height", "cm"),), "height: coluna ausente"),
    RuleGroup((_build_range_rule("weight", "kg"),), "weight: coluna ausente"),
)
SANITY_RULES = tuple(rule for group in SANITY_GROUPS for rule in group.rules)

# Columns on which data stewards can configure range checks.
CHECKABLE_COLUMNS = tuple(
    name for name in PATIENT_COLUMNS if name not in ("id", "smoke", BP_CLASS_COLUMN)
)


def is_implausible(records: DataFrame) -> Column:
    """Return whether a record violates any plausibility rule."""
    return any_of(rule.broken(records) for rule in SANITY_RULES)


def is_incomplete(records: DataFrame) -> Column:
    """Return whether a record has a null or NaN in any patient column."""
    return any_of(missing_to_null(records, name).isNull() for name in PATIENT_COLUMNS)


def sanity_report(records: DataFrame) -> DataFrame:
    """Report the violations of each plausibility rule, or a message if its columns are missing."""
    return build_rule_report(records, SANITY_GROUPS)


def quality_report(prepared: DataFrame) -> DataFrame:
    """Report a prepared table's shape, missing values, duplicates and violations, one metric per row.

    All counts except duplicate ids use the distinct rows weighted by their occurrence counts, so
    only one full table scan is needed. Derived columns can be recomputed, so they are dropped before
    the deduplication shuffle and added back afterwards.
    """
    records = prepared.drop(*LOADER_COLUMNS)
    deduplicated = add_derived_columns(
        distinct_with_counts(records.drop(*DERIVED_COLUMNS))
    )

    def count_where(condition: Column | None) -> Column:
        return (
            F.lit(None)
            if condition is None
            else total(F.when(condition, F.col(COPY_COUNT_COLUMN)))
        )

    metrics = [
        ("shape", "rows", total(COPY_COUNT_COLUMN)),
        ("shape", "columns", len(records.columns)),
        *(
            ("missing", name, count_where(missing_to_null(deduplicated, name).isNull()))
            for name in records.columns
        ),
        *(
            ("sanity", label, count_where(cond))
            for _, label, cond in build_report_entries(deduplicated, SANITY_GROUPS)
        ),
        ("duplicates", "rows", count_duplicates()),
    ]
    sections, names, values = zip(*metrics)
    report = deduplicated.agg(zip_rows(section=sections, item=names, value=values))
    if "id" not in records.columns:
        return report
    duplicate_ids = duplicate_keys(records, ["id"])
    return report.union(
        duplicate_ids.select(F.lit("duplicates"), F.lit("id"), "duplicate_keys")
    )


def audit_recoded_columns(records: DataFrame) -> DataFrame:
    """Count the raw values of each recoded column by recoding outcome (ok, clipped, unmapped, etc.)."""
    audited_columns = [
        name for name in ("age", *VALID_CODES, *FLAG_COLUMNS) if name in records.columns
    ]
    parsed = records.select(
        *(
            missing_to_null(records, name).isNull().alias(f"no_{name}")
            for name in audited_columns
        ),
        *(numeric(records, name).alias(name) for name in audited_columns),
    )
    outcomes = {name: _recode_outcome(name) for name in audited_columns}
    combination_counts = tally(parsed.withColumns(outcomes), audited_columns)
    unpivoted = combination_counts.unpivot(
        "count", audited_columns, "column_name", "outcome"
    )
    counts = tally(unpivoted, ["column_name", "outcome"], "count")
    shares = with_group_share(counts, ["column_name"], share_name="share")
    return shares.select("column_name", "outcome", F.col("count").alias("n"), "share")


def _recode_outcome(name: str) -> Column:
    number = F.col(name)
    outcome = F.when(F.col(f"no_{name}"), "missing").when(number.isNull(), "unparsed")
    if name == "age":
        outcome = outcome.when(
            ~PLAUSIBLE_RANGES["age_years"].contains(age_in_years(number)), "no_band"
        )
    elif name in VALID_CODES:
        outcome = outcome.when(~number.isin(*VALID_CODES[name]), "unmapped")
    else:
        outcome = outcome.when(outside_range(number, 0, 1), "clipped")
        outcome = outcome.when((number > 0) & (number < 1), "fraction")
    return outcome.otherwise("ok")


def missing_patterns(prepared: DataFrame) -> DataFrame:
    """Report missing-value patterns across patient columns and the heart-disease rate of each."""
    return profile.missing_patterns(
        prepared, PATIENT_COLUMNS, case_rate=F.avg(status("cardio"))
    )


def configured_rule_violations(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Count violations of each range check in the data stewards' `rules` table, using raw values."""
    return count_range_violations(records, rules, CHECKABLE_COLUMNS, scope="gender")


def severity_from_pressures(systolic: Column, diastolic: Column) -> Column:
    """Classify blood-pressure severity from 0 to 4 according to the 2017 ACC/AHA guideline."""
    return (
        F.when((systolic > 180) | (diastolic > 120), 4)
        .when((systolic >= 140) | (diastolic >= 90), 3)
        .when((systolic >= 130) | (diastolic >= 80), 2)
        .when(systolic >= 120, 1)
        .otherwise(0)
    )


def compute_bp_label_agreement(records: DataFrame) -> DataFrame:
    """Cross-tabulate the recorded blood-pressure class with the one derived from plausible readings."""
    comparable = records.filter(
        F.col(BP_CLASS_COLUMN).isNotNull()
        & (valid_value("ap_hi") >= valid_value("ap_lo"))
    )
    measured_rank = severity_from_pressures(F.col("ap_hi"), F.col("ap_lo")).alias(
        "measured_rank"
    )
    label_counts = tally(comparable, [measured_rank, BP_CLASS_COLUMN])
    label_rank = severity_rank(F.col(BP_CLASS_COLUMN)).alias("label_rank")
    grid = {"measured_rank": SEVERITIES[:-1], "label_rank": SEVERITIES}
    confusion_matrix = fill_declared_groups(
        tally(label_counts, ["measured_rank", label_rank], "count"), grid
    )
    return with_group_share(confusion_matrix, ["measured_rank"]).drop("total")
