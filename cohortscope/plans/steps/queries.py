"""Individual report transformations, each run in isolation on a full table.

Use them to debug an unexpected result: they show a step's output for each record or value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions import labels, numbers, predicates
from cohortscope.functions.expressions import alias_columns
from cohortscope.operators import (
    cohorts,
    columns,
    counts,
    duplicates,
    grids,
    ordering,
    preview,
    profile,
    rules,
)
from cohortscope.patients import prepare
from cohortscope.patients.charts import Charts
from cohortscope.patients.quality import SANITY_RULES, is_implausible, is_incomplete
from cohortscope.patients.variables import COHORT_DOMAINS, age_bin, status
from cohortscope.patients.vocabulary import (
    AGE_BANDS,
    BP_CLASS_COLUMN,
    CODE_PREFIX,
    FLAG_COLUMNS,
    GENDERS,
    LEVELS,
    LOADER_COLUMNS,
    MEASUREMENT_COLUMNS,
    PLAUSIBLE_RANGES,
    TOTAL_PREFIX,
)
from cohortscope.plans.inputs import (
    read_prepared_coded_records,
    read_prepared_records,
    read_raw_records,
)
from cohortscope.sources import json_lines
from cohortscope.sources.tables import read_table


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each record of the coded registry as a JSON object."""
    return json_lines.to_json_records(read_table(spark, data_dir, "coded_records"))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ID and blood-pressure columns and rename them to their clinical names."""
    renames = {"id": "patient_id", "ap_hi": "systolic", "ap_lo": "diastolic"}
    return columns.project_columns(
        read_raw_records(spark, data_dir), ["row_pos", *renames], renames
    )


def age_in_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's age from days to years."""
    return _select_per_record(
        spark, data_dir, "age", age_years=prepare.age_in_years(F.col("age"))
    )


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to an age band."""
    band = AGE_BANDS.label(prepare.age_in_years(F.col("age")))
    return _select_per_record(spark, data_dir, "age", age_bin=band)


def decode_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's gender code to its label."""
    label = prepare.decode_gender(
        columns.numeric(read_raw_records(spark, data_dir), "gender")
    )
    return _select_per_record(spark, data_dir, "gender", gender_label=label)


def decode_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's cholesterol and glucose levels to their labels."""
    levels = prepare.decode_levels(read_raw_records(spark, data_dir))
    return _select_per_record(spark, data_dir, "cholesterol", "gluc", **levels)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each record's flags to numbers without clipping them."""
    records = read_raw_records(spark, data_dir)
    flags = {name: columns.numeric(records, name) for name in FLAG_COLUMNS}
    return records.select("row_pos", *alias_columns(flags))


def clip_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each record's flags to the range [0, 1]."""
    return columns.clip_flags(
        read_raw_records(spark, data_dir).select("row_pos", *FLAG_COLUMNS), FLAG_COLUMNS
    )


def flag_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's clipped flags to binary statuses (0 or 1)."""
    return clip_flags(spark, data_dir).withColumns(
        {name: status(name) for name in FLAG_COLUMNS}
    )


def status_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each record's heart-disease status."""
    label = prepare.status_label(status("cardio"))
    return clip_flags(spark, data_dir).select("row_pos", label.alias("status"))


def cohort_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each record's flags with the corresponding cohort labels."""
    cohort_labels = {
        name: prepare.cohort_label(F.lit(name), status(name)) for name in FLAG_COLUMNS
    }
    return clip_flags(spark, data_dir).withColumns(cohort_labels)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records that are missing height, weight or either blood-pressure value."""
    return columns.drop_missing(
        _select_per_record(spark, data_dir, *MEASUREMENT_COLUMNS), MEASUREMENT_COLUMNS
    )


def outside_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each measurement that is outside its plausible range."""
    records = read_raw_records(spark, data_dir)
    out_of_range_flags = {
        f"bad_{name}": predicates.outside_range(
            columns.numeric(records, name),
            PLAUSIBLE_RANGES[name].low,
            PLAUSIBLE_RANGES[name].high,
        )
        for name in MEASUREMENT_COLUMNS
    }
    return records.select("row_pos", *alias_columns(out_of_range_flags))


def column_less_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records whose systolic pressure is below their diastolic pressure."""
    is_swapped = predicates.column_less_than(F.col("ap_hi"), F.col("ap_lo"))
    return _select_per_record(
        spark, data_dir, "ap_hi", "ap_lo", pressure_swapped=is_swapped
    )


def match_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an indicator that is 1 for records with normal cholesterol and 0 otherwise."""
    is_normal = predicates.match_indicator(
        prepare.decode_level(F.col("cholesterol")), LEVELS[0]
    )
    return _select_per_record(spark, data_dir, "cholesterol", is_normal=is_normal)


def strip_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw blood-pressure label with its stripped form and record count."""
    return _count_raw_bp_labels(spark, data_dir).withColumn(
        "label", labels.strip_label(F.col(BP_CLASS_COLUMN))
    )


def severity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw blood-pressure label with its severity rank and record count."""
    return _count_raw_bp_labels(spark, data_dir).withColumn(
        "rank", prepare.severity_rank(F.col(BP_CLASS_COLUMN))
    )


def code_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw blood-pressure code with its string form and record count."""
    code_counts = counts.group_counts(
        read_table(spark, data_dir, "coded_records"), [BP_CLASS_COLUMN]
    )
    return code_counts.withColumn("code", labels.code_to_text(F.col(BP_CLASS_COLUMN)))


def normalize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per blood-pressure class in both registries, normalizing labels and codes."""

    def count_bp_classes(table: str) -> DataFrame:
        raw_counts = counts.group_counts(
            read_table(spark, data_dir, table), [BP_CLASS_COLUMN]
        )
        category = columns.normalize_category(raw_counts, BP_CLASS_COLUMN)
        return raw_counts.select(
            F.lit(table).alias("source"), category.alias("cat"), "count"
        )

    combined_counts = count_bp_classes("patient_records").union(
        count_bp_classes("coded_records")
    )
    return counts.tally(combined_counts, ["source", "cat"], "count")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the prepared records."""
    return profile.table_shape(_read_prepared_without_metadata(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the prepared records."""
    return profile.null_counts(_read_prepared_without_metadata(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate records after clipping their flags."""
    records = read_raw_records(spark, data_dir).drop(*LOADER_COLUMNS)
    return duplicates.duplicate_rows(prepare.clean_values(records))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records that duplicate another record's ID."""
    return duplicates.duplicate_keys(read_raw_records(spark, data_dir), ["id"])


def count_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per sanity rule, records that violate any rule, and incomplete records."""
    records = read_raw_records(spark, data_dir)
    violations = {rule.name: rule.broken(records) for rule in SANITY_RULES}
    violations.update(
        implausible=is_implausible(records), incomplete=is_incomplete(records)
    )
    return rules.count_violations(records, violations)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw values of the smoking flag."""
    return counts.distinct_values(read_raw_records(spark, data_dir), "smoke")


def group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the coded registry's records per observed combination of glucose level and gender."""
    prepared = read_prepared_coded_records(spark, data_dir)
    return counts.group_counts(prepared, ["gluc_label", "gender_label"])


def group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the counts by glucose level and gender into one total per level."""
    return counts.group_totals(
        group_counts(spark, data_dir), ["gluc_label"], total="count"
    )


def attach_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each glucose level's total onto its counts by gender."""
    gender_counts = group_counts(spark, data_dir)
    totals = counts.group_totals(gender_counts, ["gluc_label"], total="count")
    return counts.join_totals(gender_counts, totals, {"gluc_label": LEVELS})


def fill_declared_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill the counts for missing combinations of glucose level and gender."""
    domains = {"gluc_label": LEVELS, "gender_label": GENDERS}
    return grids.fill_declared_groups(group_counts(spark, data_dir), domains)


def share_of_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gender's share of each glucose level, or 0 if the level has no records."""
    return counts.with_group_share(
        fill_declared_groups(spark, data_dir), ["gluc_label"]
    )


def group_count_and_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the coded registry's diagnosed records and cases in each non-empty cohort."""
    binned = read_prepared_coded_records(spark, data_dir).withColumn(
        "age_bin", age_bin()
    )
    return counts.group_count_and_sum(binned, list(COHORT_DOMAINS), status("cardio"))


def fill_observed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnosed records and cases in all six age bands for each observed gender."""
    prepared = columns.drop_missing(
        read_prepared_coded_records(spark, data_dir), ["gender_label"]
    )
    cohort_counts = prepared.groupBy("gender_label", age_bin().alias("age_bin")).agg(
        *counts.count_and_sum(status("cardio"))
    )
    return grids.fill_observed_groups(
        cohort_counts, ["gender_label"], {"age_bin": AGE_BANDS.labels}
    )


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide cases by diagnosed records in each cohort, returning 0 for empty cohorts."""
    proportion = numbers.safe_ratio("n_sel", "n_total")
    return fill_observed_groups(spark, data_dir).withColumn("proportion", proportion)


def domain_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join the reporting sites with the cohorts that their charts must cover."""
    sites = counts.distinct_values(read_raw_records(spark, data_dir), "site_id")
    return grids.cross_join_domains(sites, COHORT_DOMAINS)


def observed_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the declared glucose levels present in the coded registry, in declared order."""
    return cohorts.observed_levels(
        read_prepared_coded_records(spark, data_dir), "gluc_label", LEVELS
    )


def order_by_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and position of each cholesterol level, in declared order."""
    level_counts = counts.group_counts(
        read_prepared_records(spark, data_dir), ["chol_label"]
    )
    return ordering.with_position(
        level_counts, ordering.declared_order(F.col("chol_label"), LEVELS)
    )


def order_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and position of each blood-pressure code, in numeric (not lexical) order."""
    code_counts = code_to_text(spark, data_dir).select("code", "count")
    return ordering.with_position(code_counts, ordering.code_order(F.col("code")))


def order_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and position of each stripped blood-pressure label, least severe first."""
    label_counts = counts.tally(strip_label(spark, data_dir), ["label"], "count")
    return ordering.with_position(label_counts, prepare.severity_order(F.col("label")))


def default_option(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blood-pressure label that is selected by default."""
    return cohorts.default_option(
        Charts(read_prepared_records(spark, data_dir)).options("bp")
    )


def format_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each blood-pressure code, its total and its percentage of women as report labels."""
    prepared = columns.drop_missing(
        read_prepared_coded_records(spark, data_dir), [BP_CLASS_COLUMN]
    )
    n_records = F.count("*")
    n_women = F.count_if(F.col("gender_label") == GENDERS[0])
    formatted = prepared.groupBy(BP_CLASS_COLUMN).agg(
        labels.add_prefix(TOTAL_PREFIX, n_records).alias("total_label"),
        labels.percent_label(n_women, n_records).alias("women_label"),
    )
    code_label = labels.add_prefix(
        CODE_PREFIX, labels.code_to_text(F.col(BP_CLASS_COLUMN))
    )
    return formatted.select(
        code_label.alias("code_label"), "total_label", "women_label"
    )


def preview_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 200 raw records."""
    return preview.preview_head(read_raw_records(spark, data_dir), "row_pos")


def preview_page(spark: SparkSession, data_dir: str, page: int = 0) -> DataFrame:
    """Return one 10-row page of the first 200 raw records."""
    return preview.preview_page(read_raw_records(spark, data_dir), "row_pos", page)


def _select_per_record(
    spark: SparkSession, data_dir: str, *raw_columns: str, **derived_columns: Column
) -> DataFrame:
    return read_raw_records(spark, data_dir).select(
        "row_pos", *raw_columns, *alias_columns(derived_columns)
    )


def _read_prepared_without_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_prepared_records(spark, data_dir).drop(*LOADER_COLUMNS)


def _count_raw_bp_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.group_counts(read_raw_records(spark, data_dir), [BP_CLASS_COLUMN])
