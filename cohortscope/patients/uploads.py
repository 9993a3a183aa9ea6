"""Validation of CSV files uploaded by sites, each parsed using its own header.

The input DataFrame has one row per file: its `upload_id` and its full contents in `csv_text`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.expressions import all_of, array_of, alias_columns, zip_rows
from cohortscope.functions.labels import (
    is_invalid_code,
    join_matching_names,
    add_prefix,
    strip_label,
)
from cohortscope.functions.numbers import parse_number
from cohortscope.operators.rules import enumerate_rules
from cohortscope.patients.charts import option_columns
from cohortscope.patients.prepare import severity_order
from cohortscope.patients.quality import SANITY_GROUPS
from cohortscope.patients.vocabulary import (
    BP_CLASS_COLUMN,
    CODE_PREFIX,
    PATIENT_COLUMNS,
    PATIENT_SCHEMA,
    PREPARED_COLUMNS,
    REQUIRED_COLUMNS,
)
from cohortscope.sources.csv_dialect import null_if_token, select_typed_fields
from cohortscope.sources.csv_documents import (
    extract_column_values,
    field_index,
    field_indexes,
    has_column,
    parse_documents,
)
from cohortscope.sources.output import TABLE_COLUMN

_ROUTED_ROW_TYPE = f"struct<{TABLE_COLUMN} string, record_no bigint, fields array<string>, line string>"


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each upload, returning its `upload_id` and the columns from `parse_documents`."""
    return parse_documents(uploads.select("upload_id", "csv_text"), "csv_text")


def missing_required() -> Column:
    """Return a parsed upload's missing required columns, comma-separated, or "" if none."""
    return join_matching_names({name: ~has_column(name) for name in REQUIRED_COLUMNS})


def rejection_reason() -> Column:
    """Return the reason a parsed upload cannot be prepared, or null if it is accepted."""
    missing_columns_reason = F.when(
        missing_required() != "", add_prefix("lacks ", missing_required())
    )
    return missing_columns_reason.when(
        F.exists(extract_column_values("age"), _is_non_numeric),
        "has an age that is no number",
    )


def route_uploads(parsed_uploads: DataFrame, reason: Column) -> DataFrame:
    """Explode parsed uploads into rows tagged with `TABLE_COLUMN` for a single-pass write.

    A file with a non-null `reason` yields one "rejected" row. Any other file yields a "quarantine"
    row per malformed `line` and a "records" row per `record_no`. Records hold the typed patient
    columns (null if absent), with all other non-null fields as name=text lines in `extras`.
    """

    def build_routed_row(table: str, record_no=None, fields=None, line=None) -> Column:
        return F.struct(*map(F.lit, (table, record_no, fields, line))).cast(
            _ROUTED_ROW_TYPE
        )

    def format_extra_field(name: Column, index: Column) -> Column:
        return F.concat(name, F.lit("="), null_if_token(F.get("fields", index)))

    content_rows = F.concat(
        F.transform(
            "records",
            lambda fields, index: build_routed_row("records", index + 1, fields),
        ),
        F.transform(
            "malformed", lambda line: build_routed_row("quarantine", line=line)
        ),
    )
    extra_columns = F.array_except("header", array_of(PREPARED_COLUMNS))
    file_metadata = {
        "reason": reason,
        "indexes": field_indexes(PATIENT_COLUMNS),
        "others": extra_columns,
        "other_indexes": F.transform(extra_columns, field_index),
    }
    rows = F.inline(
        F.when(F.col("reason").isNull(), content_rows).otherwise(
            F.array(build_routed_row("rejected"))
        )
    )
    exploded_df = parsed_uploads.withColumns(file_metadata).select(
        "upload_id", *file_metadata, rows
    )
    extras = F.array_join(
        F.zip_with("others", "other_indexes", format_extra_field), "\n"
    ).alias("extras")
    passthrough_columns = [
        TABLE_COLUMN,
        "upload_id",
        "reason",
        "line",
        "record_no",
        extras,
    ]
    return select_typed_fields(
        exploded_df,
        passthrough_columns,
        F.col("fields"),
        F.col("indexes"),
        PATIENT_SCHEMA,
    )


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Report each file's shape, malformed line and duplicate counts, and acceptance status."""

    def normalize_field(field: Column) -> Column:
        return F.ifnull(null_if_token(field), F.lit(""))

    def serialize_row(fields: Column) -> Column:
        # Fields never contain LF. Trimming makes a short record equal one with trailing nulls.
        return F.rtrim(
            F.array_join(F.transform(fields, normalize_field), "\n"), F.lit("\n")
        )

    n_records = F.array_size("records").cast("bigint")

    def count_duplicates(values: Column) -> Column:
        return n_records - F.array_size(F.array_distinct(values))

    ids = F.transform(extract_column_values("id"), normalize_field)
    return parse_uploads(uploads).select(
        "upload_id",
        F.array_size("header").alias("n_columns"),
        n_records.alias("n_records"),
        (F.array_size("body") - n_records).alias("n_malformed"),
        count_duplicates(F.transform("records", serialize_row)).alias("duplicate_rows"),
        F.when(has_column("id"), count_duplicates(ids)).alias("duplicate_ids"),
        missing_required().alias("missing_required"),
        rejection_reason().isNull().alias("accepted"),
    )


def build_upload_sanity_report(uploads: DataFrame) -> DataFrame:
    """Count plausibility violations per file, with a notice where a check's columns are missing."""
    checked_columns = list(
        dict.fromkeys(name for group in SANITY_GROUPS for name in group.columns)
    )
    numeric_values = {
        name: F.transform(extract_column_values(name), parse_number)
        for name in checked_columns
    }
    parsed_uploads = parse_uploads(uploads).withColumn(
        "numbers", F.arrays_zip(*alias_columns(numeric_values))
    )
    positions, rule_labels, counts = [], [], []
    for position, group, rule in enumerate_rules(SANITY_GROUPS):
        can_run = all_of(map(has_column, group.columns))
        violations = F.filter(
            "numbers", lambda row: rule.test(*(row[name] for name in rule.columns))
        )
        notice = group.notice if rule is group.rules[0] else None
        positions.append(position)
        rule_labels.append(F.when(can_run, rule.name).otherwise(notice))
        counts.append(F.when(can_run, F.array_size(violations).cast("bigint")))
    report_df = parsed_uploads.select(
        "upload_id", zip_rows(position=positions, rule=rule_labels, violations=counts)
    )
    return report_df.filter(F.isnotnull("rule")).withColumn(
        "columns_missing", F.isnull("violations")
    )


def upload_schema_drift(uploads: DataFrame) -> DataFrame:
    """Report how each file's header and column types differ from the patient schema."""
    expected_columns = array_of(PATIENT_COLUMNS)

    def profile_column(name: Column) -> Column:
        return F.struct(
            name.alias("column_name"),
            (
                F.array_size("header") - F.array_size(F.array_remove("header", name))
            ).alias("times"),
            F.array_distinct(extract_column_values(name)).alias("texts"),
        )

    column_profiles = (
        parse_uploads(uploads)
        .select(
            "upload_id",
            F.inline(
                F.transform(F.array_union(expected_columns, "header"), profile_column)
            ),
        )
        .withColumn(
            "has_value", F.exists("texts", lambda text: null_if_token(text).isNotNull())
        )
        .withColumn("has_word", F.exists("texts", _is_non_numeric))
    )
    is_expected = F.array_contains(expected_columns, F.col("column_name"))
    occurrences = F.col("times")
    has_value = F.col("has_value")
    has_non_numeric = F.col("has_word")
    is_bp_class = F.col("column_name") == BP_CLASS_COLUMN
    drift_conditions = {
        "missing": occurrences == 0,
        "extra": ~is_expected,
        "repeated": occurrences > 1,
        "text": is_expected & ~is_bp_class & has_non_numeric,
        "numeric": is_bp_class & has_value & ~has_non_numeric,
        "empty": is_expected
        & (occurrences > 0)
        & (F.array_size("texts") > 0)
        & ~has_value,
    }
    findings = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in drift_conditions.items())
        )
    )
    return column_profiles.select(
        "upload_id", "column_name", F.explode(findings).alias("finding")
    )


def extract_bp_classes(parsed_uploads: DataFrame) -> DataFrame:
    """Return each parsed upload's distinct blood-pressure classes with file-level validation flags.

    `has_codes` is true if all of a file's class values are numeric. Such a file is `refused` if any
    value is a `bad_code`: fractional, or too large to represent exactly.
    """
    class_values = F.array_compact(
        F.transform(
            F.array_distinct(extract_column_values(BP_CLASS_COLUMN)), null_if_token
        )
    )
    code = F.col("code")
    upload_window = Window.partitionBy("upload_id")
    has_codes = F.bool_and(code.isNotNull()).over(upload_window)
    is_rejected = has_codes & F.bool_or("bad_code").over(upload_window)
    return (
        parsed_uploads.select("upload_id", F.explode(class_values).alias("text"))
        .withColumn("code", parse_number(F.col("text")))
        .withColumn("bad_code", is_invalid_code(code))
        .withColumns({"has_codes": has_codes, "refused": is_rejected})
    )


def bp_options(bp_classes: DataFrame) -> DataFrame:
    """Return each accepted file's ordered options and default from `extract_bp_classes` output."""
    has_codes = F.col("has_codes")
    value = F.col("value")
    code = F.when(has_codes, F.col("code").try_cast("bigint"))
    options_df = (
        bp_classes.filter(~F.col("refused"))
        .withColumn("code", code)
        .withColumn(
            "value", F.ifnull(F.col("code").cast("string"), strip_label(F.col("text")))
        )
        .select("upload_id", "has_codes", "code", "value")
        .distinct()
    )
    option_window = Window.partitionBy("upload_id").orderBy(
        "code", *severity_order(value)
    )
    return options_df.withColumn("position", F.row_number().over(option_window)).select(
        "upload_id",
        F.when(has_codes, "code").otherwise("label").alias("kind"),
        *option_columns(
            F.when(has_codes, add_prefix(CODE_PREFIX, value)).otherwise(value)
        ),
    )


def summarize_rejected_files(bp_classes: DataFrame) -> DataFrame:
    """Return the count and minimum of invalid codes per file rejected by `extract_bp_classes`."""
    return (
        bp_classes.filter(F.col("refused") & F.col("bad_code"))
        .groupBy("upload_id")
        .agg(
            F.count_distinct("code").alias("n_bad_codes"),
            F.min("code").alias("first_bad_code"),
        )
    )


def _is_non_numeric(field: Column) -> Column:
    """Check whether a field holds a non-null value that cannot be parsed as a number."""
    return parse_number(field).isNull() & null_if_token(field).isNotNull()
