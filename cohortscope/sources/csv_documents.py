"""Parsing for small CSV files stored one per table row, each with its own header.

Each file is parsed within its row, so per-file operations need no shuffle and a malformed file
cannot affect the others. For files of many megabytes, use `CsvExport`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortscope.functions.expressions import with_pushdown_barrier
from cohortscope.functions.predicates import null_to_false
from cohortscope.sources import standard_csv
from cohortscope.sources.csv_dialect import (
    is_blank,
    split_fields,
    select_typed_fields,
    strip_byte_order_mark,
)


def parse_documents(df: DataFrame, text_column: str) -> DataFrame:
    """Replace `text_column` with four arrays: `header`, `body`, `records` and `malformed`.

    The first non-blank line is parsed as the header, and the remaining non-blank lines form the
    body. Each body line is either malformed or a record: an array of fields that may be shorter
    than the header. All four arrays are empty if the header is missing or malformed.
    """
    passthrough_columns = [name for name in df.columns if name != text_column]
    content = strip_byte_order_mark(F.col(text_column))
    lines = F.filter(F.split(content, r"\r?\n"), lambda line: ~is_blank(line))
    header = F.col("header")
    empty_array = F.array().cast("array<string>")
    body = F.when(header.isNotNull(), F.slice("lines", 2, F.array_size("lines")))

    def is_valid_record(fields: Column) -> Column:
        return null_to_false(F.array_size(fields) <= F.array_size(header))

    return (
        df.select(*passthrough_columns, with_pushdown_barrier(lines).alias("lines"))
        .withColumn("header", with_pushdown_barrier(split_fields(F.get("lines", 0))))
        .withColumn("body", F.ifnull(body, empty_array))
        .withColumn("split", with_pushdown_barrier(F.transform("body", split_fields)))
        .select(
            *passthrough_columns,
            F.ifnull(header, empty_array).alias("header"),
            "body",
            F.filter("split", is_valid_record).alias("records"),
            F.filter(
                "body", lambda _, index: ~is_valid_record(F.get("split", index))
            ).alias("malformed"),
        )
    )


def has_column(name: Column | str) -> Column:
    """Return whether a parsed document's header contains an exact match for `name`."""
    return F.array_contains("header", name)


def field_index(name: Column | str) -> Column:
    """Return the zero-based index of the first match for `name` in the header, or -1 if absent."""
    return (F.array_position("header", name) - 1).cast("int")


def extract_column_values(name: Column | str) -> Column:
    """Return one column of a parsed document as an array, with null for missing fields."""
    # The outer transform binds the index once to avoid repeating the lookup for every record.
    return F.transform(
        F.array(field_index(name)),
        lambda index: F.transform("records", lambda fields: F.get(fields, index)),
    )[0]


def field_indexes(names: Sequence[str]) -> Column:
    """Return each name's `field_index`. Compute once per file and pass to `select_typed_fields`."""
    return F.array(*map(field_index, names))


def parse_standard_csv(
    df: DataFrame, text_column: str, schema: StructType
) -> DataFrame:
    """Parse `text_column` as standard CSV, returning one row per record after the header.

    The output contains the other input columns, a one-based `record_no`, the raw text as `record`,
    and the schema's columns, matched by name. Records with too many fields or an unclosed quote are
    flagged as `malformed` and have null values. A file without a complete header yields no rows.
    """
    passthrough_columns = [name for name in df.columns if name != text_column]
    body = F.posexplode(F.slice("records", 2, F.array_size("records"))).alias(
        "offset", "record"
    )
    is_valid = null_to_false(F.array_size("fields") <= F.col("width"))
    parsed = (
        df.select(
            *passthrough_columns,
            with_pushdown_barrier(standard_csv.split_records(F.col(text_column))).alias(
                "records"
            ),
        )
        .withColumn(
            "header",
            with_pushdown_barrier(standard_csv.split_fields(F.get("records", 0))),
        )
        .withColumns(
            {"width": F.array_size("header"), "indexes": field_indexes(schema.names)}
        )
        .select(*passthrough_columns, "width", "indexes", body)
        .withColumn(
            "fields", with_pushdown_barrier(standard_csv.split_fields(F.col("record")))
        )
        .withColumns(
            {"record_no": F.col("offset").cast("bigint") + 1, "malformed": ~is_valid}
        )
    )
    metadata_columns = [*passthrough_columns, "record_no", "malformed", "record"]
    return select_typed_fields(
        parsed,
        metadata_columns,
        F.when(is_valid, F.col("fields")),
        F.col("indexes"),
        schema,
    )
