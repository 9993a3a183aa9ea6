"""Column expressions for parsing lines in the strict CSV dialect.

Each line is one record. A field either contains no double quotes or is fully enclosed in them.
Quoted fields may contain commas and escape a quote by doubling it. Spark's CSV reader cannot
enforce this dialect: it silently repairs invalid quoting and supports only one null token.
"""

import csv
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType

from cohortscope.functions.expressions import column, alias_columns
from cohortscope.functions.numbers import parse_as

# Strings that are parsed as null, in addition to the empty string.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Possessive quantifiers keep matching linear and prevent stack overflows on long lines.
_FIELD_PATTERN = r'(?:"([^"\r\n]*+(?:""[^"\r\n]*+)*+)"|([^",\r\n]*+))'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+(?![\s\S])"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark (BOM), if present."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def is_blank(line: Column) -> Column:
    """Return whether the line is null, empty or only spaces."""
    return line.isNull() | (F.ltrim(line) == "")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields; return null if it has invalid quoting, a CR or an LF."""
    is_plain = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    # A valid line contains no LF, so LF is a safe delimiter once the quotes are removed.
    lf_delimited = F.regexp_replace(
        F.concat(F.lit(","), line), f",{_FIELD_PATTERN}", "\n$1$2"
    )
    unquoted = F.replace(F.substr(lf_delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(is_plain, F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), F.split(unquoted, "\n")
    )


def null_if_token(field: Column) -> Column:
    """Replace empty strings and null tokens with null."""
    tokens = F.expr("array('', '" + "', '".join(NULL_TOKENS) + "')")
    return F.when(~F.array_contains(tokens, field), field)


def cast_field(field: Column, data_type: DataType) -> Column:
    """Cast a field to `data_type`, returning null for null tokens and unparseable values."""
    # Null tokens never parse as numbers, so numeric types can skip the token lookup.
    text = field if isinstance(data_type, NumericType) else null_if_token(field)
    return parse_as(text, data_type)


def select_typed_fields(
    df: DataFrame,
    passthrough_columns: Sequence[Column | str],
    fields: Column,
    indexes: Column,
    schema: StructType,
) -> DataFrame:
    """Select `passthrough_columns` and the schema's columns, cast from `fields` at `indexes`.

    A value is null if its index is -1 or out of bounds.
    """
    raw_values = {
        name: F.get(fields, indexes[position])
        for position, name in enumerate(schema.names)
    }
    typed_values = {
        field.name: cast_field(column(field.name), field.dataType) for field in schema
    }
    return df.select(*passthrough_columns, *alias_columns(raw_values)).withColumns(
        typed_values
    )


def parse_header(header: str) -> list[str]:
    """Parse a header line into column names, raising `ValueError` if it is malformed."""
    if not re.match(_LINE_PATTERN, header):
        raise ValueError(f"malformed CSV header: {header!r}")
    return next(csv.reader([header]))
