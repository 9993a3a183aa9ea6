"""Serialization of DataFrame rows to JSON Lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.expressions import column
from cohortscope.functions.numbers import finite_or_null, is_floating

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# JSON allows these characters unescaped, but many readers treat them as line terminators.
UNICODE_LINE_BREAKS = ("\N{NEXT LINE}", "\N{LINE SEPARATOR}", "\N{PARAGRAPH SEPARATOR}")


def to_json_records(df: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object in a single `record` column.

    Missing values are written as explicit nulls, as are NaN and infinity, which JSON can't represent.
    """
    finite_cols = {
        field.name: finite_or_null(column(field.name)).cast(field.dataType)
        for field in df.schema
        if is_floating(field.dataType)
    }
    record = F.to_json(F.struct("*"), JSON_OPTIONS)
    for character in UNICODE_LINE_BREAKS:
        record = F.replace(record, F.lit(character), F.lit(f"\\u{ord(character):04x}"))
    return df.withColumns(finite_cols).select(record.alias("record"))
