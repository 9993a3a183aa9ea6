"""Column expressions for parsing spreadsheet-style CSV from whole-file text.

A double quote at the start of a field opens a quoted section, which may span lines and ends at the
next undoubled quote. Trailing text is appended to the field, and quotes elsewhere are literal.
Outside quotes, LF, CRLF or CR ends a record. Quoted fields may contain line breaks, so files aren't
splittable: each is parsed by a single task and must fit in that task's memory.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortscope.sources.csv_dialect import strip_byte_order_mark

# Possessive quantifiers keep matching linear and avoid stack overflows on large files.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_TEXT_PATTERN = r"[^,\r\n]*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")){_UNQUOTED_TEXT_PATTERN}'
_FIELD_OR_UNCLOSED_PATTERN = (
    rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+{_UNQUOTED_TEXT_PATTERN}'
)
_RECORD_PATTERN = (
    rf"(?=[^\r\n]){_FIELD_OR_UNCLOSED_PATTERN}(?:,{_FIELD_OR_UNCLOSED_PATTERN})*+"
)


def split_records(text: Column) -> Column:
    """Split a file's text into records, skipping those with only spaces and tabs.

    An unclosed quote consumes the rest of the file.
    """
    records = F.regexp_extract_all(
        strip_byte_order_mark(text), F.lit(_RECORD_PATTERN), 0
    )
    return F.filter(records, lambda record: F.ltrim(record, F.lit(" \t")) != "")


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if it has an unclosed quote."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    is_well_formed = record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    fast_path = F.when(~record.contains('"'), F.split(record, ","))
    return fast_path.when(is_well_formed, F.transform(raw_fields, _unquote))


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        F.regexp_extract(
            field, rf'\A"({_QUOTED_TEXT_PATTERN})"({_UNQUOTED_TEXT_PATTERN})', group
        )
        for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)
