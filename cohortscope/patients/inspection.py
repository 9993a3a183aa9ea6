"""Column profiles, previews and selector options for individual CSV files of any schema.

Each function takes an uploads DataFrame with one row per file. Files that can't be prepared appear
only in `refused`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.expressions import array_of, alias_columns, zip_rows
from cohortscope.functions.labels import decode
from cohortscope.functions.numbers import clip, parse_integer, parse_number
from cohortscope.operators.preview import PAGE_SIZE, PREVIEW_ROWS, pagination_columns
from cohortscope.patients.charts import (
    CATEGORY_COLUMNS,
    LEVEL_VARIABLES,
    option_columns,
)
from cohortscope.patients.prepare import age_in_years, decode_gender, decode_level
from cohortscope.patients.uploads import (
    extract_bp_classes,
    bp_options,
    parse_uploads,
    rejection_reason,
)
from cohortscope.patients.vocabulary import (
    DERIVED_COLUMNS,
    FLAG_COLUMNS,
    LEVELS,
    REQUIRED_COLUMNS,
)
from cohortscope.sources.csv_dialect import null_if_token
from cohortscope.sources.csv_documents import extract_column_values, field_index

_DERIVED_TO_SOURCE_COLUMN = dict(zip(DERIVED_COLUMNS, REQUIRED_COLUMNS))


def profile(uploads: DataFrame) -> DataFrame:
    """Profile each file's prepared columns: position, inferred type, non-null and missing counts."""

    def column_struct(name: Column, index: Column) -> Column:
        fields = extract_column_values(_source_column_name(name))
        return F.struct(
            *alias_columns(
                {"position": index + 1, "column_name": name, "fields": fields}
            )
        )

    name = F.col("column_name")
    values = F.array_compact(
        F.transform("fields", lambda field: _prepared_value_as_text(name, field))
    )
    n_values = F.array_size("values").cast("bigint")
    data_type = (
        F.when(name.isin("age_years", *FLAG_COLUMNS), "double")
        .when(name.isin(*DERIVED_COLUMNS), "string")
        .when(n_values == 0, "double")
        .when(
            F.forall("values", lambda text: parse_integer(text).isNotNull()), "bigint"
        )
        .when(F.forall("values", lambda text: parse_number(text).isNotNull()), "double")
        .otherwise("string")
    )
    n_missing = F.array_size("fields") - n_values
    column_stats = {"data_type": data_type, "non_null": n_values, "missing": n_missing}
    return (
        _parse_accepted_uploads(uploads)
        .select(
            "upload_id", F.inline(F.transform(_prepared_column_names(), column_struct))
        )
        .withColumn("values", values)
        .select("upload_id", "position", "column_name", *alias_columns(column_stats))
    )


def preview(
    uploads: DataFrame, n: int = PREVIEW_ROWS, size: int = PAGE_SIZE
) -> DataFrame:
    """Return each file's first `n` prepared records, paginated, as maps of column name to text."""
    indexes = F.transform(
        _prepared_column_names(), lambda name: field_index(_source_column_name(name))
    )
    layout = {"names": _prepared_column_names(), "indexes": indexes}
    files = _parse_accepted_uploads(uploads).withColumns(layout)
    first_records = F.posexplode(F.slice("records", 1, n)).alias("index", "fields")
    values = F.zip_with(
        *layout,
        lambda name, index: _prepared_value_as_text(name, F.get("fields", index))
    )
    output_columns = {
        **pagination_columns(F.col("index"), size),
        "record": F.map_from_arrays("names", values),
    }
    return files.select("upload_id", *layout, first_records).select(
        "upload_id", *alias_columns(output_columns)
    )


def options(uploads: DataFrame) -> DataFrame:
    """Return each file's ordered options per `variable` (chol, gluc, bp), marking the default."""

    def observed_levels(variable: str) -> Column:
        codes = F.array_distinct(
            extract_column_values(_DERIVED_TO_SOURCE_COLUMN[CATEGORY_COLUMNS[variable]])
        )
        labels = F.transform(codes, lambda code: decode_level(parse_number(code)))
        return F.filter(array_of(LEVELS), lambda level: F.array_contains(labels, level))

    files = _parse_accepted_uploads(uploads)
    levels_by_variable = zip_rows(
        variable=LEVEL_VARIABLES, levels=map(observed_levels, LEVEL_VARIABLES)
    )
    level_options = (
        files.select("upload_id", levels_by_variable)
        .select("upload_id", "variable", F.posexplode("levels").alias("index", "value"))
        .withColumn("position", F.col("index") + 1)
        .select("upload_id", "variable", *option_columns(F.col("value")))
    )
    bp_class_options = bp_options(extract_bp_classes(files)).withColumn(
        "variable", F.lit("bp")
    )
    return level_options.union(bp_class_options.select(*level_options.columns))


def refused(uploads: DataFrame) -> DataFrame:
    """Return the files that can't be prepared, with the rejection `reason`."""
    return (
        parse_uploads(uploads)
        .select("upload_id", rejection_reason().alias("reason"))
        .dropna()
    )


SECTIONS = {
    section.__name__: section for section in (profile, preview, options, refused)
}


def _parse_accepted_uploads(uploads: DataFrame) -> DataFrame:
    return parse_uploads(uploads).filter(rejection_reason().isNull())


def _prepared_column_names() -> Column:
    return F.array_union("header", array_of(DERIVED_COLUMNS))


def _source_column_name(name: Column) -> Column:
    return F.ifnull(decode(name, _DERIVED_TO_SOURCE_COLUMN), name)


def _prepared_value_as_text(name: Column, field: Column) -> Column:
    """Compute a prepared column's value from its raw source field, as a string."""
    number = parse_number(field)
    return (
        F.when(name.isin(*FLAG_COLUMNS), clip(number, 0, 1).cast("string"))
        .when(name == "age_years", age_in_years(number).cast("string"))
        .when(name == "gender_label", decode_gender(number))
        .when(name.isin("chol_label", "gluc_label"), decode_level(number))
        .otherwise(null_if_token(field))
    )
