"""Row-level operators whose expressions depend on the DataFrame's schema."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortscope.functions.expressions import all_of, column, alias_columns, quoted
from cohortscope.functions.labels import code_to_text, strip_label
from cohortscope.functions.numbers import clip, coerce_numeric, is_floating, nan_to_null


def require_columns(available: Collection[str], required: Iterable[str]) -> None:
    """Raise a ValueError listing any required columns that are missing."""
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"input lacks required column(s): {', '.join(missing)}")


def is_numeric(df: DataFrame, name: str) -> bool:
    """Return whether the column has a numeric type."""
    return isinstance(df.schema[name].dataType, NumericType)


def numeric(df: DataFrame, name: str) -> Column:
    """Convert a numeric or string column to double."""
    return coerce_numeric(column(name), df.schema[name].dataType)


def missing_to_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null, preserving its type."""
    value = column(name)
    return nan_to_null(value) if is_floating(df.schema[name].dataType) else value


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [field.name for field in df.schema if is_floating(field.dataType)]
    return (
        df.withColumns({name: missing_to_null(df, name) for name in float_cols})
        if float_cols
        else df
    )


def with_projection_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a single-row generator so Spark evaluates each column once.

    Without this barrier, the optimizer inlines the expressions into downstream filters and aggregates.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def project_columns(
    df: DataFrame, names: Sequence[str], rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Select the listed columns in order, applying the `rename` mapping."""
    require_columns(df.columns, names)
    rename = rename or {}
    return df.select(*(column(name).alias(rename.get(name, name)) for name in names))


def drop_missing(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop rows with null or NaN in any listed column.

    Unlike `dropna`, this uses explicit null predicates that can be pushed down to a Parquet scan.
    """
    predicates = []
    for name in names:
        predicates.append(column(name).isNotNull())
        if is_floating(df.schema[name].dataType):
            predicates.append(~column(name).isNaN())
    return df.filter(all_of(predicates))


def clip_flags(
    df: DataFrame, names: Iterable[str], low: float = 0, high: float = 1
) -> DataFrame:
    """Convert the listed columns to double and clip them to [low, high], skipping absent columns."""
    flag_cols = [name for name in names if name in df.columns]
    if not flag_cols:
        return df
    # Use two projections so strings are parsed only once; `clip` references its input three times.
    numeric_df = df.withColumns({name: numeric(df, name) for name in flag_cols})
    return numeric_df.withColumns(
        {name: clip(column(name), low, high) for name in flag_cols}
    )


def normalize_category(df: DataFrame, name: str) -> Column:
    """Normalize a category to a string: format numeric codes as integers and strip other values."""
    value = missing_to_null(df, name)
    return code_to_text(value) if is_numeric(df, name) else strip_label(value)


def stack_values(
    df: DataFrame,
    id_cols: Sequence[str],
    values: Mapping[str, Column],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot the named expressions to long format: `id_cols`, `name_col` and `value_col`."""
    wide_df = df.select(*map(quoted, id_cols), *alias_columns(values))
    return wide_df.unpivot(
        list(map(quoted, id_cols)), list(map(quoted, values)), name_col, value_col
    )
