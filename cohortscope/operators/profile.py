"""Exact table profiling: shape, missing value counts and distinct counts."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType

from cohortscope.functions.expressions import alias_columns, zip_rows
from cohortscope.functions.labels import join_matching_names
from cohortscope.operators.columns import missing_to_null
from cohortscope.operators.counts import tally
from cohortscope.runtime import limit_task_size, materialize, create_small_dataframe

# Length in bytes of a hex-encoded SHA-256 digest.
DIGEST_LENGTH = 64


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with `n_rows` and `n_columns`."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type, and non-null and missing counts."""
    counts = df.agg(
        F.count("*").alias("n_rows"),
        zip_rows(
            position=range(1, len(df.columns) + 1),
            column_name=df.columns,
            data_type=[_type_name(field.dataType) for field in df.schema],
            non_null=[F.count(missing_to_null(df, name)) for name in df.columns],
        ),
    )
    return counts.withColumn("missing", F.col("n_rows") - F.col("non_null")).drop(
        "n_rows"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Count the missing values in each column, including columns that have none."""
    return column_profile(df).select("position", "column_name", "missing")


def catalog_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute table shape, missing counts and exact distinct counts for every column in `tables`.

    Each table's values are read once and unpivoted into a single aggregation partitioned by value,
    so neither a large column nor a skewed value overloads a task. A task holds all of its distinct
    values in memory, so rows are counted first to size the tasks, and long strings are compared
    by their SHA-256 digests.
    """
    types = list(
        dict.fromkeys(field.dataType for df in tables.values() for field in df.schema)
    )
    column_metadata, long_dfs = [], []
    for table, df in tables.items():
        long_dfs.append(_unpivot_by_type(df, len(column_metadata), types))
        for position, name in enumerate(df.columns, 1):
            column_metadata.append(
                (len(column_metadata), table, position, name, len(df.columns))
            )
    values_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), long_dfs
    )
    is_missing = F.col("is_missing")
    stats_df = (
        tally(values_df, values_df.columns)
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(is_missing, F.col("count"))).alias("missing"),
            F.count_if(~is_missing).alias("n_distinct"),
        )
    )
    all_rows = reduce(DataFrame.union, (df.select() for df in tables.values()))
    with limit_task_size(all_rows):
        stats_df = materialize(stats_df)
    metadata_df = create_small_dataframe(
        values_df.sparkSession,
        column_metadata,
        "column_no int, table_name string, position int, column_name string, n_columns int",
    )
    return (
        metadata_df.join(stats_df, "column_no", "left")
        .fillna(0, ["n_rows", "missing", "n_distinct"])
        .select(
            "table_name",
            "position",
            "column_name",
            "n_rows",
            "n_columns",
            "missing",
            "n_distinct",
        )
    )


def missing_patterns(
    df: DataFrame, names: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute the row count and share of rows for each missing-value pattern in the listed columns.

    Each keyword argument adds an aggregate computed per pattern.
    """
    null_flags = {
        f"_gap{index}": missing_to_null(df, name).isNull()
        for index, name in enumerate(names)
    }
    counts = df.groupBy(*alias_columns(null_flags)).agg(
        F.count("*").alias("n_rows"), *alias_columns(aggregates)
    )
    flags_by_name = dict(zip(names, map(F.col, null_flags)))
    return counts.select(
        join_matching_names(flags_by_name).alias("pattern"),
        F.array_size(F.array_remove(F.array(*null_flags), False)).alias("n_missing"),
        "n_rows",
        (F.col("n_rows") / df.agg(F.count("*")).scalar()).alias("share"),
        *aggregates,
    )


def _unpivot_by_type(
    df: DataFrame, first_column_no: int, types: Sequence[DataType]
) -> DataFrame:
    """Unpivot to one row per cell, using a value column per type so casts can't merge distinct values."""
    schema_types = {field.dataType for field in df.schema}
    value_cols = {
        f"value{index}": dtype
        for index, dtype in enumerate(types)
        if dtype in schema_types
    }
    null_value = F.lit(None)
    stack_args = []
    for column_no, field in enumerate(df.schema, first_column_no):
        value = missing_to_null(df, field.name)
        stack_args += [F.lit(column_no), value.isNull()]
        if field.dataType == StringType():
            value = _hash_if_long(value)
        stack_args += [
            value if dtype == field.dataType else null_value
            for dtype in value_cols.values()
        ]
    stack_expr = F.stack(F.lit(len(df.columns)), *stack_args)
    return df.select(stack_expr.alias("column_no", "is_missing", *value_cols))


def _hash_if_long(text: Column) -> Column:
    """Hash strings of at least `DIGEST_LENGTH` bytes, so unhashed values can't collide with a digest."""
    return F.when(F.octet_length(text) < DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )


def _type_name(data_type: DataType) -> str:
    return (
        "timestamp"
        if isinstance(data_type, TimestampNTZType)
        else data_type.simpleString()
    )
