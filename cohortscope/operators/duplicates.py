"""Exact duplicate detection. Comparisons are null-safe, and NaN is treated as null.

Partial aggregation combines highly frequent rows or keys before any shuffle, so each task
sends them to the next stage only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.expressions import column, alias_columns, quoted
from cohortscope.functions.labels import join_matching_names
from cohortscope.functions.numbers import total
from cohortscope.operators.columns import nan_as_null, missing_to_null, project_columns
from cohortscope.operators.salting import is_skewed_key

COPY_COUNT_COLUMN = "_copies"


def distinct_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in `COPY_COUNT_COLUMN`."""
    return (
        nan_as_null(df)
        .groupBy(*map(quoted, df.columns))
        .agg(F.count("*").alias(COPY_COUNT_COLUMN))
    )


def count_duplicates() -> Column:
    """Count duplicates in the output of `distinct_with_counts`. Three identical rows count as 2."""
    return total(COPY_COUNT_COLUMN) - F.count("*")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Return one row with the number of exact duplicate rows."""
    return distinct_with_counts(df).agg(count_duplicates().alias("duplicate_rows"))


def duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row with the number of rows that repeat a key, or null if a key column is absent."""
    if not set(key_cols) <= set(df.columns):
        return df.limit(0).agg(F.lit(None).cast("bigint").alias("duplicate_keys"))
    return duplicate_rows(project_columns(df, key_cols)).toDF("duplicate_keys")


def audit_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row with the row, duplicate row and duplicate key counts and the largest group size."""
    key_counts = (
        distinct_with_counts(df)
        .groupBy(*map(quoted, key_cols))
        .agg(
            F.sum(COPY_COUNT_COLUMN).alias(COPY_COUNT_COLUMN),
            F.count("*").alias("_versions"),
        )
    )
    return key_counts.agg(
        total(COPY_COUNT_COLUMN).alias("n_rows"),
        (total(COPY_COUNT_COLUMN) - total("_versions")).alias("duplicate_rows"),
        count_duplicates().alias("duplicate_keys"),
        F.zeroifnull(F.max(COPY_COUNT_COLUMN)).alias("largest_group"),
    )


def deduplicate_keep_first(
    df: DataFrame, key_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Deduplicate on `key_cols`, keeping the first row by `order_by` and adding `COPY_COUNT_COLUMN`."""
    value_cols = [quoted(name) for name in df.columns if name not in key_cols]
    grouped_df = df.groupBy(
        *(missing_to_null(df, name).alias(name) for name in key_cols)
    ).agg(
        F.min_by(F.struct(*value_cols), column(order_by)).alias("_first"),
        F.count("*").alias(COPY_COUNT_COLUMN),
    )
    return grouped_df.select("*", "_first.*").select(
        *map(quoted, df.columns), COPY_COUNT_COLUMN
    )


def find_key_conflicts(
    df: DataFrame, key: str, compare_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Return the row count, distinct version count and conflicting columns for each duplicate key.

    Most rows are shuffled once, by key. Skewed keys are pre-aggregated by version to spread them
    across tasks. This reads `df` up to three times, so it should be materialized or a plain scan.
    """
    first = f"first_{order_by}"
    last = f"last_{order_by}"
    version_cols = [quoted(name) for name in [key, *compare_cols]]

    def has_conflict(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    def aggregate_by_key(input_df: DataFrame, n_versions: Column) -> DataFrame:
        return input_df.groupBy(quoted(key)).agg(
            F.sum(COPY_COUNT_COLUMN).alias("n_rows"),
            n_versions.alias("n_versions"),
            join_matching_names(
                {name: has_conflict(quoted(name)) for name in compare_cols}
            ).alias("differing"),
            F.min(first).alias(first),
            F.max(last).alias(last),
        )

    keyed_df = nan_as_null(df).filter(column(key).isNotNull())
    is_skewed = is_skewed_key(keyed_df, key)
    version_window = Window.partitionBy(quoted(key)).orderBy(*version_cols)
    key_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    unskewed_duplicates = (
        keyed_df.filter(~is_skewed)
        .withColumn("_version", F.dense_rank().over(version_window))
        .withColumn("_key_rows", F.count("*").over(key_window))
        .filter(F.col("_key_rows") > 1)
        .withColumns(
            {COPY_COUNT_COLUMN: F.lit(1), first: F.col(order_by), last: F.col(order_by)}
        )
    )
    skewed_versions = (
        keyed_df.filter(is_skewed)
        .groupBy(*version_cols)
        .agg(
            F.count("*").alias(COPY_COUNT_COLUMN),
            F.min(order_by).alias(first),
            F.max(order_by).alias(last),
        )
    )
    unskewed_summary = aggregate_by_key(
        unskewed_duplicates, F.zeroifnull(F.max("_version"))
    )
    skewed_summary = aggregate_by_key(skewed_versions, F.count("*")).filter(
        F.col("n_rows") > 1
    )
    return unskewed_summary.unionByName(skewed_summary)


def latest_per_key(
    df: DataFrame, key: str, version_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key, ordered by `version_cols` with nulls treated as oldest.

    Each keyword argument adds or replaces a column with an aggregate over all rows for the key.
    """
    value_cols = [name for name in df.columns if name != key and name not in aggregates]
    latest = F.max_by(
        F.struct(*map(quoted, value_cols)), F.struct(*version_cols)
    ).alias("_latest")
    return (
        df.groupBy(key)
        .agg(latest, *alias_columns(aggregates))
        .select(key, "_latest.*", *aggregates)
    )
