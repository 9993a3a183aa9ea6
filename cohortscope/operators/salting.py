"""Salted aggregations and joins for skewed keys."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.expressions import column, alias_columns
from cohortscope.operators.counts import tally
from cohortscope.runtime import ROWS_PER_TASK, materialize, get_shuffle_partitions

BUCKETS_PER_TASK = 16


def is_skewed_key(df: DataFrame, key: str) -> Column:
    """Return a predicate for rows whose key hashes to a bucket over twice the average size.

    The remaining rows can be shuffled by key alone without overloading a task. This eagerly scans
    the key column, counting by bucket rather than by key to keep the shuffle minimal.
    """
    if "collate" in df.schema[key].dataType.simpleString():
        # Strings that are equal under a collation may hash differently.
        return F.lit(True)
    num_buckets = BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    bucket = F.pmod(F.hash(column(key)), F.lit(num_buckets))
    bucket_sizes_df = tally(df, [bucket.alias("bucket")])
    mean_size = bucket_sizes_df.agg(F.sum("count") / num_buckets).scalar()
    skewed_buckets = bucket_sizes_df.filter(F.col("count") > 2 * mean_size).collect()
    return bucket.isin([row.bucket for row in skewed_buckets])


def compute_num_salts(num_rows: int, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Return the number of salts needed to meet `rows_per_task` even if all rows share a key."""
    return max(1, math.ceil(num_rows / rows_per_task))


def with_group_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    agg_func: Callable[[Column | str], Column],
    values: Mapping[str, Column],
    salt_by: str,
    num_salts: int,
) -> DataFrame:
    """Add a column for each named value, aggregated over the rows with the same non-null keys.

    `agg_func` must be able to merge its own partial results, like `min`, `max` and `sum`. Each
    group is split into `num_salts` buckets by the hash of `salt_by`, so only the partial
    aggregates are merged in a single task.
    """
    group_window = Window.partitionBy(*group_cols)
    if num_salts == 1:
        return df.withColumns(
            {name: agg_func(value).over(group_window) for name, value in values.items()}
        )
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    partial_aggs_df = salted_df.groupBy(*group_cols, "_salt").agg(
        *alias_columns({name: agg_func(value) for name, value in values.items()})
    )
    final_aggs_df = partial_aggs_df.withColumns(
        {name: agg_func(name).over(group_window) for name in values}
    )
    return salted_df.join(final_aggs_df, [*group_cols, "_salt"]).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    num_salts: int,
    how: str = "inner",
    max_broadcast: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a narrow lookup table with one row per key.

    The lookup is materialized and counted, then broadcast if it has at most `max_broadcast` rows.
    Otherwise each key is split into `num_salts` buckets by the hash of `salt_by`, and lookup rows
    are replicated only for the salts that occur. The salted join reads `df` twice, so it should be
    materialized or a plain scan.
    """
    materialized_df = materialize(lookup_df)
    if materialized_df.count() <= max_broadcast:
        return df.join(F.broadcast(materialized_df), list(join_keys), how)
    salt_col = "_" * max(map(len, df.columns)) + "salt"
    salted_df = df.withColumn(salt_col, F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    replicated_df = (
        salted_df.select(*join_keys, salt_col)
        .distinct()
        .join(materialized_df, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, salt_col], how).drop(salt_col)
