"""Skew-resistant lag over each key's time-ordered rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortscope.runtime import get_shuffle_partitions


def with_previous_row(
    df: DataFrame, key: str, time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of `value_cols` from the key's preceding row, or null if none.

    `time_col` must be a non-null timestamp that is unique within a key. Partitioning by key alone
    would sort a hot key in one task. Instead, the lag is first computed per key and hour; a second
    window over only the first and last row of each hour then fills the gaps between hours.

    Spark evaluates window inputs before the shuffle and shuffles them alongside their source
    columns, so the structs are built from plain lags and the hour is added after the shuffle.
    """

    def lag_struct(window: WindowSpec) -> Column:
        values = F.struct(
            *(F.lag(name).over(window).alias(name) for name in value_cols)
        )
        return F.when(F.lag(time_col).over(window).isNotNull(), values)

    # Pin the partition count, or AQE would coalesce by byte size and give each sort more rows.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hour = F.unix_date(F.col(time_col).cast("date")).cast("bigint") * 24 + F.hour(
        time_col
    )
    hour_window = Window.partitionBy(key, "_hour").orderBy(time_col)
    is_interior_row = F.col("_earlier").isNotNull() & F.col("_later").isNotNull()
    lagged_df = (
        df.repartition(num_partitions, key, hour)
        .withColumn("_hour", hour)
        .withColumns(
            {
                "_earlier": lag_struct(hour_window),
                "_later": F.lead(time_col).over(hour_window),
            }
        )
        .withColumn("_inner_hour", F.when(is_interior_row, F.col("_hour")))
        .repartition(num_partitions, key, "_inner_hour")
    )
    boundary_window = Window.partitionBy(key, "_inner_hour").orderBy(time_col)
    previous = F.coalesce("_earlier", lag_struct(boundary_window))
    return lagged_df.select(*df.columns, previous.alias("previous"))
