"""Sharding with jump consistent hashing, using only built-in Spark SQL functions.

See Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). A key's shard
depends only on the key and the shard count, so no lookup table is needed. Adding a shard moves an
equal fraction of rows to it from each existing shard, and no other rows move.
"""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from cohortscope.functions.expressions import column, alias_columns
from cohortscope.llm.frames import unique_column_name
from cohortscope.runtime import get_shuffle_partitions

# The multiplier of the algorithm's 64-bit linear congruential generator.
MULTIPLIER = Decimal(2862933555777941757)
MODULUS = Decimal(2**64)
UINT64_TYPE = "decimal(20,0)"
# A key needs about ln(shards) jumps; the probability of exceeding this limit is below 1e-50.
MAX_JUMPS = 128
# Rows are numbered per cell (a hash bucket within a shard). Capping the cell count limits the size
# of the broadcast offset table.
CELLS_PER_TASK = 16
MAX_CELLS = 2**20


def jump_hash(key: Column, n_shards: int) -> Column:
    """Compute the standard jump consistent hash of a 64-bit key, from 0 to `n_shards - 1`.

    Uses decimals to emulate wraparound multiplication, since overflow fails in Spark's ANSI mode.
    """

    def make_state(seed: Column, shard: Column, target: Column) -> Column:
        fields = {
            "seed": seed.cast(UINT64_TYPE),
            "shard": shard,
            "target": target.cast("bigint"),
        }
        return F.struct(*alias_columns(fields))

    def jump(acc: Column, _: Column) -> Column:
        seed = (acc.seed * MULTIPLIER + 1) % MODULUS
        draw = F.call_function("div", seed, F.lit(Decimal(2**33))) + 1
        next_state = make_state(
            seed, acc.target.cast("int"), (acc.target + 1) * (2.0**31 / draw)
        )
        return F.when(acc.target < n_shards, next_state).otherwise(acc)

    def extract_shard(acc: Column) -> Column:
        jump_limit_error = F.raise_error(
            "a key needs more jumps than were provided for"
        )
        return F.when(acc.target < n_shards, jump_limit_error).otherwise(acc.shard)

    initial = make_state(
        F.pmod(key.cast(UINT64_TYPE), F.lit(MODULUS)), F.lit(0), F.lit(0)
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), min(n_shards, MAX_JUMPS)), initial, jump, extract_shard
    )


def shard_for_key(key: Column, n_shards: int) -> Column:
    """Return the shard for a key of any type. Null is a valid key."""
    if not 0 < n_shards <= MAX_CELLS:
        raise ValueError(f"n_shards must be from 1 to {MAX_CELLS}, not {n_shards}")
    return jump_hash(F.xxhash64(key), n_shards)


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", row_id: str = "doc_id"
) -> DataFrame:
    """Add `shard`, derived from `key`, and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by the hash of `row_id`, giving a reproducible pseudorandom order. To avoid
    numbering an entire shard or `key` in one task, the hash range is split into cells. Each cell is
    numbered independently and offset by the row count of the preceding cells. Computing those
    counts scans both columns a second time, so `df` must be deterministic. Rows with the same
    `row_id` share a cell; if it is heavily skewed, use a higher-cardinality column.

    No rows are dropped. Rows with duplicate or null `row_id` get adjacent slots, with ties broken
    by their string and numeric columns. Existing `shard` and `slot` columns are overwritten.
    Empty input returns no rows.
    """
    shard, cell, offset = (
        unique_column_name(df, name) for name in ("_shard", "_cell", "_offset")
    )
    sharded = df.withColumn(shard, shard_for_key(column(key), n_shards))
    n_cells = min(MAX_CELLS, CELLS_PER_TASK * get_shuffle_partitions(df.sparkSession))
    cell_bits = max(1, math.floor(math.log2(n_cells / n_shards)))
    sort_key = F.xxhash64(F.lit("slot"), column(row_id))
    sharded = sharded.withColumn(cell, F.shiftright(sort_key, 64 - cell_bits))

    cell_counts = sharded.groupBy(shard, cell).count()
    n_preceding = F.sum("count").over(Window.partitionBy(shard).orderBy(cell)) - F.col(
        "count"
    )
    offsets = cell_counts.select(shard, cell, n_preceding.alias(offset))

    tiebreakers = [
        column(f.name)
        for f in df.schema
        if isinstance(f.dataType, NumericType | StringType)
    ]
    cell_window = Window.partitionBy(shard, cell).orderBy(
        sort_key, column(row_id), *tiebreakers
    )
    slot = F.col(offset) + F.row_number().over(cell_window) - 1
    joined = sharded.join(F.broadcast(offsets), [shard, cell])
    return joined.withColumns({"shard": F.col(shard), "slot": slot}).drop(
        shard, cell, offset
    )


def write_shards(
    df: DataFrame,
    output_dir: str,
    n_shards: int,
    key: str = "doc_id",
    row_id: str = "doc_id",
) -> DataFrame:
    """Shard `df`, write it to a new directory as Parquet partitioned by shard, and read it back."""
    sharded = assign_shards(df, n_shards, key, row_id)
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    return df.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def rows_to_move(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows reassigned from `shard` to `grown_shard` when the shard count increases."""
    shard_counts = {"shard": n_shards, "grown_shard": new_n_shards}
    assigned = df.withColumns(
        {
            name: shard_for_key(column(key), count)
            for name, count in shard_counts.items()
        }
    )
    return assigned.filter(F.col("shard") != F.col("grown_shard"))
