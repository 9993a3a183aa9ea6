"""Blocking and tiling for the incidence matrix product.

Any two linked rows share a prefix column. A column's leader is the first row with that column in
its prefix, and a leader's block contains every row with a prefix column that it leads. Each pair is
assigned to the earliest block containing both rows.

Within a block, the largest group of rows whose pairwise links are already known is marked *settled*
and is only compared with the block's other rows. This group either shares an earlier block or is
the block's core: the rows similar to the leader. A large cluster of near-duplicates around a
typical text therefore costs one comparison per duplicate.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.operators.salting import lookup_join, with_group_aggregates
from cohortscope.runtime import broadcast_if_small, materialize

# Size limits per tile side: the maximums bound memory use, the minimum justifies task overhead.
MAX_SIDE_ROWS = 2048
MAX_SIDE_ENTRIES = 1_000_000
MIN_SIDE_ROWS = 128


def assign_blocks(sets: DataFrame, core_permille: int, n_partitions: int) -> DataFrame:
    """Return one record per `row` and block, with the block's layout. Skip single-row blocks.

    Core rows have a similarity of at least `core_permille` to the `leader`. `is_settled` flags rows
    in the block's `settled` group. That struct holds the group's `copies`, its smallest id as
    `root`, and its rows' common leader as `group`.
    """
    postings = sets.select("row", F.explode("prefix").alias("column"))
    with_leader = with_group_aggregates(
        postings, ["column"], F.min, {"led": F.col("row")}, "row", n_partitions
    )
    leaders = with_leader.groupBy("row").agg(F.collect_set("led").alias("leaders"))
    with_metadata = leaders.join(sets.select("row", "doc_id", "size", "copies"), "row")
    rows = materialize(with_metadata.withColumn("first", F.array_min("leaders")))

    first_leader = F.col("first")
    leader = F.col("leader")
    members = _with_core_flag(rows, sets, core_permille, n_partitions)
    members = members.withColumn("leader", F.explode("leaders"))
    members = members.withColumn(
        "group", F.when((first_leader < leader) | F.col("in_core"), first_leader)
    )
    with_layout = lookup_join(
        members, _block_layouts(members, n_partitions), ["leader"], "row", n_partitions
    )
    is_settled = F.ifnull(F.col("group") == F.col("settled.group"), F.lit(False))
    return with_layout.withColumn("is_settled", is_settled)


def tiles(members: DataFrame, sets: DataFrame, n_partitions: int) -> DataFrame:
    """Replicate each set to its tiles. A tile pairs parts `low` and `high` of a `leader`'s block.

    Settled parts are numbered last, and `low` is never a settled part.
    """
    n_open = F.col("open_parts")
    n_settled = F.col("settled_parts")
    is_settled = F.col("is_settled")
    row_hash = F.xxhash64("row")
    part = F.when(is_settled, n_open + F.pmod(row_hash, n_settled)).otherwise(
        F.pmod(row_hash, n_open)
    )
    n_replicas = F.when(is_settled, n_open).otherwise(n_open + n_settled)
    assignments = members.filter(n_open > 0).select(
        "row",
        "leader",
        "leaders",
        n_open,
        part.alias("part"),
        n_replicas.alias("n_others"),
    )
    with_sets = assignments.join(sets.drop("digest", "prefix"), "row")
    replicated = with_sets.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_others") - 1))
    )
    low = F.least("part", "other")
    high = F.greatest("part", "other")
    # Spread each block's tiles across partitions.
    partition_id = F.pmod(
        F.hash("leader") + high * n_open + low, F.lit(n_partitions)
    ).cast("int")
    tile_rows = replicated.withColumns({"low": low, "high": high, "task": partition_id})
    return tile_rows.drop("open_parts", "n_others", "other").repartitionById(
        n_partitions, "task"
    )


def _with_core_flag(
    rows: DataFrame, sets: DataFrame, core_permille: int, n_partitions: int
) -> DataFrame:
    """Add an `in_core` flag for each row's first block. Single-tile blocks don't need a core."""
    block_sizes = rows.groupBy("first").count()
    large_blocks = materialize(
        block_sizes.filter(F.col("count") > MIN_SIDE_ROWS).select("first")
    )
    if large_blocks.count() == 0:
        return rows.withColumn("in_core", F.lit(False))
    members = lookup_join(
        rows.select("row", "first"), large_blocks, ["first"], "row", n_partitions
    )
    shingle_sets = sets.select("row", "size", "columns")
    leader_candidates = shingle_sets.toDF("first", "centre_size", "centre")
    leader_sets = leader_candidates.join(broadcast_if_small(large_blocks), "first")
    member_sets = shingle_sets.join(broadcast_if_small(members), "row")
    pairs = lookup_join(
        member_sets, leader_sets, ["first"], "row", n_partitions, max_broadcast=0
    )
    overlap = F.size(F.array_intersect("columns", "centre")).cast("bigint")
    in_core = (1000 + core_permille) * overlap >= core_permille * (
        F.col("size") + F.col("centre_size")
    )
    return materialize(
        rows.join(pairs.select("row", in_core.alias("in_core")), "row", "left")
    )


def _block_layouts(members: DataFrame, n_partitions: int) -> DataFrame:
    """Return each block's `settled` group and the part counts for its settled and other rows."""

    def count_parts(n_rows: Column, n_entries: Column) -> Column:
        memory_parts = F.ceil(
            F.greatest(n_rows / MAX_SIDE_ROWS, n_entries / MAX_SIDE_ENTRIES)
        )
        parallelism_parts = F.least(
            F.ceil(n_rows / MIN_SIDE_ROWS), F.lit(math.isqrt(2 * n_partitions))
        )
        return F.greatest(memory_parts, parallelism_parts)

    group_stats = members.groupBy("leader", "group").agg(
        F.count("*").alias("n"),
        F.sum("size").alias("entries"),
        F.sum("copies").alias("copies"),
        F.min("doc_id").alias("root"),
    )
    summary = F.struct("n", "group", "entries", "copies", "root")
    settled = F.max(F.when(F.col("group").isNotNull(), summary))
    n_settled_rows = F.zeroifnull(settled["n"])
    n_settled_entries = F.zeroifnull(settled["entries"])
    layouts = group_stats.groupBy("leader").agg(
        settled.alias("settled"),
        count_parts(n_settled_rows, n_settled_entries).alias("settled_parts"),
        count_parts(
            F.sum("n") - n_settled_rows, F.sum("entries") - n_settled_entries
        ).alias("open_parts"),
        F.sum("n").alias("n_rows"),
    )
    return layouts.filter(F.col("n_rows") > 1).drop("n_rows")
