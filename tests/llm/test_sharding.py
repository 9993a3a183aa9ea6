"""Test jump-hash sharding against the published algorithm and its invariants."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortscope.llm.queries import shard_manifest
from cohortscope.llm.sharding import (
    assign_shards,
    jump_hash,
    rows_to_move,
    write_shards,
)
from cohortscope.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)


def reference_jump_hash(key: int, n_buckets: int) -> int:
    bucket, next_bucket = -1, 0
    while next_bucket < n_buckets:
        bucket = next_bucket
        key = (key * 2862933555777941757 + 1) % 2**64
        next_bucket = int((bucket + 1) * (2.0**31 / ((key >> 33) + 1)))
    return bucket


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(0)
    bucket_counts = (1, 8, 1000, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(200)),
    ]
    df = create_small_dataframe(spark, [(key,) for key in keys], "key bigint")
    for key, *shards in df.select(
        "key", *(jump_hash(df.key, n) for n in bucket_counts)
    ).collect():
        assert shards == [reference_jump_hash(key, n) for n in bucket_counts]


def test_adding_shard_moves_proportional_share_only_to_new_shard(spark):
    moved_rows = rows_to_move(spark.range(9000), 8, 9, key="id").collect()
    assert {row.grown_shard for row in moved_rows} == {8}
    assert len(moved_rows) == pytest.approx(1000, rel=0.1)


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(3000).toDF("doc_id")
    baseline = collect_sorted_by_id(assign_shards(df, 8))
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    assert baseline == collect_sorted_by_id(
        assign_shards(other_session.range(0, 3000, 1, 5).toDF("doc_id"), 8)
    )
    assert_contiguous_slots(baseline)


def test_hot_key_maps_to_one_shard_across_multiple_tasks(spark, many_partitions):
    df = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("hot").alias("source")
    )
    sharded = assign_shards(df, 8, key="source").withColumn(
        "task", F.spark_partition_id()
    )
    sharded = sharded.collect()
    assert len({row.shard for row in sharded}) == 1
    assert max(Counter(row.task for row in sharded).values()) < 2000
    assert_contiguous_slots(sharded)


def test_writes_null_keys_duplicate_keys_and_conflicting_columns(spark, tmp_path):
    rows = [(None, "a"), (None, None), (1, "b"), (1, "b"), (1, "c")]
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string")
    df = with_conflicting_columns(df, "shard", "slot", "count", "_cell")
    written_rows = write_shards(df, f"{tmp_path}/shards", 4).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert {
        row[name] for row in written_rows for name in ("count", "_cell", "a.b")
    } == {"theirs"}
    assert len({(row.doc_id, row.shard) for row in written_rows}) == 2
    assert_contiguous_slots(written_rows)
    assert write_shards(df.limit(0), f"{tmp_path}/empty", 4).count() == 0


def test_manifest_matches_stored_texts(spark, tmp_path):
    documents(spark, EDGE_CASE_TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    for row, text in zip(
        collect_sorted_by_id(shard_manifest(spark, str(tmp_path))),
        EDGE_CASE_TEXTS,
        strict=True,
    ):
        assert row.size == len((text or "").encode()) + 1
        assert row.text_crc32 == zlib.crc32((text or "").encode())
        assert row.grown_shard in (row.shard, 8)
