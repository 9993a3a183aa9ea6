"""A merge-on-read table with one current row per key, where upsert cost scales with the change.

Keys are hashed into buckets. Each commit appends the changed rows as a new part of their buckets
and writes a manifest listing every bucket's parts. Key lookups read only the matching buckets,
and a bucket is compacted only when it is updated after reaching the part limit.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortscope.operators.duplicates import latest_per_key
from cohortscope.runtime import get_shuffle_partitions
from cohortscope.sources.files import list_dir, read_text, write_text
from cohortscope.sources.output import Commit, OutputFolder

MAX_PARTS = 8


class KeyedTable:
    """A bucketed table in an output folder. Every commit to that folder must call `store`.

    The first commit fixes the bucket count at `n_buckets`, which defaults to the session's shuffle
    partition count. Choose it so that one task can process a bucket when the table is at full size.
    """

    def __init__(
        self,
        output: OutputFolder,
        name: str,
        key: str,
        version_cols: Sequence[str],
        n_buckets: int | None = None,
        max_parts: int = MAX_PARTS,
    ) -> None:
        self.output = output
        self.name = name
        self.key = key
        self.version = version_cols
        self._n_buckets = n_buckets
        self._max_parts = max_parts

    def newer(self, updates_df: DataFrame) -> DataFrame:
        """Return updates with a new key or a higher version, with any stored row as `previous`.

        `updates_df` must have one row per key and the table's columns, and should be cached.
        """
        parts = self._parts()
        stored_df = updates_df.limit(0)
        if any(parts):
            affected_buckets = self._touched(updates_df, len(parts))
            stored_df = self._read(
                (bucket, parts[bucket]) for bucket in affected_buckets
            )
        matched_df = stored_df.join(updates_df, self.key, "left_semi")
        previous_df = latest_per_key(matched_df, self.key, self.version).select(
            self.key, F.struct("*")
        )
        previous_version = F.struct(
            *(F.col("previous")[name].alias(name) for name in self.version)
        )
        joined_df = updates_df.join(
            previous_df.toDF(self.key, "previous"), self.key, "left"
        )
        return joined_df.filter(
            F.col("previous").isNull() | (F.struct(*self.version) > previous_version)
        )

    def store(self, commit: Commit, df: DataFrame) -> None:
        """Upsert rows already filtered by `newer`, compacting affected buckets at the part limit."""
        parts = self._parts()
        buckets_to_compact = {
            bucket
            for bucket, bucket_parts in enumerate(parts)
            if len(bucket_parts) >= self._max_parts
        }
        if (
            buckets_to_compact := buckets_to_compact
            and buckets_to_compact & self._touched(df, len(parts))
        ):
            stored_df = self._read(
                (bucket, parts[bucket]) for bucket in buckets_to_compact
            )
            df = latest_per_key(df.unionByName(stored_df), self.key, self.version)
        bucketed_df = df.withColumn("bucket", self._bucket(len(parts)))
        commit.write(
            self.name, bucketed_df.repartitionById(len(parts), "bucket"), "bucket"
        )
        written_partitions = set(list_dir(self.output.spark, commit.path(self.name)))
        for bucket, bucket_parts in enumerate(parts):
            if f"bucket={bucket}" in written_partitions:
                parts[bucket] = (
                    [commit.name]
                    if bucket in buckets_to_compact
                    else [*bucket_parts, commit.name]
                )
        manifest = {"schema": df.schema.jsonValue(), "parts": parts}
        write_text(self.output.spark, self._manifest_path(commit), json.dumps(manifest))

    def current(self) -> DataFrame:
        """Return the latest row per key. Only parts after each bucket's first need deduplication."""
        parts = self._manifest()["parts"]
        base_df = self._read(
            (bucket, bucket_parts[:1]) for bucket, bucket_parts in enumerate(parts)
        )
        delta_df = self._read(
            (bucket, bucket_parts[1:]) for bucket, bucket_parts in enumerate(parts)
        )
        latest_df = latest_per_key(delta_df, self.key, self.version)
        return base_df.join(delta_df, self.key, "left_anti").unionByName(latest_df)

    def _bucket(self, n_buckets: int) -> Column:
        # Cast to string so a key hashes to the same bucket regardless of its integer type.
        return F.pmod(F.hash(F.col(self.key).cast("string")), F.lit(n_buckets))

    def _touched(self, df: DataFrame, n_buckets: int) -> set[int]:
        return {
            bucket
            for (bucket,) in df.select(self._bucket(n_buckets)).distinct().collect()
        }

    def _parts(self) -> list[list[str]]:
        """Return the names of the commits containing each bucket's rows, oldest first."""
        if self.output.newest() is not None:
            return self._manifest()["parts"]
        return [
            []
            for _ in range(self._n_buckets or get_shuffle_partitions(self.output.spark))
        ]

    def _read(self, parts: Iterable[tuple[int, list[str]]]) -> DataFrame:
        paths = [
            f"{Commit(self.output, commit_name).path(self.name)}/bucket={bucket}"
            for bucket, commit_names in parts
            for commit_name in commit_names
        ]
        schema = StructType.fromJson(self._manifest()["schema"])
        return self.output.spark.read.schema(schema).parquet(*paths)

    def _manifest(self) -> dict:
        return json.loads(
            read_text(self.output.spark, self._manifest_path(self.output.last()))
        )

    def _manifest_path(self, commit: Commit) -> str:
        return f"{commit.path(self.name)}/_manifest.json"
