"""Atomic multi-table commits to a job's output folder.

Each commit writes plain Parquet into a new subfolder and then creates one empty marker file:

    <folder>/000002-9f2c41d7/table=<table>/part-*.parquet
    <folder>/_commits/000002-9f2c41d7@<key>

Readers only see commits with a marker, so an interrupted write leaves earlier commits intact.
Nothing is overwritten or deleted, and the protocol avoids directory renames, which aren't atomic
on object stores. Only one job may write to a folder at a time.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortscope.runtime import new_scratch_path, run_concurrently
from cohortscope.sources.files import is_file, list_dir, read_text, write_text

COMMIT_MARKER_DIR = "_commits"
SCHEMA_FILE = "_schema.json"
TABLE_COLUMN = "table"


class Commit:
    """A subfolder of tables committed together. The optional `key` identifies their input."""

    def __init__(self, output: "OutputFolder", name: str, key: str = "") -> None:
        self._output = output
        self.name = name
        self.number = int(name.partition("-")[0])
        self.key = key

    def path(self, table: str) -> str:
        """Return the table's path. Write to it directly for formats other than Parquet."""
        return f"{self._output.folder}/{self.name}/{TABLE_COLUMN}={table}"

    def write(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        df.write.parquet(self.path(table), partitionBy=partition_by)
        self._output.schemas[table] = df.schema
        return self._output.read(table, [self])

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write independent tables concurrently and return DataFrames backed by the written files."""
        write_tasks = [partial(self.write, table, df) for table, df in tables.items()]
        return run_concurrently(self._output.spark, write_tasks)

    def write_routed(
        self, df: DataFrame, **table_columns: Sequence[str]
    ) -> list[DataFrame]:
        """Write each row to the table named in its `TABLE_COLUMN`, in a single pass.

        Each keyword argument lists one table's columns. Returns DataFrames backed by the written files.
        """
        output = self._output
        df.write.parquet(
            f"{output.folder}/{self.name}", "append", partitionBy=TABLE_COLUMN
        )
        for table, columns in table_columns.items():
            output.schemas[table] = schema = StructType(
                [df.schema[name] for name in columns]
            )
            write_text(output.spark, f"{self.path(table)}/{SCHEMA_FILE}", schema.json())
        return [output.read(table, [self]) for table in table_columns]


class OutputFolder:
    """Manages the commits in a folder. Defaults to a new folder under the shared scratch path."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = new_scratch_path(spark) if folder is None else str(folder)
        self.schemas: dict[str, StructType] = {}
        self._is_claimed = False
        self._newest: Commit | None = None

    def claim(self) -> None:
        """Assume this is the only writer and cache the latest commit instead of listing markers.

        This keeps commit latency constant as a long-running job's commit history grows.
        """
        self._is_claimed = False
        self._newest, self._is_claimed = self.newest(), True

    def commits(self) -> list[Commit]:
        """List the completed commits, oldest first."""
        markers = list_dir(self.spark, f"{self.folder}/{COMMIT_MARKER_DIR}")
        marker_parts = (marker.partition("@") for marker in markers)
        commits = (Commit(self, name, unquote(key)) for name, _, key in marker_parts)
        return sorted(commits, key=lambda commit: commit.number)

    def newest(self) -> Commit | None:
        """Return the latest completed commit, or None if there are no commits."""
        return (
            self._newest if self._is_claimed else next(reversed(self.commits()), None)
        )

    def last(self) -> Commit:
        """Return the latest completed commit, raising FileNotFoundError if there is none."""
        if (commit := self.newest()) is None:
            raise FileNotFoundError(f"nothing has been committed to {self.folder}")
        return commit

    def has(self, key: str) -> bool:
        """Return whether a completed commit has this key."""
        return any(commit.key == key for commit in self.commits())

    def is_current(self, key: str) -> bool:
        """Return whether `key` is non-empty and matches the latest commit's key."""
        return bool(key) and (commit := self.newest()) is not None and commit.key == key

    @contextmanager
    def commit(self, key: str = "") -> Iterator[Commit]:
        """Start a commit that becomes visible to readers only if the block exits without error."""
        sequence_number = (
            previous_commit.number + 1 if (previous_commit := self.newest()) else 1
        )
        commit = Commit(self, f"{sequence_number:06d}-{uuid.uuid4().hex[:8]}", key)
        yield commit
        write_text(
            self.spark,
            f"{self.folder}/{COMMIT_MARKER_DIR}/{commit.name}@{quote(key, safe='')}",
            "",
        )
        self._newest = commit

    def publish(self, key: str = "", /, **tables: DataFrame) -> None:
        """Write independent tables in a single commit."""
        with self.commit(key) as commit:
            commit.write_all(**tables)

    def latest_path(self, table: str) -> str:
        """Return the table's path in the latest commit."""
        return self.last().path(table)

    def latest(self, table: str) -> DataFrame:
        """Read a snapshot table from the latest commit."""
        return self.read(table, [self.last()])

    def accumulated(self, table: str) -> DataFrame:
        """Read an append-only table across all commits."""
        return self.read(table, self.commits() or [self.last()])

    def read(self, table: str, commits: list[Commit]) -> DataFrame:
        """Read a table from the given commits."""
        paths = [commit.path(table) for commit in commits]
        schema = self.schemas.get(table)
        if (
            schema is None
            and paths
            and is_file(self.spark, schema_path := f"{paths[-1]}/{SCHEMA_FILE}")
        ):
            schema = StructType.fromJson(json.loads(read_text(self.spark, schema_path)))
        return self.spark.read.load(paths, "parquet", schema)
