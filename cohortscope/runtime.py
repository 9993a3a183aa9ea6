"""Spark execution helpers for checkpointing, caching, task sizing and concurrent actions."""

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
MAX_COMPILED_BYTES = 8000
MAX_CONCURRENT_JOBS = 10
# A task can sort this many narrow rows in about a second, or cache them in tens of megabytes.
ROWS_PER_TASK = 500_000

T = TypeVar("T")

# All threads share one stack per setting, so the last context to exit restores the original value.
_overridden_settings: dict[tuple[SparkSession, str], list[str | None]] = defaultdict(
    list
)
_SETTINGS_LOCK = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, on storage shared by all executors.

    The directory is under `spark.checkpoint.dir`. That setting may be unset only in local mode,
    which falls back to a new temporary directory that is deleted on exit.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_dir is None:
            if context.master.partition("[")[0] != "local":
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="cohortscope-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        context.setCheckpointDir(checkpoint_dir)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, for jobs without an output directory."""
    return f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss.

    Its shuffle files are no longer needed afterwards, so immediate shuffle cleanup is enabled.
    """
    get_shared_dir(df.sparkSession)
    with session_settings(df.sparkSession, {SHUFFLE_CLEANUP_SETTING: "true"}):
        # A DataFrame captures this setting at creation time.
        cleanup_enabled_df = df.select("*")
    return cleanup_enabled_df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = ROWS_PER_TASK) -> DataFrame:
    """Materialize a narrow join input and add a broadcast hint if it has at most `max_rows` rows.

    Larger inputs use a shuffle join. Because `df` is materialized, both sides then read directly
    from an exchange, which adaptive query execution requires to split skewed partitions.
    """
    materialized = materialize(df)
    return (
        F.broadcast(materialized) if materialized.count() <= max_rows else materialized
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` until the context exits. Lost cache blocks are recomputed from its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override the given session settings until the context exits."""
    with _SETTINGS_LOCK:
        for name, value in settings.items():
            _overridden_settings[spark, name].append(spark.conf.get(name, None))
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for name in settings:
                if (previous_value := _overridden_settings[spark, name].pop()) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, previous_value)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark splits generated methods too large for JIT compilation.

    Without it, very wide projections run in the JVM's bytecode interpreter.
    """
    return session_settings(spark, {METHOD_LIMIT_SETTING: MAX_COMPILED_BYTES})


def limit_task_size(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context that scales scan and shuffle partition counts with the row count of `df`.

    Spark sizes tasks by compressed bytes, so one task may have to sort or cache millions of rows.
    This counts the rows and targets about `ROWS_PER_TASK` per task. Settings are left unchanged if
    the session already has enough parallelism.
    """
    spark = df.sparkSession
    n_tasks = math.ceil(df.count() / ROWS_PER_TASK)
    parallelism = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.files.minPartitionNum": max(n_tasks, parallelism),
        "spark.sql.shuffle.partitions": max(n_tasks, parallelism),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    needs_more_partitions = n_tasks > min(parallelism, get_shuffle_partitions(spark))
    return session_settings(spark, settings if needs_more_partitions else {})


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
