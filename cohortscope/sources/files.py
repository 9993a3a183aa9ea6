"""File stream readers and Hadoop FileSystem helpers for operations that Spark has no API for."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cohortscope.runtime import new_scratch_path

# Limit the micro-batch size, which also bounds the work reprocessed after a restart.
MAX_BYTES_PER_BATCH = 64 * 1024**3
MAX_FILES_PER_BATCH = 10_000
UNLIMITED_FILE_AGE = "365000d"


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that accepts files of any age.

    By default, Spark silently skips files more than a week older than the latest one, which often
    affects moved or restored files. The tradeoff is that Spark must track every file name.
    """
    return spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)


def stream_file_paths(spark: SparkSession, path: str) -> DataFrame:
    """Stream the `path` of each existing and new file without reading its contents."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = create_file_stream_reader(spark).option(
        "maxFilesPerTrigger", MAX_FILES_PER_BATCH
    )
    return reader.load(path, "binaryFile", schema).select("path")


def escape_glob(path: str) -> str:
    """Escape wildcard characters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file, as opposed to a directory or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Compute a metadata-only fingerprint that changes when a file is added, removed or modified."""
    files_df = spark.read.format("binaryFile").load(path)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.concat_ws("-", F.count("*"), F.hex(digest))).first()[0]


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` as Parquet in a temporary directory that is deleted on exit.

    For a table that is scanned repeatedly, this is smaller and faster than a row-based checkpoint.
    """
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(escape_glob(path))
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
