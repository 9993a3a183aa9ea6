"""Spark session setup for the CLI and the tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Applications are single-user, so per-session class loaders would only slow code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Let repeated queries reuse their compiled code; the default cache holds only 100 classes.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it.

    The library does not depend on these settings and works with any other session.
    """
    builder = SparkSession.builder.appName("cohortscope")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
