"""Table profiling, data-quality checks and cohort analysis on Apache Spark."""

__version__ = "0.1.0"
