"""Batch jobs that write output tables.

Each commits its tables to an `OutputFolder`, by default a new one under `spark.checkpoint.dir`.
"""
