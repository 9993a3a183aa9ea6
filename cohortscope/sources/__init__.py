"""Readers and writers: Parquet tables, strict CSV, JSON lines and job outputs."""
