"""Queries on the CSV files that sites upload."""
