"""Queries that check data quality and clean the records."""
