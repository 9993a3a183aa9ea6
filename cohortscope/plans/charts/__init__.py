"""Queries that compute chart data for all selections at once."""
