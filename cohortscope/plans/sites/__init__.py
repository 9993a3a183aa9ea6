"""Queries that compare sites and sources."""
