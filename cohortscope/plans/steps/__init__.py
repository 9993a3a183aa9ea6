"""Queries that run individual report steps in isolation."""
