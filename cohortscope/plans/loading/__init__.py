"""Queries that load, prepare, preview and export the records."""
