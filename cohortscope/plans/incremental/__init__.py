"""Queries that incrementally update stored results as data arrives."""
