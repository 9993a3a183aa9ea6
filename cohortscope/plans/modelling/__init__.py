"""Queries that train and evaluate models on the records."""
