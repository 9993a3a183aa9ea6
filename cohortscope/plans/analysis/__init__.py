"""Queries that describe the patients and their risk factors."""
