"""Queries that apply the generic operators to non-patient tables."""
