"""Analyses of cardiovascular screening records, built on the generic operators."""
