"""Tests for the cohortscope library."""
