"""Tests for the corpus operators. All texts and chat turns are synthetic."""
