"""Approximate queries based on data sketches."""
