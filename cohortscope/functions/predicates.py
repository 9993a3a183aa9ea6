"""Null-safe predicates that never match missing values. Convert NaN to null before use."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.ifnull(condition, F.lit(False))


def outside_range(number: Column, low: Column | float, high: Column | float) -> Column:
    """Return whether the number is strictly below `low` or strictly above `high`."""
    return null_to_false((number < low) | (number > high))


def column_less_than(left: Column, right: Column) -> Column:
    """Return `left < right`, or false if either value is null."""
    return null_to_false(left < right)


def match_indicator(value: Column, target: object) -> Column:
    """Return 1 if the value equals `target`, otherwise 0."""
    return value.eqNullSafe(target).cast("int")
