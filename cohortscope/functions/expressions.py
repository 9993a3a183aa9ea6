"""Helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quoted(name))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in a mapping to its key."""
    return [expr.alias(name) for name, expr in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def array_of(values: Iterable) -> Column:
    """Build an array column from literals, expressions or both."""
    return F.array(*map(F.lit, values))


def zip_rows(**columns: Iterable) -> Column:
    """Zip equal-length lists and explode them into rows, one column per keyword argument."""
    arrays = {name: array_of(values) for name, values in columns.items()}
    return F.inline(F.arrays_zip(*alias_columns(arrays)))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap `expr` in a single-row generator to block predicate pushdown.

    Spark inlines a projected expression into each filter it pushes below the projection. Filters
    on generator output are not pushed down, so an expensive expression is evaluated once per row.
    """
    return F.explode(F.array(expr))


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(timestamp.cast("date"), "month")
