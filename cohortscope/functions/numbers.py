"""Numeric parsing, cleaning and safe division. Missing values are always null, never NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StringType

# Valid numeric strings. Spark's cast is more permissive: it accepts "1d", "inf" and tabs.
NUMERIC_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def is_floating(data_type: DataType) -> bool:
    """Return whether the type is floating-point and can therefore contain NaN."""
    return isinstance(data_type, (DoubleType, FloatType))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as larger than any other number."""
    return F.nanvl(value, F.lit(None))


def finite_or_null(value: Column) -> Column:
    """Return the value as a double if it is finite, otherwise null."""
    # x % inf is x for finite values and NaN for infinities; `value` is evaluated only once.
    return nan_to_null(value % math.inf)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or non-finite."""
    parsed = finite_or_null(F.when(text.rlike(NUMERIC_PATTERN), text).cast("double"))
    # Fast path: flag columns make "0" and "1" by far the most common values, so skip parsing them.
    return F.when(text == "0", 0.0).when(text == "1", 1.0).otherwise(parsed)


def parse_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse an integer string, returning null if it is invalid or overflows `data_type`."""
    return F.when(text.rlike(INTEGER_PATTERN), text).try_cast(data_type)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as `data_type`, returning null if it is invalid."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type.simpleString())
    if is_floating(data_type):
        return parse_number(text).cast(data_type.simpleString())
    return text.try_cast(data_type)


def coerce_numeric(value: Column, data_type: DataType) -> Column:
    """Convert a value of `data_type` to double; NaN and non-numeric strings become null."""
    if isinstance(data_type, StringType):
        return parse_number(value)
    number = value.cast("double")
    return nan_to_null(number) if is_floating(data_type) else number


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp the value to [low, high]. Unlike `least` and `greatest`, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def flag_to_int(flag: Column) -> Column:
    """Truncate a clipped flag to 0 or 1, so 0.7 becomes 0."""
    return flag.cast("int")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.ifnull(F.try_divide(numerator, denominator), F.lit(0.0))


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty input."""
    return F.zeroifnull(F.sum(value))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the weighted mean of the non-null values."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))
