"""Expressions for mapping codes to labels, and for cleaning and ranking labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# A double represents every integer of up to 15 digits exactly.
MAX_CODE = 10**15 - 1


def map_of(mapping: Mapping) -> Column:
    """Convert a Python mapping to a map column."""
    return F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry))


def decode(code: Column, mapping: Mapping) -> Column:
    """Look up a code in the mapping, returning null for unmapped codes."""
    return F.try_element_at(map_of(mapping), code)


def strip_label(label: Column) -> Column:
    """Cast to string and trim whitespace, preserving case, inner spaces and nulls."""
    return F.btrim(label.cast("string"), F.lit(WHITE_SPACE))


def label_rank(label: Column, ranks: Mapping[str, int], default: int) -> Column:
    """Look up a label's rank, ignoring case and surrounding whitespace; fall back to `default`."""
    # Try the untrimmed label first: trimming costs more than the lookup and is rarely needed.
    variants = (label, strip_label(label))
    rank_map = map_of(ranks)
    lookups = (F.try_element_at(rank_map, F.lower(variant)) for variant in variants)
    return F.coalesce(*lookups, F.lit(default))


def code_to_text(code: Column) -> Column:
    """Format a code as an integer string (2.0 becomes "2"). A fractional code fails the query."""
    int_code = code.try_cast("bigint")
    error_message = F.concat(
        F.lit("category code is not a whole number: "), code.cast("string")
    )
    return F.when(int_code.eqNullSafe(code), int_code.cast("string")).otherwise(
        F.raise_error(error_message)
    )


def is_invalid_code(code: Column) -> Column:
    """Return whether a code is fractional or exceeds the 15-digit precision of a double."""
    return (code % 1 != 0) | ~code.between(-MAX_CODE, MAX_CODE)


def add_prefix(prefix: str, value: Column) -> Column:
    """Cast to string and prepend `prefix`, preserving nulls."""
    return F.concat(F.lit(prefix), value.cast("string"))


def percent_label(count: Column, total: Column) -> Column:
    """Format `count / total` as a percentage such as "6.3%".

    Integer arithmetic guarantees half-up rounding, which formatting a double does not.
    """
    tenths = F.when(
        total > 0, F.call_function("div", count * 2000 + total, total * 2)
    ).otherwise(0)
    return F.concat((tenths / 10).cast("decimal(20,1)").cast("string"), F.lit("%"))


def join_matching_names(
    conditions: Mapping[str, Column], separator: str = ","
) -> Column:
    """Concatenate the names whose condition is true, in mapping order; "" if none match."""
    return F.concat_ws(
        separator, *(F.when(condition, name) for name, condition in conditions.items())
    )
