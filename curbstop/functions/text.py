"""String expressions for the billing system's fixed-width, space-padded fields."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    concat,
    concat_ws,
    lit,
    right,
    rtrim,
    substring,
    trim,
    when,
)

LOCATION_DIGITS = 9
SEQUENCE_DIGITS = 5
MASK = "XXXXX"
UNMASKED_CHARACTERS = 5


def unpadded(name: str) -> Column:
    """Right-trim a key or code for comparison. Billing ignores trailing spaces, but leading spaces are significant."""
    return rtrim(name).alias(name)


def matches_code(name: str, codes: Iterable[str]) -> Column:
    """Check whether a padded column matches any of `codes`. The prefix check enables Parquet predicate pushdown."""
    column, codes = col(name), list(codes)
    return reduce(or_, map(column.startswith, codes), lit(False)) & rtrim(column).isin(
        codes
    )


def trim_column(name: str) -> Column:
    """Trim leading and trailing spaces for display, keeping the column name."""
    return trim(name).alias(name)


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad a number with zeros to `width`. Longer values are truncated to their rightmost characters."""
    return substring(concat(lit("0" * width), number.cast("string")), -width, width)


def service_id(location_id: Column, service_type: Column, sequence: Column) -> Column:
    """The key that ties billing to the map, such as 000000123-WA-00001. Null if any part is."""
    hyphen = lit("-")
    return concat(
        zero_pad(location_id, LOCATION_DIGITS),
        hyphen,
        trim(service_type),
        hyphen,
        zero_pad(sequence, SEQUENCE_DIGITS),
    )


def mask_identifier(identifier: Column) -> Column:
    """Mask an identifier for display, showing a fixed prefix followed by its last few characters."""
    return concat(lit(MASK), right(trim(identifier), lit(UNMASKED_CHARACTERS)))


def format_address_line(*parts: Column | str) -> Column:
    """Join the trimmed parts with single spaces, skipping null and blank ones. Never returns null."""
    return array_join(array_remove(array(*map(trim, parts)), ""), " ")


def format_cycle_route(cycle: Column | str, route: Column | str) -> Column:
    """Format a meter-reading cycle and route, e.g. 04-07. Null if either part is null."""
    return concat(trim(cycle), lit("-"), trim(route))


def concat_flag_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or an empty string if none is true."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
