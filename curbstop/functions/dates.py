"""Decode the billing system's legacy date and time formats.

Dates are decoded in two steps. `decode_split_date` and `decode_packed_date` return the raw date as a
(year, month, day) struct, which may be invalid (e.g. 30 February). `struct_to_date` converts that to a
date or null. The extracts deduplicate between the two steps, so that records with different invalid
dates remain distinct.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_add,
    dayofmonth,
    last_day,
    lit,
    make_date,
    overlay,
    struct,
    when,
)

from curbstop.functions.text import zero_pad

MIN_YEAR = 1000
MAX_YEAR = 9999
MIN_DAYS_IN_MONTH = 28


def integer_divide(number: Column, divisor: int) -> Column:
    """Perform integer division, truncating towards zero."""
    return call_function("div", number, lit(divisor))


def decode_split_year(prefix: str) -> Column:
    """Decode the year of the split date `prefix`_cc/yy/mm/dd. The century flag counts from 1900."""
    return col(f"{prefix}_cc").cast("bigint") * 100 + col(f"{prefix}_yy") + 1900


def decode_split_date(prefix: str) -> Column:
    """Decode `prefix`_cc/yy/mm/dd into a raw date struct.

    Return null unless the year is present, the month is 1 to 12 and the day is positive.
    """
    year = decode_split_year(prefix)
    month = col(f"{prefix}_mm")
    day = col(f"{prefix}_dd")
    return when(
        year.isNotNull() & month.between(1, 12) & (day > 0),
        _make_date_struct(year, month, day),
    )


def decode_packed_date(packed: Column, century: int) -> Column:
    """Decode a [C]YYMMDD number into a raw date struct. The century digit is unreliable and is ignored."""
    year = integer_divide(packed, 10000) % 100 + century
    month = integer_divide(packed, 100) % 100
    day = packed % 100
    return when(packed > 0, _make_date_struct(year, month, day))


def _make_date_struct(year: Column, month: Column, day: Column) -> Column:
    return struct(year.alias("year"), month.alias("month"), day.alias("day"))


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date, or return null if it is invalid or the year is not four digits. Values never roll over."""
    valid_year = when(year.between(MIN_YEAR, MAX_YEAR), year).cast("int")
    month_start = make_date(
        valid_year, when(month.between(1, 12), month).cast("int"), lit(1)
    )
    valid_day = when(
        (day > 0)
        & ((day <= MIN_DAYS_IN_MONTH) | (day <= dayofmonth(last_day(month_start)))),
        day,
    )
    return date_add(month_start, valid_day.cast("int") - 1)


def struct_to_date(date_struct: Column) -> Column:
    """Convert a raw date struct to a date, or null if it is not a valid calendar date."""
    return try_make_date(date_struct["year"], date_struct["month"], date_struct["day"])


def parse_split_date(prefix: str) -> Column:
    """Parse `prefix`_cc/yy/mm/dd into a date, or null if it is not a valid calendar date."""
    return try_make_date(
        decode_split_year(prefix), col(f"{prefix}_mm"), col(f"{prefix}_dd")
    )


def start_of_day(day: Column) -> Column:
    """Convert a date to a `timestamp_ntz` at midnight."""
    return day.cast("timestamp_ntz")


def is_plain_seconds(packed: Column) -> Column:
    """Check whether an HHMMSS number is between 60 and 99, which billing uses as a plain count of seconds."""
    return packed.between(60, 99)


def format_packed_time(packed: Column) -> Column:
    """Format a non-negative HHMMSS number as 'HH:MM:SS'. The time is not validated: 275 gives '00:02:75'."""
    normalized = when(is_plain_seconds(packed), packed - 60 + 100).otherwise(packed)
    colon = lit(":")
    return overlay(overlay(zero_pad(normalized, 6), colon, 5, 0), colon, 3, 0)


def truncate_to_seconds(timestamp: Column) -> Column:
    """Truncate a `timestamp_ntz` to whole seconds.

    `date_trunc` would convert through the session time zone and shift timestamps in a daylight-saving gap.
    """
    origin = lit("0001-01-01").cast("timestamp_ntz")
    return origin + (timestamp - origin).cast("bigint").cast("interval second")
