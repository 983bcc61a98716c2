"""Parse strings into typed values. Unparseable values become null; no rows are dropped.

Spark's casts are more permissive than the source formats (they accept '1d' as a number and '2024' as
a timestamp), so each value is validated against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    encode,
    length,
    octet_length,
    regexp_replace,
    substring_index,
    when,
)

from curbstop.functions.text import empty_to_null

INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
NUMBER_PATTERN = (
    r"(?i)^\s*[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:e[+-]?\d+)?|inf|infinity)\s*\z"
)
NAN_PATTERN = r"(?i)^\s*[+-]?nan\s*\z"
DASHED_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d?-\d\d?(?: \d\d?:\d\d?:\d\d?(?:\.\d{1,6})?)?\z"
)
COMPACT_TIMESTAMP_PATTERN = r"^(?!0000)(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\z"

# Matches well-formed multi-byte UTF-8 sequences (RFC 3629) in text read as one byte per character.
UTF8_SEQUENCE_PATTERN = "|".join(
    [
        r"[\xC2-\xDF][\x80-\xBF]",
        r"\xE0[\xA0-\xBF][\x80-\xBF]",
        r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
        r"\xED[\x80-\x9F][\x80-\xBF]",
        r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
        r"[\xF1-\xF3][\x80-\xBF]{3}",
        r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
    ]
)
SINGLE_BYTE_ENCODING = "ISO-8859-1"


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer as a bigint. '12.0', '1e3' and values that overflow 64 bits become null."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation, NaN or infinity as a double. '1d' and '35,7' become null."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double")).when(
        text.rlike(NAN_PATTERN), float("nan")
    )


def parse_time(text: Column) -> Column:
    """Parse 'Y-M-D', 'Y-M-D h:m:s[.ffffff]' or YYYYMMDDhhmmss as a `timestamp_ntz`, truncated to whole seconds."""
    normalized = when(
        text.rlike(DASHED_TIMESTAMP_PATTERN), substring_index(text, ".", 1)
    ).when(
        text.rlike(COMPACT_TIMESTAMP_PATTERN),
        regexp_replace(text, COMPACT_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6"),
    )
    return normalized.try_cast("timestamp_ntz")


def decode_utf8(raw: Column) -> Column:
    """Decode UTF-8 from text that was read as one byte per character, dropping invalid bytes.

    Decoding in the reader would replace invalid bytes with U+FFFD, making them indistinguishable
    from a literal U+FFFD in the source.
    """
    well_formed = regexp_replace(raw, rf"({UTF8_SEQUENCE_PATTERN})|[\x80-\xFF]", "$1")
    is_ascii = length(raw) == octet_length(raw)
    return when(is_ascii, raw).otherwise(
        encode(well_formed, SINGLE_BYTE_ENCODING).cast("string")
    )


PARSERS = {
    "string": empty_to_null,
    "bigint": parse_integer,
    "double": parse_number,
    "timestamp_ntz": parse_time,
}
