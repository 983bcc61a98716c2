"""Coerce columns to their declared types. Invalid values become null and their rows are retained."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from curbstop.functions.dates import start_of_day, struct_to_date
from curbstop.functions.parsing import PARSERS
from curbstop.schemas import Schema


def coerce_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns, parsing strings (empty becomes null) and converting date structs to midnight timestamps."""
    return df.select(
        *(
            _coerce_field(df.schema[name], target_type).alias(name)
            for name, target_type in schema.items()
        )
    )


def deduplicate_and_coerce(df: DataFrame, schema: Schema) -> DataFrame:
    """Drop exact duplicate rows, then coerce column types.

    Rows that only become identical after coercion, such as blank versus null, are both retained. They indicate
    an inconsistency in the source that should be reported to staff.
    """
    return coerce_schema(df.select(*schema).distinct(), schema)


def _coerce_field(field: StructField, target_type: str) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, StringType):
        return PARSERS[target_type](value)
    if isinstance(field.dataType, StructType):
        return start_of_day(struct_to_date(value))
    return value
