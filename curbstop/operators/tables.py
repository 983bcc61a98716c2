"""Helpers for combining and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_labelled(label_col: str, tables: Mapping[object, DataFrame]) -> DataFrame:
    """Union the tables as in `union_all`, prepending a `label_col` column with each table's key in `tables`."""
    return union_all(
        df.select(lit(key).alias(label_col), "*") for key, df in tables.items()
    )


def explode_records(records: Iterable[Mapping[str, Column | str]]) -> Column:
    """Return a generator column that expands each row into one row per record. Plain strings are literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return inline(array(*structs))


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so that later filters do not recompute them.

    The optimizer pushes a filter below a projection by inlining the expressions it refers to, once per reference. It
    cannot push a filter on generator output, so the columns are produced by a single-row generator.
    """
    return df.select("*", explode_records([columns]))


def prefix_columns(df: DataFrame, prefix: str, columns: Iterable[str]) -> DataFrame:
    """Prefix the given columns to avoid name collisions with another table."""
    return df.withColumnsRenamed({name: f"{prefix}{name}" for name in columns})


def find_rows_unique_to_one_table(
    label_col: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the distinct rows found in exactly one table, with its name in `label_col`. Comparison is null-safe."""
    names = list(tables)
    columns = tables[names[0]].columns
    grouped = union_labelled("_table", dict(enumerate(tables.values()))).groupBy(
        *columns
    )
    unique_df = grouped.agg(
        F.min("_table").alias("_first"), F.max("_table").alias("_last")
    ).filter("_first = _last")
    return unique_df.select(lit(names)[col("_first")].alias(label_col), *columns)
