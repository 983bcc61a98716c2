"""Deduplication, ranking and conflict detection by key. Null is treated as a regular key value.

A placeholder key can account for a large share of a table, so each operator reduces a key's rows on the map side
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, isnull, lit, row_number, struct

from curbstop.functions.text import concat_flag_names


def filter_unique_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs exactly once. All rows with a duplicate key are dropped."""
    values = (first(name).alias(name) for name in df.columns if name != key)
    grouped = df.groupBy(key).agg(count(lit(1)).alias("_n"), *values)
    return grouped.filter(col("_n") == 1).select(*df.columns)


def first_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the first row per key, ordering by the remaining columns ascending with nulls last."""
    value_cols = [name for name in df.columns if name != key]
    sort_key = struct(
        *(
            field
            for name in value_cols
            for field in (isnull(name).alias(f"_no_{name}"), name)
        )
    )
    return (
        df.groupBy(key)
        .agg(F.min(sort_key).alias("_least"))
        .select(key, "_least.*")
        .select(*df.columns)
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per key with a 1-based `rank`. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def find_key_conflicts(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row count (`n_rows`) and conflicting columns (`differing_columns`)."""
    n_rows = count(lit(1))
    conflict_flags = {
        name: (F.min(name) != F.max(name)) | count(name).between(1, n_rows - 1)
        for name in columns
    }
    grouped = df.groupBy(key).agg(
        n_rows.alias("n_rows"),
        concat_flag_names(conflict_flags).alias("differing_columns"),
    )
    return grouped.filter(col("n_rows") > 1)
