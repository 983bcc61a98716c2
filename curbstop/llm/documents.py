"""Helpers for adding result columns to a document DataFrame with arbitrary other columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    crc32,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from curbstop.llm.texts import BLOCK_BYTES, iter_text_blocks
from curbstop.operators.joins import lookup_join
from curbstop.session import set_defaults

# Maps a block of texts to one array or list per result column.
Kernel = Callable[[pa.Array], Mapping[str, object]]

# Keep Arrow batches small: a task holds several copies of each outside the JVM heap, where executor memory is tightest.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in `df`."""
    name = f"_{base_name}"
    existing_names = " ".join(df.columns).lower()
    while name in existing_names:
        name += "_"
    return name


def document_key() -> Column:
    """Build the document key, which sorts by `doc_id` with nulls last. Rows with equal id and text share a key."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("digest"),
    )


def is_held_out(n_folds: int) -> Column:
    """Check whether a document is in the holdout fold, one of `n_folds` deterministic folds. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def with_computed_columns(
    docs: DataFrame,
    kernel: Kernel,
    schema: str,
    input_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `kernel` to blocks of `input_col`. Nulls are passed as empty values."""
    set_defaults(docs.sparkSession, BATCH_SETTINGS)
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_schema))

    def compute(batch: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for block in iter_text_blocks(batch, block_bytes):
            values = kernel(block)
            arrays = [pa.array(values[field.name], field.type) for field in fields]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for every filter on its results.
    compute_udf = arrow_udf(compute, result_schema).asNondeterministic()
    struct_col = unique_column_name(docs, "computed")
    return _flatten_struct(
        docs.withColumn(struct_col, compute_udf(input_col)), struct_col
    )


def with_lookup_columns(
    docs: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Look up `join_key` in the `key` column of `lookup_df` and add the columns returned by `build_columns(row)`.

    `row` is the matching lookup row as a struct, or null if there is none. Lookup keys must be unique, and keys on
    both sides must be non-null: wrap a nullable key in a struct.
    """
    key_col = unique_column_name(docs, "key")
    row_col = unique_column_name(docs, "row")
    values = struct(*(name for name in lookup_df.columns if name != "key"))
    packed_df = lookup_df.select(col("key").alias(key_col), values.alias(row_col))
    joined_df = lookup_join(docs.withColumn(key_col, join_key), packed_df, [key_col])
    return joined_df.withColumns(build_columns(col(row_col))).drop(key_col, row_col)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    If referenced directly inside a higher-order array function, `value` would be re-evaluated for each element.
    """
    return transform(array(value), lambda x: func(x))[0]


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )
