"""Pack short string columns into one to avoid per-column padding and offset overhead in a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    is_valid_utf8,
    size,
    split,
    when,
)

from curbstop.functions.text import empty_to_null

SEPARATOR = "\x1f"


def pack_string_columns(
    df: DataFrame, keys: Sequence[str], packed_col: str
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Pack the non-key string columns into `packed_col`, returning the packed DataFrame and a function to unpack it.

    Rows with strings that would not round-trip (empty, invalid UTF-8 or containing the separator) fall back to an array.
    """
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in keys
    ]
    fallback_col = f"{packed_col}_spare"
    if not string_cols:
        return df, lambda packed_df: packed_df
    strings = array(*string_cols)
    is_splittable = is_valid_utf8(packed_col) & (
        size(split(packed_col, SEPARATOR)) == len(string_cols)
    )
    is_lossless = is_splittable & ~array_contains(strings, "").eqNullSafe(True)

    def unpack(packed_df: DataFrame) -> DataFrame:
        parts = col(packed_col)
        fallback = col(fallback_col)
        values = {
            name: when(fallback.isNull(), empty_to_null(parts[index])).otherwise(
                fallback[index]
            )
            for index, name in enumerate(string_cols)
        }
        return (
            packed_df.withColumn(packed_col, split(packed_col, SEPARATOR))
            .withColumns(values)
            .drop(packed_col, fallback_col)
        )

    df = df.withColumn(packed_col, array_join(strings, SEPARATOR, ""))
    return (
        df.withColumn(fallback_col, when(~is_lossless, strings)).drop(*string_cols),
        unpack,
    )


def join_packed(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply `join_fn` with the string columns of both sides packed, then unpack the result.

    The inputs must share no columns except `keys`, and `join_fn` must not reference any other string column.
    Packing prevents column pruning in the shuffle, so use this only when all result columns are read.
    """
    packed_left, unpack_left = pack_string_columns(left, keys, "_left")
    packed_right, unpack_right = pack_string_columns(right, keys, "_right")
    return unpack_left(unpack_right(join_fn(packed_left, packed_right))).select(
        *join_fn(left, right).columns
    )
