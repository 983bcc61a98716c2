"""Equi-joins that stay parallel under key skew on either side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from curbstop.operators.tables import union_labelled
from curbstop.session import SKEW_SETTINGS, set_defaults
from curbstop.sources.scratch import materialize_counting

# Session setting: the maximum number of rows per key that a single task should join.
ROWS_PER_TASK_SETTING = "spark.curbstop.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

# Skew detection is skipped for tables whose stored size is at most this value times the rows-per-task limit.
STORED_BYTES_PER_ROW = 16

# Expected number of rows in the skew detection sample for a key at the rows-per-task limit.
SAMPLE_HITS = 1000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    even: bool = False,
) -> DataFrame:
    """Join `df` to a lookup table with one or a few rows per key. With `null_safe`, null keys match each other.

    Adaptive query execution (AQE) splits a skewed key only if both join inputs come directly from a shuffle, and a
    table just grouped by the join keys is not shuffled again. Wrapping each key in `greatest(key, key)` hides that
    partitioning from the planner. The extra shuffle also tells Spark whether the table is small enough to broadcast.
    Set `even` to skip it when the keys of `df` are known to be evenly distributed.
    """
    set_defaults(df.sparkSession, SKEW_SETTINGS)
    lookup_keys = {
        f"_table_{key}": col(key) if even else greatest(key, key) for key in keys
    }
    equality_op = "<=>" if null_safe else "="
    condition = " and ".join(
        f"`{key}` {equality_op} `{lookup_key}`"
        for key, lookup_key in zip(keys, lookup_keys)
    )
    return df.join(
        lookup_df.withColumns(lookup_keys).drop(*keys), expr(condition), how
    ).drop(*lookup_keys)


def semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the rows of `left` whose key occurs at least once in `right`."""
    return lookup_join(
        left, right.select(*keys).distinct(), keys, "left_semi", null_safe
    )


def anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the rows of `left` whose key does not occur in `right`."""
    return lookup_join(
        left, right.select(*keys).distinct(), keys, "left_anti", null_safe
    )


def left_join_distinct(
    left: DataFrame, right: DataFrame, keys: Sequence[str], even: bool = False
) -> DataFrame:
    """Left join `left` to the distinct rows of `right`. Null keys never match.

    `right` is deduplicated first so that its duplicates cannot multiply those in `left`. AQE handles skewed keys
    in `left`, but cannot split the right side of an outer join, so skewed keys in `right` are salted here.
    Set `even` to skip skew handling when the keys on both sides are known to be evenly distributed.
    """
    set_defaults(left.sparkSession, SKEW_SETTINGS)
    keys = list(keys)
    skewed_keys = None if even else _find_skewed_keys(right, keys)
    if skewed_keys is None:
        return left.join(distinct_for_join(right, keys, even), keys, "left")
    n_salts = coalesce("_n_parts", lit(1))
    salted_right = (
        right.distinct()
        .join(skewed_keys, keys, "left")
        .select(
            *right.columns,
            pmod(xxhash64(*right.columns), n_salts).alias("_part"),
            lit(True).alias("_met"),
        )
    )
    return (
        left.join(skewed_keys, keys, "left")
        .withColumn("_part", explode(sequence(lit(0), n_salts - 1)))
        .join(salted_right, [*keys, "_part"], "left")
        .filter(col("_n_parts").isNull() | col("_met"))
        .drop("_n_parts", "_part", "_met")
    )


def distinct_for_join(df: DataFrame, keys: Sequence[str], even: bool) -> DataFrame:
    """Deduplicate rows. With `even`, repartition by `keys` first so that a join on them can reuse the shuffle."""
    return (df.repartition(*keys) if even else df).distinct()


def is_key_balanced(key: Column | str, *dfs: DataFrame) -> bool:
    """Return whether every key value, including null, is within the rows-per-task limit in each DataFrame.

    Samples one column of each large DataFrame. The sample affects only the query plan, not the results.
    """
    limit = _get_rows_per_task(dfs[0])
    fraction = min(1.0, SAMPLE_HITS / limit)
    samples = [
        df.select(key).toDF("key").sample(fraction, seed=0)
        for df in dfs
        if _is_large(df)
    ]
    if not samples:
        return True
    counts = (
        union_labelled("table", dict(enumerate(samples)))
        .groupBy("table", "key")
        .count()
    )
    return counts.filter(col("count") > limit * fraction).isEmpty()


def _find_skewed_keys(df: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the keys with too many distinct rows for one task and their salt counts, or None if there are none.

    Sampling is by row hash, so duplicate rows count once. The sample affects only the partitioning, not the
    join result.
    """
    if not _is_large(df):
        return None
    limit = _get_rows_per_task(df)
    sample_modulus = max(1, limit // SAMPLE_HITS)
    sample = (
        df.filter(pmod(F.hash(*df.columns), lit(sample_modulus)) == 0)
        .dropna(subset=keys)
        .distinct()
    )
    salt_counts = sample.groupBy(*keys).agg(
        ceil(count(lit(1)) * sample_modulus / limit).alias("_n_parts")
    )
    skewed_keys, n_skewed = materialize_counting(
        salt_counts.filter(col("_n_parts") > 1), "crowded-keys"
    )
    return skewed_keys if n_skewed else None


def _get_rows_per_task(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )


def _is_large(df: DataFrame) -> bool:
    return estimate_source_bytes(df) > _get_rows_per_task(df) * STORED_BYTES_PER_ROW


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources of `df` in bytes. A source of unknown size counts as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(index).computeStats().sizeInBytes()))
        for index in range(sources.size())
    )
