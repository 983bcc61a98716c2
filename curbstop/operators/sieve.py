"""Bloom filter prefiltering to reduce shuffle volume when only a few keys are relevant.

A Bloom filter has no false negatives but some false positives, so the exact join or aggregation still follows, on
far fewer rows. The filter size is capped: a very large key set only raises the false positive rate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from curbstop.operators.joins import lookup_join, estimate_source_bytes
from curbstop.operators.tables import union_all
from curbstop.sources.scratch import Scratch

# Session setting: the stored size in bytes above which a Bloom filter is worth the extra jobs.
BLOOM_THRESHOLD_SETTING = "spark.curbstop.sieveBytes"
DEFAULT_BLOOM_THRESHOLD_BYTES = 8 * 2**20

# Each key sets bits in a single 64-bit word. At this load the false positive rate is about 1%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 3
MAX_WORDS = 2**19


def should_use_bloom_filter(df: DataFrame) -> bool:
    """Return whether `df` is large enough to prefilter. This affects only the query plan, not the results."""
    return estimate_source_bytes(df) > int(
        df.sparkSession.conf.get(
            BLOOM_THRESHOLD_SETTING, str(DEFAULT_BLOOM_THRESHOLD_BYTES)
        )
    )


def build_bloom_filter(hashes: DataFrame) -> Callable[[Column], Column]:
    """Build a membership predicate from a single-column DataFrame of `xxhash64` hashes.

    The predicate is true for every input hash and is never null.
    """
    spark = hashes.sparkSession
    key_hash = col("hash")
    with Scratch() as scratch:
        stored_hashes, n_keys = scratch.materialize_counting(
            hashes.toDF("hash"), "hashes"
        )
        n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)
        zero_words = spark.range(n_words, numPartitions=1).select(
            col("id").alias("place"), lit(0).alias("bits")
        )
        masks = zero_words.union(
            stored_hashes.select(_word_index(key_hash, n_words), _bit_mask(key_hash))
        )
        words = masks.groupBy("place").agg(bit_or("bits").alias("bits"))
        bitset = _materialize_in_memory(
            words.agg(
                sort_array(collect_list(struct("place", "bits")))["bits"].alias("words")
            )
        )
    return (
        lambda value: bitwise_not(
            get(bitset.scalar(), _word_index(value, n_words))
        ).bitwiseAND(_bit_mask(value))
        == 0
    )


def may_match(lookup_df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a condition that is false only for keys absent from `lookup_df`.

    Key types must match those in `lookup_df`. Null is treated as a regular key value.
    """
    return build_bloom_filter(lookup_df.select(xxhash64(*keys)))(xxhash64(*keys))


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `df` for an inner join to a much smaller table that is cheap to scan twice."""
    return (
        df.filter(may_match(lookup_df, keys))
        if _can_use_bloom_filter(df, lookup_df, keys)
        else df
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Split `df` into the rows kept by `bloom_prefilter` and the rest, or return `[df]` if no filter applies."""
    if not _can_use_bloom_filter(df, lookup_df, keys):
        return [df]
    is_candidate = may_match(lookup_df, keys)
    return [df.filter(is_candidate), df.filter(~is_candidate)]


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Run a left `lookup_join` where few rows match. Both sides are scanned twice, but most rows skip the shuffle."""
    candidates, *unmatched_dfs = split_by_bloom_filter(df, lookup_df, keys)
    return union_all(
        [lookup_join(candidates, lookup_df, keys, null_safe=null_safe), *unmatched_dfs]
    )


def _can_use_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> bool:
    """Check that `df` is large enough and the key types match, as equal values of different types hash differently."""
    return (
        should_use_bloom_filter(df)
        and df.select(*keys).dtypes == lookup_df.select(*keys).dtypes
    )


def _word_index(key_hash: Column, n_words: int) -> Column:
    return (shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % n_words).cast("int")


def _bit_mask(key_hash: Column) -> Column:
    positions = (
        shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _materialize_in_memory(df: DataFrame) -> DataFrame:
    """Copy `df` into a local relation, which needs no scratch space or Python workers and keeps data out of plan text."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.collectAsList(), df._jdf.schema()),
        spark,
    )
