"""Operations on half-open date intervals [start, end), where a null bound means unbounded."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from curbstop.operators.joins import lookup_join
from curbstop.operators.tables import union_all
from curbstop.sources.scratch import materialize_counting

MAX_PAIRWISE_INTERVALS = 16

# Day ordinals start at 1 on 0001-01-01. An unbounded start is 0; an unbounded end is 2 ** 22, past the year 9999.
DAY_BITS = 22
EPOCH_DAY = date(1970, 1, 1).toordinal()


def contains_day(start: Column, end: Column, day: date) -> Column:
    """Return whether the interval contains `day`. The result is never null."""
    return coalesce(start <= lit(day), lit(True)) & coalesce(end > lit(day), lit(True))


def find_overlaps(
    intervals: DataFrame,
    keys: Sequence[str],
    owner: str,
    start: str,
    end: str,
    max_pairwise: int = MAX_PAIRWISE_INTERVALS,
) -> DataFrame:
    """Find the distinct overlaps between intervals that share `keys` and have different owners.

    Returns the keys, `owner_a` < `owner_b`, `overlap_start` and `overlap_end`. Two intervals overlap if and only if
    one starts inside the other. Keys with at most `max_pairwise` intervals are compared pairwise; the rest use
    `_find_overlaps_by_blocks`.
    """
    keys = list(keys)
    df = (
        intervals.select(
            *keys,
            col(owner).alias("owner"),
            col(start).alias("start"),
            col(end).alias("end"),
        )
        .withColumns(
            {"low": _day_number("start", 0), "high": _day_number("end", 2**DAY_BITS)}
        )
        .filter(col("low") < col("high"))
    )
    key_stats = df.groupBy(*keys).agg(
        (F.min("owner") < F.max("owner")).alias("shared"),
        (count(lit(1)) > max_pairwise).alias("crowded"),
    )
    is_skewed = col("crowded")
    candidates = lookup_join(df, key_stats.filter("shared"), keys, "inner").distinct()
    candidates, n_skewed = materialize_counting(candidates, "intervals", is_skewed)
    overlaps = _find_overlaps_pairwise(candidates.filter(~is_skewed), keys)
    if n_skewed:
        overlaps = union_all(
            [overlaps, _find_overlaps_by_blocks(candidates.filter(is_skewed), keys)]
        )
    return overlaps.select(
        *keys,
        least("owner", "rival").alias("owner_a"),
        greatest("owner", "rival").alias("owner_b"),
        col("start").alias("overlap_start"),
        least("end", "until").alias("overlap_end"),
    ).distinct()


def _find_overlaps_pairwise(df: DataFrame, keys: list[str]) -> DataFrame:
    """Join each interval to other owners' intervals containing its start, adding their owner (`rival`) and end (`until`)."""
    other_df = df.selectExpr(
        *keys, "owner as rival", "`end` as until", "low as held_from", "high as held_to"
    )
    return df.join(other_df, keys).filter(
        "owner != rival and held_from <= low and low < held_to"
    )


def _find_overlaps_by_blocks(df: DataFrame, keys: list[str]) -> DataFrame:
    """Find the same overlaps as `_find_overlaps_pairwise`, scaling with input and output size instead of quadratically.

    Each interval is split into aligned blocks of 1, 2, 4, ... days, as in a segment tree, and each start is joined to
    the blocks that contain it. This is an equi-join in which every match is a real overlap.
    """
    block_keys = [*keys, "level", "block"]
    levels = df.withColumn("level", explode(sequence(lit(0), lit(DAY_BITS))))
    start_blocks = levels.withColumn("block", expr("shiftright(low, level)"))
    interval_blocks = (
        levels.withColumn("block", explode(_dyadic_blocks()))
        .filter(col("block").isNotNull())
        .selectExpr(*block_keys, "owner as rival", "`end` as until")
        .distinct()
    )
    # Match other owners before joining their intervals to avoid pairing intervals of the same owner.
    owner_matches = start_blocks.join(
        interval_blocks.drop("until").distinct(), block_keys
    ).filter("owner != rival")
    return owner_matches.join(interval_blocks, [*block_keys, "rival"])


def _day_number(date_col: str, default: int) -> Column:
    return coalesce(unix_date(date_col) + EPOCH_DAY, lit(default))


def _dyadic_blocks() -> Column:
    """Return the blocks of 2 ** level days that fit in [low, high) but whose parent block does not, or nulls."""
    first = expr("shiftright(low - 1, level) + 1")
    last = expr("shiftright(high, level) - 1")
    return when(
        first <= last, array(when(first % 2 == 1, first), when(last % 2 == 0, last))
    )
