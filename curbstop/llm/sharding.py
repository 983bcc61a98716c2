"""Partition a corpus into shards, minimizing the maximum shard size without splitting any group.

Groups are ordered by the hash of their key, and each shard is a contiguous hash range. The minimum feasible shard
capacity is found by binary search, checking each candidate by filling shards greedily.

The groups stay in a DataFrame. The search sees only the total size of each hash bucket and uses Spark to split the
buckets that contain a cut point, so driver memory per cut grows logarithmically with the number of groups.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    monotonically_increasing_id,
    nullif,
    shiftright,
    struct,
    when,
    xxhash64,
)

from curbstop.llm.documents import unique_column_name, with_lookup_columns
from curbstop.operators.tables import union_all
from curbstop.sources.scratch import Scratch, materialize

GROUP_HASH_BITS = 64

# `monotonically_increasing_id` stores the row index in this many low bits, with the partition id above them.
ROW_BITS = 33


def assign_shards(
    df: DataFrame, n_shards: int, group_key: Column, size: Column
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous zero-based `slot` within it, ordered by group and then `doc_id`.

    Rows with the same `group_key`, including null, go to the same shard. A group that exceeds an even share of the
    remaining size gets a dedicated shard, and these shards come first. The other shards minimize the maximum total
    `size`, and each is within one group of that maximum. With fewer groups than shards, the trailing shards are empty.

    Sizes that are null or below 1 count as 1, and a very large row is handled like any other large group. Duplicate
    rows each get a slot, and rows with a null id sort first in their group. Other columns pass through unless they
    share a name with an output column. Empty input gives empty output.
    """
    group_hash = xxhash64(group_key, group_key.isNull())
    with Scratch() as scratch:
        group_sizes = df.groupBy(group_hash.alias("place")).agg(
            F.sum(greatest(size, lit(1))).alias("size")
        )
        groups, n_groups = scratch.materialize_counting(group_sizes, "shard-groups")
        oversized = _find_oversized_groups(groups, n_shards)
        n_range_shards = min(n_shards, n_groups) - len(oversized)
        size_index = CumulativeSizeIndex(groups.filter(~col("place").isin(oversized)))
        upper_bounds = [
            size_index.last_place(cut)
            for cut in size_index.settle(
                lambda: minimax_cuts(size_index, n_range_shards)
            )
        ]
    dedicated_shard = (
        nullif(array_position(_long_array(oversized), group_hash), lit(0)) - 1
    )
    range_shard = len(oversized) + _count_below(group_hash, upper_bounds)
    return _with_slots(
        df, coalesce(dedicated_shard, range_shard).cast("int"), group_hash
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet partitioned by shard. Each file holds consecutive slots."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


class HashBucket(NamedTuple):
    """The groups whose hashes share their leading `bits` with the prefix `place`, and their total `size`."""

    place: int
    bits: int
    size: int


class CumulativeSizeIndex:
    """A prefix-sum index over groups (`place`, `size`), ordered by the hash `place`. Positions are cumulative sizes.

    The index starts as a single hash bucket and is refined on demand. A bucket splits into at most 2 ** `step_bits`
    sub-buckets, or into individual groups once it holds no more than about `page_groups`.
    """

    def __init__(self, groups: DataFrame, page_groups: int = 256, step_bits: int = 10):
        n_groups, total_size, max_size = groups.agg(
            count("size"), F.sum("size"), F.max("size")
        ).first()
        self.length = total_size or 0
        self.largest_group = max_size or 0
        self.pieces = [HashBucket(0, 0, self.length)]
        self._starts = [0, self.length]
        self._groups = groups
        self._step_bits = step_bits
        self._page_bits = (n_groups // page_groups).bit_length()

    def boundary(self, position: int) -> int:
        """Return the last group boundary at or before `position`. Any position in an unsplit bucket counts as one."""
        if not 0 < position < self.length:
            return min(max(position, 0), self.length)
        index = bisect_right(self._starts, position) - 1
        return (
            self._starts[index]
            if self.pieces[index].bits == GROUP_HASH_BITS
            else position
        )

    def last_place(self, boundary: int) -> int:
        """Return the inclusive upper bound on the hashes of groups before a boundary returned by `settle`."""
        bucket = self.pieces[max(bisect_left(self._starts, boundary) - 1, 0)]
        return bucket.place + 2 ** (GROUP_HASH_BITS - bucket.bits) - 1

    def settle(
        self, compute_cuts: Callable[[], tuple[list[int], list[int]]]
    ) -> list[int]:
        """Refine buckets until the cuts and the boundaries they depend on fall on bucket edges, then return the cuts.

        Unsplit buckets can make an infeasible capacity look feasible, but never the reverse. The minimum capacity
        found is therefore always a lower bound, and is exact once its cuts fall on actual group boundaries.
        """
        while True:
            cuts, required_bounds = compute_cuts()
            unresolved = {
                bisect_right(self._starts, position) - 1
                for position in {*cuts, *required_bounds} - {*self._starts}
            }
            if not unresolved:
                return cuts
            # Cuts shift slightly with each refinement, so split the adjacent buckets in the same pass.
            nearby_buckets = (
                bucket
                for index in unresolved
                for bucket in self.pieces[max(index - 1, 0) : index + 2]
            )
            self._divide(
                {bucket for bucket in nearby_buckets if bucket.bits < GROUP_HASH_BITS}
            )

    def _divide(self, buckets: set[HashBucket]) -> None:
        def split_buckets(bits: int) -> DataFrame:
            child_bits = (
                min(bits + self._step_bits, self._page_bits)
                if bits < self._page_bits
                else GROUP_HASH_BITS
            )
            groups = self._groups.filter(
                _hash_prefix(bits).isin(
                    [bucket.place for bucket in buckets if bucket.bits == bits]
                )
            )
            return groups.groupBy(
                _hash_prefix(child_bits).alias("place"), lit(child_bits).alias("bits")
            ).agg(F.sum("size"))

        children = union_all(
            map(split_buckets, {bucket.bits for bucket in buckets})
        ).collect()
        self.pieces = sorted(
            [
                *(bucket for bucket in self.pieces if bucket not in buckets),
                *map(HashBucket._make, children),
            ]
        )
        self._starts = [0, *accumulate(bucket.size for bucket in self.pieces)]


def minimax_cuts(
    size_index: CumulativeSizeIndex, n_shards: int
) -> tuple[list[int], list[int]]:
    """Return the rebalanced and greedy end positions of all but the last shard, at the minimum feasible capacity.

    Greedy filling leaves the trailing shards underfilled or empty. A backward pass therefore moves cuts earlier until
    every shard is within one group of the capacity, without any shard exceeding it.
    """
    if n_shards < 2:
        return [], []

    def fill_greedily(capacity: int) -> list[int]:
        return list(
            accumulate(
                range(n_shards),
                lambda end, _: size_index.boundary(end + capacity),
                initial=0,
            )
        )[1:]

    lower_bound = max(-(-size_index.length // n_shards), size_index.largest_group)
    capacities = range(lower_bound, lower_bound + size_index.largest_group + 1)
    capacity = capacities[
        bisect_left(
            capacities,
            True,
            key=lambda candidate: fill_greedily(candidate)[-1] == size_index.length,
        )
    ]
    greedy_cuts = fill_greedily(capacity)[:-1]
    cuts = [size_index.length]
    for end in reversed(greedy_cuts):
        cuts.append(
            min(
                end,
                size_index.boundary(
                    cuts[-1] - max(capacity - size_index.largest_group, 1)
                ),
            )
        )
    return cuts[:0:-1], greedy_cuts


def _find_oversized_groups(groups: DataFrame, n_shards: int) -> list[int]:
    """Return the hashes of the groups that get a dedicated shard, largest group first."""
    remaining_size = groups.agg(F.sum("size")).first()[0]
    group_hashes = []
    for group_hash, size in (
        groups.orderBy(desc("size"), "place").limit(n_shards - 1).collect()
    ):
        if size * (n_shards - len(group_hashes)) < remaining_size:
            break
        group_hashes.append(group_hash)
        remaining_size -= size
    return group_hashes


def _hash_prefix(bits: int) -> Column:
    """Mask the group hash to its leading `bits`."""
    return col("place").bitwiseAND(-(2 ** (GROUP_HASH_BITS - bits)) if bits else 0)


def _long_array(values: list[int]) -> Column:
    return array(*map(lit, values)).cast("array<long>")


def _count_below(value: Column, sorted_bounds: list[int], offset: int = 0) -> Column:
    """Build a binary search expression that counts the entries of `sorted_bounds` below `value`."""
    if not sorted_bounds:
        return lit(offset)
    middle = len(sorted_bounds) // 2
    lower = _count_below(value, sorted_bounds[:middle], offset)
    upper = _count_below(value, sorted_bounds[middle + 1 :], offset + middle + 1)
    return when(value <= sorted_bounds[middle], lower).otherwise(upper)


def _with_slots(df: DataFrame, shard: Column, group_hash: Column) -> DataFrame:
    """Add `shard` and `slot` columns by range partitioning and sorting the rows.

    A shard, or even a group, may span partitions, so slots are offset by the shard's row count in earlier partitions.
    """
    hash_col = unique_column_name(df, "place")
    row_id_col = unique_column_name(df, "number")
    sort_cols = ("shard", hash_col, "doc_id")
    sharded = df.withColumns({hash_col: group_hash, "shard": shard})
    sorted_df = sharded.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed = materialize(
        sorted_df.withColumn(row_id_col, monotonically_increasing_id()).drop(hash_col),
        "shards",
    )
    row_id = col(row_id_col)
    range_key = struct("shard", shiftright(row_id, ROW_BITS).alias("range"))
    range_stats = indexed.groupBy(range_key.alias("key")).agg(
        F.min(row_id).alias("first"), count(row_id).alias("n")
    )
    preceding_rows = F.sum("n").over(
        Window.partitionBy("key.shard").orderBy("first")
    ) - col("n")
    offsets = materialize(
        range_stats.select("key", (preceding_rows - col("first")).alias("shift")),
        "shard-ranges",
    )
    return with_lookup_columns(
        indexed, range_key, offsets, lambda row: {"slot": row_id + row["shift"]}
    ).drop(row_id_col)
