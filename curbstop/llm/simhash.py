"""Near-duplicate detection with SimHash (Charikar, 2002), using exact fingerprint comparison between tiles.

Fingerprints within Hamming distance r have population counts that differ by at most r. The same bound holds for the
L1 distance between their per-segment counts. A tile holds fingerprints with identical segment counts, and only tiles
within that bound are compared. Larger corpora use more segments, which keeps the work per fingerprint nearly constant.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from curbstop.llm.documents import (
    document_key,
    unique_column_name,
    with_computed_columns,
)
from curbstop.llm.texts import (
    join_words,
    sizes_to_offsets,
    offsets_to_parent_indices,
    to_byte_buffer,
    tokenize_whitespace,
)
from curbstop.operators.graphs import connected_components
from curbstop.operators.joins import lookup_join
from curbstop.sources.scratch import Scratch, materialize, materialize_counting

HASH_SEED = 42

MAX_SEGMENTS = 12

# Stop adding segments if a tile would have to be compared against more neighbouring cells than this.
MAX_NEIGHBOURS = 400

# Pairs compared per batch, sized to fit in the CPU cache.
PAIRS_PER_BATCH = 2**16


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add the 64-bit SimHash `fingerprint` of `text`: the bits set in more than half of its shingles' XXH64 hashes.

    Shingles are `shingle_words` consecutive tokens from `tokenize_whitespace`, including duplicates. A shorter text
    forms a single shingle. Null texts and texts without tokens get fingerprint 0.
    """
    return with_computed_columns(
        docs,
        lambda texts: {"fingerprint": _compute_fingerprints(texts, shingle_words)},
        "fingerprint long",
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_rows: int = 2048
) -> DataFrame:
    """Return each input row's `key`, `doc_id` and `fingerprint`, with its group's `first` key and `component_id`.

    Documents share an edge if their fingerprints are within Hamming distance `radius`. Each group is a connected
    component, identified by its smallest `doc_id` (null if it has none). Fingerprints are deduplicated before
    comparison, so duplicate rows fall into one group, as do all null, empty and blank texts. Texts are never
    truncated, and other columns are ignored. Empty input produces empty output.
    """
    keyed = docs.select(document_key().alias("key"), "text")
    fingerprints = materialize(
        with_fingerprints(keyed, shingle_words).drop("text"), "fingerprints"
    )
    with Scratch() as scratch:
        first_keys = fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("first")
        )
        distinct, n_distinct = scratch.materialize_counting(
            first_keys, "distinct-fingerprints"
        )
        edges = find_near_duplicate_edges(
            distinct.select("fingerprint"), n_distinct, radius, tile_rows, scratch
        )
        components = connected_components(edges, scratch).withColumnRenamed(
            "node", "fingerprint"
        )
        representatives = (
            distinct.join(components, "fingerprint")
            .groupBy("component")
            .agg(F.min("first").alias("leader"))
        )
        labelled = distinct.join(
            lookup_join(components, representatives, ["component"]),
            "fingerprint",
            "left",
        )
        groups = materialize(
            labelled.select("fingerprint", coalesce("leader", "first").alias("first")),
            "near-duplicates",
        )
    grouped = lookup_join(fingerprints, groups, ["fingerprint"])
    return grouped.select(
        "key",
        "key.doc_id",
        "fingerprint",
        "first",
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each `group_near_duplicates` group, preserving all columns.

    Ties on id and text are broken by the remaining columns. The texts are shuffled once.
    """
    groups = group_near_duplicates(docs, shingle_words, radius)
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "number")
    first_keys = (
        groups.filter(col("key") == col("first"))
        .groupBy(col("key").alias(key_col))
        .count()
    )
    first_keys, n_duplicate_keys = materialize_counting(
        first_keys, "first-documents", col("count") > 1
    )
    # Cast before the join: an implicit cast would stop the window below from reusing the partitioning by key.
    keyed = docs.withColumn(
        key_col, document_key().cast(first_keys.schema[key_col].dataType)
    )
    representatives = lookup_join(
        keyed, first_keys.select(key_col).hint("shuffle_hash"), [key_col], "inner"
    )
    if not n_duplicate_keys:
        return representatives.drop(key_col)
    tiebreaker = to_json(struct("*").dropFields("text"))
    ranked = representatives.withColumn(
        row_number_col,
        row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
    )
    return ranked.filter(col(row_number_col) == 1).drop(key_col, row_number_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame, n_rows: int, radius: int, tile_rows: int, scratch: Scratch
) -> DataFrame:
    """Return edges (`a`, `b`) giving the `n_rows` distinct fingerprints the same components as all pairs within `radius`."""
    widths = _choose_segment_widths(n_rows, radius, tile_rows)
    # A cell id encodes the segment popcounts as a mixed-radix number. Each digit has headroom to vary by the radius.
    strides = [
        math.prod(width + radius + 1 for width in widths[:index])
        for index in range(len(widths))
    ]
    cell_offsets = sorted(
        {
            abs(int(np.dot(delta, strides)))
            for delta in _enumerate_count_deltas(len(widths), radius)
        }
    )

    bucketed = fingerprints.withColumn(
        "cell", _cell_id(col("fingerprint"), widths, strides)
    )
    cells = bucketed.groupBy("cell").agg(
        ceil(count("cell") / tile_rows).alias("n_parts")
    )
    tile_key = struct("cell", pmod(xxhash64("fingerprint"), "n_parts").alias("part"))
    tiles = (
        lookup_join(bucketed, cells, ["cell"])
        .groupBy(tile_key.alias("tile"))
        .agg(collect_list("fingerprint").alias("rows"))
    )
    tiles = scratch.materialize(tiles, "fingerprint-tiles")

    probes = tiles.select("tile", explode(lit(cell_offsets)).alias("step"))
    other_tiles = tiles.select(col("tile").alias("other"))
    tile_pairs = probes.join(
        other_tiles, col("tile.cell") + col("step") == col("other.cell")
    ).filter("tile <= other")
    candidates = lookup_join(
        lookup_join(tile_pairs, tiles, ["tile"], "inner"),
        tiles.toDF("other", "other_rows"),
        ["other"],
        "inner",
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_pairs = zip(batch["rows"], batch["other_rows"])
            matches = [
                find_close_pairs(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                for left, right in batch_pairs
            ]
            yield pa.record_batch(
                list(_to_star_edges(np.concatenate(matches, axis=1))), ["a", "b"]
            )

    return candidates.select("rows", "other_rows").mapInArrow(
        compare_tiles, "a long, b long"
    )


def find_close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return a (2, n) array of the fingerprint pairs from the two tiles that are within Hamming distance `radius`."""
    batch_rows = max(1, PAIRS_PER_BATCH // len(right))
    right_unsigned = right.view(np.uint64)
    flat_indices = [
        start * len(right)
        + np.flatnonzero(np.bitwise_count(batch[:, None] ^ right_unsigned) <= radius)
        for start in range(0, len(left), batch_rows)
        for batch in [left[start : start + batch_rows].view(np.uint64)]
    ]
    left_indices, right_indices = np.divmod(np.concatenate(flat_indices), len(right))
    return np.stack([left[left_indices], right[right_indices]])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, offsets = tokenize_whitespace(texts)
    # With all words joined by spaces, a shingle is the slice from one word's start to just before another's.
    data = to_byte_buffer(join_words(words, np.array([0, len(words)])))[0].tobytes()
    word_starts = sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)
    n_words = np.diff(offsets)
    n_shingles = np.minimum(n_words, np.maximum(n_words - shingle_words + 1, 1))
    shingle_offsets = sizes_to_offsets(n_shingles)
    text_indices = offsets_to_parent_indices(shingle_offsets)
    first_word_indices = (
        np.arange(len(text_indices)) + (offsets - shingle_offsets)[text_indices]
    )
    byte_ends = (
        word_starts[
            np.minimum(first_word_indices + shingle_words, offsets[text_indices + 1])
        ]
        - 1
    )
    shingles = map(
        data.__getitem__,
        map(slice, memoryview(word_starts[first_word_indices]), memoryview(byte_ends)),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        np.uint64,
        len(text_indices),
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    nonempty_indices = np.flatnonzero(n_words)
    for bit in np.arange(64, dtype=np.uint64):
        n_set = np.add.reduceat(hashes >> bit & 1, shingle_offsets[nonempty_indices])
        fingerprints[nonempty_indices] |= (
            2 * n_set > n_shingles[nonempty_indices]
        ).astype(np.uint64) << bit
    return fingerprints.view(np.int64)


def _choose_segment_widths(n_rows: int, radius: int, tile_rows: int) -> list[int]:
    """Return the widths of the fewest segments for which a random fingerprint's cell is expected to fit in one tile."""
    for n_segments in range(1, MAX_SEGMENTS + 1):
        widths = [
            end - start
            for start, end in pairwise(
                64 * index // n_segments for index in range(n_segments + 1)
            )
        ]
        collision_prob = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        if (
            n_rows * collision_prob <= tile_rows
            or len(_enumerate_count_deltas(n_segments + 1, radius)) > MAX_NEIGHBOURS
        ):
            break
    return widths


def _enumerate_count_deltas(n_segments: int, radius: int) -> list[tuple[int, ...]]:
    """List all per-segment popcount deltas that can result from flipping at most `radius` bits."""
    if not n_segments:
        return [()]
    deltas = range(-radius, radius + 1)
    return [
        (delta, *rest)
        for delta in deltas
        for rest in _enumerate_count_deltas(n_segments - 1, radius - abs(delta))
    ]


def _cell_id(fingerprint: Column, widths: list[int], strides: list[int]) -> Column:
    cell, bit_offset = lit(0).cast("long"), 0
    for width, stride in zip(widths, strides):
        segment = shiftrightunsigned(shiftleft(fingerprint, bit_offset), 64 - width)
        cell = cell + bit_count(segment).cast("long") * stride
        bit_offset = bit_offset + width
    return cell


def _to_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Link each fingerprint to its component's minimum, keeping the edge count linear even for dense clusters."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots_differ := roots[endpoints[0]] != roots[endpoints[1]]).any():
        endpoints = endpoints[:, roots_differ]
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
