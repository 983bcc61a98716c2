"""Detect benchmark contamination with greedy string tiling, even where passages were reordered or edited.

Seeds are word n-grams shared by a document and a benchmark item. A pair is tiled only if its seeds could cover enough
of the item. The benchmark is broadcast in size-bounded partitions, so the corpus is never shuffled.

A frequent seed such as "which of the following" would pair most documents with most items. Where an item's frequent
seeds cannot reach the coverage threshold on their own, only its other seeds generate candidates. This pruning causes
no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from curbstop.llm.documents import unique_column_name, with_computed_columns
from curbstop.llm.texts import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    tokenize_letters,
)
from curbstop.llm.tiling import GAP_TOKEN, RollingHash, greedy_tiles
from curbstop.sources.scratch import Scratch, get_result_scratch

TILE_SCHEMA = "struct<item_start: int, text_start: int, length: int>"
MATCHES_SCHEMA = (
    f"array<struct<item_id: long, coverage: double, tiles: array<{TILE_SCHEMA}>>>"
)

# A seed with more occurrences than this in one benchmark partition is frequent and may be pruned.
FREQUENT_SEED_THRESHOLD = 16


@dataclass(frozen=True)
class SeedIndex:
    """Inverted index of the seeds in one benchmark partition.

    Attributes:
        vocabulary: Distinct words. A token id is an index into this array.
        tokens: Concatenated token ids of all items, with a gap token after each item.
        offsets: Start offset of each item in `tokens`.
        item_ids: Each item's id.
        hashes: Distinct seed hashes, sorted ascending. A seed id is an index into this array.
        seed_at: Id of the seed starting at each token position, or -1.
        leads: Concatenated posting lists: each seed's start positions in `tokens`, excluding those pruned as frequent.
        lead_offsets: Start offset of each seed's posting list in `leads`.
        n_stock_words: Number of words in each item covered by pruned frequent seeds.
    """

    vocabulary: pa.Array
    tokens: np.ndarray
    offsets: np.ndarray
    item_ids: list[int | None]
    hashes: np.ndarray
    seed_at: np.ndarray
    leads: np.ndarray
    lead_offsets: np.ndarray
    n_stock_words: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_match: int = 4,
    partition_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Add a `contaminated` flag and `matches`, the benchmark items (`item_id`, `text`) that reach `min_coverage`.

    Each match has the `item_id`, the fraction of the item's words covered by tiles, and the tiles, with zero-based
    word offsets. Matches are sorted by id. Words are case-insensitive runs of letters and digits. A tile spans at
    least `min_match` words, so shorter texts and items, including null or empty ones, never match. Texts are never
    truncated, and ties between tiles of equal length are broken by earliest position.

    Benchmark rows are deduplicated, and items with a null id match normally. Duplicate documents are preserved, as are
    other columns unless they share a name with a result column. An empty benchmark flags no documents, and empty input
    produces empty output.

    A task holds at most `partition_bytes` of benchmark text plus one item. Each additional benchmark partition
    requires another pass over a materialized copy of the documents.
    """
    new_matches_col = unique_column_name(docs, "found")
    docs = docs.withColumn("matches", array().cast(MATCHES_SCHEMA))
    scratch = Scratch()
    for partition_id, partition in enumerate(
        _partition_benchmark(benchmark, partition_bytes)
    ):
        if partition_id:
            previous_scratch, scratch = scratch, Scratch()
            docs = scratch.materialize(docs, "partly-tiled")
            previous_scratch.clear()
        docs = _with_matches(
            docs,
            build_seed_index(partition, min_coverage, min_match),
            new_matches_col,
            min_coverage,
            min_match,
        )
        docs = docs.withColumn(
            "matches", sort_array(concat("matches", new_matches_col))
        ).drop(new_matches_col)
    get_result_scratch().adopt(scratch)
    return docs.withColumn("contaminated", size("matches") > 0)


def build_seed_index(items: pa.Table, min_coverage: float, min_match: int) -> SeedIndex:
    """Build the seed index for a size-bounded table of `item_id` and `text`."""
    words, offsets = tokenize_letters(items["text"].combine_chunks(), digits=True)
    vocabulary = pc.unique(words)
    tokens, offsets = _encode_tokens(words, offsets, vocabulary)
    starts, hashes = RollingHash(tokens).runs(min_match)
    hashes, seed_ids, seed_counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    seed_at = np.full(len(tokens), -1, np.int32)
    max_counts = np.zeros(len(tokens), np.int64)
    seed_at[starts] = seed_ids
    for shift in range(min_match):
        max_counts[starts + shift] = np.maximum(
            max_counts[starts + shift], seed_counts[seed_ids]
        )

    # Set each item's frequency cutoff high enough that the seeds above it cannot reach `min_coverage` on their own.
    item_indices = offsets_to_parent_indices(offsets)
    lengths = np.diff(offsets) - 1
    max_pruned_words = np.clip(
        np.floor(min_coverage * lengths).astype(np.int64) - 1, 0, lengths
    )
    cutoffs = np.maximum(
        max_counts[np.lexsort((-max_counts, item_indices))][
            offsets[:-1] + max_pruned_words
        ],
        FREQUENT_SEED_THRESHOLD,
    )
    is_indexed = seed_counts[seed_ids] <= cutoffs[item_indices[starts]]
    return SeedIndex(
        vocabulary,
        tokens,
        offsets,
        items["item_id"].to_pylist(),
        hashes,
        seed_at,
        leads=starts[is_indexed][np.argsort(seed_ids[is_indexed], kind="stable")],
        lead_offsets=sizes_to_offsets(
            np.bincount(seed_ids[is_indexed], minlength=len(hashes))
        ),
        n_stock_words=np.bincount(item_indices, max_counts > cutoffs[item_indices]),
    )


def match_texts(
    texts: pa.Array, index: SeedIndex, min_coverage: float, min_match: int
) -> list[list[tuple]]:
    """Return each text's matching items. `index` must be built with the same `min_coverage` and `min_match`."""
    tokens, offsets = _encode_tokens(
        *tokenize_letters(texts, digits=True), index.vocabulary
    )
    starts, hashes = RollingHash(tokens).runs(min_match)
    seed_ids, ends = _find_equal_ranges(index.hashes, hashes)
    starts = starts[seed_ids < ends]
    seed_ids = seed_ids[seed_ids < ends]
    bounds = np.searchsorted(starts, offsets)
    matches: list[list[tuple]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(np.diff(bounds)):
        hits = bounds[row] + np.argsort(seed_ids[bounds[row] : bounds[row + 1]])
        text_tokens = tokens[offsets[row] : offsets[row + 1]]
        shared_seed_ids = seed_ids[hits]
        positions = starts[hits] - offsets[row]
        for item_idx in _find_candidate_items(
            shared_seed_ids, index, min_coverage, min_match
        ):
            span = slice(index.offsets[item_idx], index.offsets[item_idx + 1] - 1)
            item_hits = _expand_ranges(
                *_find_equal_ranges(shared_seed_ids, np.unique(index.seed_at[span]))
            )
            tiles = _find_tiles(
                index.tokens[span], text_tokens, positions[item_hits], min_match
            )
            if (
                coverage := sum(length for _, _, length in tiles)
                / (span.stop - span.start)
            ) >= min_coverage:
                matches[row].append((index.item_ids[item_idx], coverage, tiles))
    return matches


def _partition_benchmark(
    benchmark: DataFrame, partition_bytes: int
) -> Iterator[pa.Table]:
    items_df = (
        benchmark.select("item_id", "text").filter(col("text").isNotNull()).distinct()
    )
    item_bytes, n_partitions = octet_length("text") + 8, 1
    while True:
        partition_id = pmod(xxhash64("item_id", "text"), lit(n_partitions))
        largest_bytes = (
            items_df.groupBy(partition_id)
            .agg((F.sum(item_bytes) - F.max(item_bytes)).alias("n"))
            .agg(F.max("n"))
            .first()[0]
            or 0
        )
        if largest_bytes <= partition_bytes:
            return filter(
                len,
                (
                    items_df.filter(partition_id == i).toArrow()
                    for i in range(n_partitions)
                ),
            )
        n_partitions = n_partitions * largest_bytes // partition_bytes + 1


def _encode_tokens(
    words: pa.Array, offsets: np.ndarray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words as token ids, using a gap token for out-of-vocabulary words and after each text."""
    tokens = pc.index_in(words, vocabulary).fill_null(GAP_TOKEN).to_numpy()
    return np.insert(tokens, offsets[1:], GAP_TOKEN), offsets + np.arange(len(offsets))


def _with_matches(
    docs: DataFrame,
    index: SeedIndex,
    output_col: str,
    min_coverage: float,
    min_match: int,
) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(vars(index))

    def kernel(texts: pa.Array) -> dict[str, object]:
        return {
            output_col: match_texts(
                texts, SeedIndex(**broadcast_index.value), min_coverage, min_match
            )
        }

    return with_computed_columns(docs, kernel, f"{output_col} {MATCHES_SCHEMA}")


def _find_candidate_items(
    shared_seed_ids: np.ndarray, index: SeedIndex, min_coverage: float, min_match: int
) -> np.ndarray:
    """Return the indices of items that could reach `min_coverage` given a text's shared seeds.

    Tiles consist of seeds, so seed coverage is an upper bound. Pruned frequent seeds are assumed to be present.
    """
    seed_ids = np.unique(shared_seed_ids)
    covered = _covered_positions(
        index.leads[
            _expand_ranges(
                index.lead_offsets[seed_ids], index.lead_offsets[seed_ids + 1]
            )
        ],
        min_match,
    )
    item_indices, n_covered = np.unique(
        np.searchsorted(index.offsets, covered, side="right") - 1, return_counts=True
    )
    lengths = index.offsets[item_indices + 1] - index.offsets[item_indices] - 1
    return item_indices[
        (n_covered + index.n_stock_words[item_indices]) / lengths >= min_coverage
    ]


def _find_tiles(
    item_tokens: np.ndarray,
    text_tokens: np.ndarray,
    seed_starts: np.ndarray,
    min_match: int,
) -> list[tuple[int, int, int]]:
    """Tile only the text spans covered by the item's seeds, collapsing the text between spans to one gap token."""
    covered = _covered_positions(seed_starts, min_match)
    breaks = np.flatnonzero(np.diff(covered) > 1) + 1
    positions = np.insert(covered, breaks, GAP_TOKEN)
    span_tokens = np.insert(text_tokens[covered], breaks, GAP_TOKEN)
    return sorted(
        (item_start, positions[offset], length)
        for item_start, offset, length in greedy_tiles(
            item_tokens, span_tokens, min_match
        )
    )


def _covered_positions(seed_starts: np.ndarray, min_match: int) -> np.ndarray:
    return np.unique(seed_starts[:, None] + np.arange(min_match))


def _find_equal_ranges(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.searchsorted(sorted_array, values), np.searchsorted(
        sorted_array, values, side="right"
    )


def _expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integers of each half-open range [start, end) into one array."""
    offsets = sizes_to_offsets(ends - starts)
    return (
        np.arange(offsets[-1])
        + (starts - offsets[:-1])[offsets_to_parent_indices(offsets)]
    )
