"""Exact top-k search by inner product with vector-approximation files (Weber, Schek and Blott, 1998).

Each component is quantized to the index of its cell, an interval of values. Scanning these approximations gives lower
and upper bounds on each vector's score. Exact vectors are then read in descending order of upper bound until no
remaining vector can enter the top k. With the negated score as the distance, this is ascending order of lower bound.
"""

from __future__ import annotations

import heapq
import io
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from curbstop.operators.keys import top_per_key
from curbstop.sources.scratch import Scratch, get_result_scratch, materialize

MAX_SCORE = 2**63 - 1

# Bounds are widened by this fraction of their magnitude to cover floating-point rounding error.
ROUNDING_TOLERANCE = 2.0**-36

# Number of bounds a task holds in memory at a time.
SCAN_CELLS = 2**20

MATCH_SCHEMA = "query_id long, vec_id long, score long, n_read long"


def quantize_vector(vector: Column, scale: int) -> Column:
    """Return floor(`scale` * x) per component, clamped to fit 64 bits, or null if any component is null or non-finite."""
    doubles = vector.cast("array<double>")
    all_finite = forall(
        doubles, lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    limit = lit(2.0**62)
    return when(
        all_finite,
        transform(doubles, lambda x: floor(greatest(least(x * scale, limit), -limit))),
    )


def build_index(vectors: DataFrame, bits: int = 6, block_rows: int = 8192) -> DataFrame:
    """Index (`vec_id`, integer `vector`) rows as approximation files, one row per `block` of about `block_rows` vectors.

    Each block splits each dimension into 2 ** `bits` equal-frequency cells. Rows with a null id or vector are dropped,
    and the rest are deduplicated. Null components are treated as 0; other columns are ignored.
    """
    if not 0 <= bits <= 8:
        raise ValueError("A cell number has from 0 to 8 bits.")

    def build_va_file(block: pa.Table) -> pa.Table:
        ids, exact = _to_matrix(block)
        va_file = _serialize_arrays(
            ids=ids, exact=exact, **build_approximation(exact, 2**bits)
        )
        return pa.table({"block": block["block"][:1], "file": [va_file]})

    with Scratch() as scratch:
        blocks = _partition_into_blocks(vectors, block_rows, scratch).groupBy("block")
        return materialize(
            blocks.applyInArrow(build_va_file, "block long, file binary"),
            "vector-index",
        )


def search(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 2048
) -> DataFrame:
    """Return the top `k` other vectors per query (`vec_id`, `vector`) as `query_id`, 1-based `rank`, `vec_id`, `score`.

    Ties go to the smaller id. If there are fewer than `k` candidates, all are returned. Shorter vectors are
    zero-padded, and scores saturate at the 64-bit limit. Queries are filtered and deduplicated like indexed rows, and
    the result is empty if either input is. Each pair of query block and index block is processed in one task, so
    neither input has to fit in memory.
    """

    def serialize_queries(block: pa.Table) -> pa.Table:
        ids, exact = _to_matrix(block)
        return pa.table({"queries": [_serialize_arrays(ids=ids, exact=exact)]})

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_block, va_file in zip(batch["queries"], batch["file"]):
                matches = np.array(
                    list(
                        search_block(
                            _deserialize_arrays(query_block),
                            _deserialize_arrays(va_file),
                            k,
                        )
                    ),
                    np.int64,
                ).reshape(-1, 4)
                yield pa.record_batch(
                    list(matches.T), ["query_id", "vec_id", "score", "n_read"]
                )

    last_block = index.agg(F.max("block")).first()[0] or 0
    query_blocks = (
        _partition_into_blocks(queries, block_rows, get_result_scratch())
        .groupBy("block")
        .applyInArrow(serialize_queries, "queries binary")
    )
    block_pairs = query_blocks.withColumn(
        "block", explode(sequence(lit(0), lit(last_block)))
    ).join(index, "block")
    top_k = top_per_key(
        block_pairs.mapInArrow(search_partition, MATCH_SCHEMA),
        ["query_id"],
        [desc("score"), "vec_id"],
        k,
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def search_block(
    queries: dict[str, np.ndarray], va_file: dict[str, np.ndarray], k: int
) -> Iterator[tuple[int, ...]]:
    """Yield each query's top `k` in one file as (query id, vector id, score, exact vectors read for that query)."""
    ids = va_file["ids"]
    n_dims = min(queries["exact"].shape[1], va_file["exact"].shape[1])
    exact = va_file["exact"][:, :n_dims]
    dimensions = np.arange(n_dims)
    low, high = (
        va_file[edge][va_file["cells"][:, :n_dims], dimensions].astype(float)
        for edge in ("low", "high")
    )
    centres = (low + high) / 2
    radii = (high - low) / 2 + ROUNDING_TOLERANCE * (np.abs(low) + np.abs(high))
    batch_size = max(1, SCAN_CELLS // len(ids))
    for start in range(0, len(queries["ids"]), batch_size):
        query_ids = queries["ids"][start : start + batch_size]
        query_vectors = queries["exact"][start : start + batch_size, :n_dims]
        estimates = query_vectors.astype(float) @ centres.T
        margins = np.abs(query_vectors.astype(float)) @ radii.T
        for query_id, query, estimate, margin in zip(
            query_ids.tolist(), query_vectors, estimates, margins
        ):
            # Among duplicate vectors only the k + 1 smallest ids are eligible, as one may be the query itself.
            is_eligible = (ids != query_id) & (va_file["copy"] <= k)
            lower_bounds = np.where(
                is_eligible, np.minimum(estimate - margin, MAX_SCORE), -np.inf
            )
            upper_bounds = np.maximum(
                np.floor(estimate + margin), -MAX_SCORE * (1 - ROUNDING_TOLERANCE)
            )
            threshold = np.partition(lower_bounds, -k)[-k] if len(ids) > k else -np.inf
            candidates = np.flatnonzero(is_eligible & (upper_bounds >= threshold))
            top_k: list[tuple[int, int]] = []
            n_read, components = 0, query.tolist()
            # Ids are ascending within a file, so the stable sort visits the smallest id first among equal bounds.
            for row in candidates[np.argsort(-upper_bounds[candidates], kind="stable")]:
                if (
                    len(top_k) == k
                    and (int(upper_bounds[row]), -int(ids[row])) < top_k[0]
                ):
                    break
                score = sum(map(int.__mul__, components, exact[row].tolist()))
                entry = (max(min(score, MAX_SCORE), -MAX_SCORE), -int(ids[row]))
                (heapq.heappush if len(top_k) < k else heapq.heappushpop)(top_k, entry)
                n_read += 1
            yield from (
                (query_id, -negated_id, score, n_read) for score, negated_id in top_k
            )


def _partition_into_blocks(
    vectors: DataFrame, block_rows: int, scratch: Scratch
) -> DataFrame:
    """Assign blocks by hashing both id and vector, so a vector shared by many rows does not cause skew."""
    valid_vectors = (
        vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
        .dropna()
        .distinct()
    )
    materialized, n_rows = scratch.materialize_counting(valid_vectors, "vectors")
    return materialized.withColumn(
        "block", pmod(xxhash64("vec_id", "vector"), lit(n_rows // block_rows + 1))
    )


def _to_matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids and their vectors as matrix rows, using the narrowest integer type that fits."""
    block = block.sort_by("vec_id")
    vectors = block["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().fill_null(0).to_numpy()
    dtype_bound = min(int(values.min(initial=0)), -1 - int(values.max(initial=0)))
    matrix = np.zeros((len(block), lengths.max()), np.min_scalar_type(dtype_bound))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return block["vec_id"].to_numpy(), matrix


def build_approximation(exact: np.ndarray, n_cells: int) -> dict[str, np.ndarray]:
    """Return each component's cell, the `low` and `high` cell bounds, and each row's 0-based duplicate index (`copy`)."""
    sorted_values = np.sort(exact, axis=0)
    low = sorted_values[np.arange(n_cells) * len(exact) // n_cells]
    cells = np.empty(exact.shape, np.uint8)
    high = low.copy()
    for dimension in range(exact.shape[1]):
        cells[:, dimension] = (
            np.searchsorted(low[:, dimension], exact[:, dimension], side="right") - 1
        )
        np.maximum.at(high[:, dimension], cells[:, dimension], exact[:, dimension])
    duplicate_counters = defaultdict(count)
    duplicate_indices = np.array(
        [next(duplicate_counters[vector.tobytes()]) for vector in exact], np.int32
    )
    return {"cells": cells, "low": low, "high": high, "copy": duplicate_indices}


def _serialize_arrays(**arrays: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def _deserialize_arrays(payload: pa.BinaryScalar) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(payload.as_py())))
