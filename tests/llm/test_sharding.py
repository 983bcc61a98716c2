import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from curbstop.llm import jobs
from curbstop.llm.sharding import (
    CumulativeSizeIndex,
    assign_shards,
    minimax_cuts,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    sample,
)
from tests.support import to_multiset, configured, create_df, collect_records

SIZED_DOC_SCHEMA = "doc_id long, name string, size long"


def reference_min_capacity(sizes, n_shards):
    prefix_sums = [0, *accumulate(sizes)]
    min_capacity = prefix_sums
    for _ in range(n_shards - 1):
        min_capacity = [
            min(
                max(min_capacity[cut], prefix_sums[end] - prefix_sums[cut])
                for cut in range(end + 1)
            )
            for end in range(len(prefix_sums))
        ]
    return min_capacity[-1]


def get_validated_shard_sizes(rows, group_key):
    """Assert that slots have no gaps and each group's rows are contiguous, then return the shard sizes."""
    slots_by_shard = defaultdict(list)
    starts_by_group = defaultdict(list)
    shard_sizes = Counter()
    for row in sorted(rows, key=lambda row: (row["shard"], row["slot"])):
        slots_by_shard[row["shard"]].append(row["slot"])
        starts_by_group[group_key(row)].append(
            (row["shard"], row["slot"] - len(starts_by_group[group_key(row)]))
        )
        shard_sizes[row["shard"]] += row["size"]
    assert all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    ) and list(slots_by_shard) == list(range(len(slots_by_shard)))
    assert all(len(set(starts)) == 1 for starts in starts_by_group.values())
    return list(shard_sizes.values())


def run_assign_shards(spark, rows, n_shards):
    return assign_shards(
        create_df(spark, SIZED_DOC_SCHEMA, rows).repartition(3),
        n_shards,
        col("name"),
        col("size"),
    )


@pytest.mark.parametrize(
    ("n_groups", "n_shards", "largest"),
    [(300, 24, 1000), (200, 7, 1), (60, 24, 20), (9, 1, 50)],
)
def test_shard_boundaries_minimize_max_shard_size(spark, n_groups, n_shards, largest):
    rng = random.Random(n_groups)
    rows = collect_records(
        run_assign_shards(
            spark,
            [(n, f"g{n}", rng.randint(1, largest)) for n in range(n_groups)],
            n_shards,
        )
    )
    shard_sizes = get_validated_shard_sizes(rows, lambda row: row["name"])
    ordered_sizes = [
        row["size"] for row in sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    ]
    assert len(shard_sizes) == n_shards and max(shard_sizes) == reference_min_capacity(
        ordered_sizes, n_shards
    )
    assert max(shard_sizes) - min(shard_sizes) <= largest


@pytest.mark.parametrize("step_bits", [3, 10])
def test_boundary_search_is_exact_without_collecting_all_groups(spark, step_bits):
    groups_df = spark.range(50_000).selectExpr(
        "xxhash64(id) as place", "pmod(hash(id), 999) + 1 as size"
    )
    size_index = CumulativeSizeIndex(groups_df, page_groups=100, step_bits=step_bits)
    boundaries = [
        0,
        *size_index.settle(lambda: minimax_cuts(size_index, 8)),
        size_index.length,
    ]
    capacity = max(b - a for a, b in zip(boundaries, boundaries[1:]))
    sizes = [size for _, size in sorted(groups_df.collect())]
    assert (
        set(boundaries[1:]) <= set(accumulate(sizes))
        and len(size_index.pieces) < len(sizes) / 10
    )
    required_shards, shard_size = 1, 0
    for size in sizes:
        required_shards, shard_size = (
            (required_shards, shard_size + size)
            if shard_size + size < capacity
            else (required_shards + 1, size)
        )
    assert required_shards > 8


def test_hot_key_gets_dedicated_shard_without_task_skew(spark):
    rows = [(n, None if n % 3 == 0 else f"g{n}", 10) for n in range(6000)]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, shuffle_conf):
        sharded_df = run_assign_shards(spark, rows, 5)
    assert get_validated_shard_sizes(
        collect_records(sharded_df), lambda row: row["name"]
    ) == [20_000, *[10_000] * 4]
    file_row_counts = [
        spark.read.parquet(path).count()
        for path in sharded_df.inputFiles()
        if "curbstop-shards" in path
    ]
    assert sum(file_row_counts) == len(rows) and max(file_row_counts) < 0.1 * len(rows)


def test_handles_fewer_groups_than_shards_and_duplicate_rows(spark):
    rows = collect_records(
        run_assign_shards(
            spark,
            [(1, "a", 5), (1, "a", 5), (None, "b", 7), (2, "", 7), (3, None, 7)],
            24,
        )
    )
    assert get_validated_shard_sizes(rows, lambda row: row["name"]) == [10, 7, 7, 7]


def test_job_reports_document_metadata_and_balances_shards(spark, small_dir, tmp_path):
    texts = [
        *(row["text"] for row in sample(small_dir)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_sorted_by_id(jobs.shard_assignment(spark, str(tmp_path)))
    encoded_texts = [(text or "").encode() for text in texts]
    assert [(row["size"], row["text_crc32"]) for row in rows] == [
        (len(encoded) + 8, zlib.crc32(encoded)) for encoded in encoded_texts
    ]
    assert {(row["law"], row["grown_shard"]) for row in rows} == {("bytes", None)}
    shard_sizes = get_validated_shard_sizes(rows, lambda row: texts[row["doc_id"]])
    assert len(shard_sizes) == 24 and max(shard_sizes) < 1.06 * sum(shard_sizes) / 24


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = run_assign_shards(
        spark, [(n, f"g{n % 40}", n + 1) for n in range(100)], 4
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(*sharded_df.columns)
    ) == to_multiset(sharded_df)
