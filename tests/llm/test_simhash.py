import random

import numpy as np
import pytest
import xxhash

from curbstop.llm import jobs
from curbstop.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_edges,
    with_fingerprints,
)
from curbstop.sources.scratch import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    sample,
    tokenize_on_whitespace,
)
from tests.support import to_multiset, get_final_plan, create_df


def fingerprint_by_hand(text, n=3):
    words = tokenize_on_whitespace(text)
    shingles = [
        " ".join(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return [find_root(node) for node in nodes]


def reference_simhash_components(fingerprints, radius):
    edges = (
        (i, j)
        for i, a in enumerate(fingerprints)
        for j, b in enumerate(fingerprints[:i])
        if (a ^ b).bit_count() <= radius
    )
    return find_connected_components(range(len(fingerprints)), edges)


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
def test_fingerprints_match_reference_for_edge_case_short_and_long_texts(
    spark, shingle_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A  b\tc\nd ",
        "la " * 50,
        generate_text(0, 350_000),
        None,
        generate_text(1, 9),
    ]
    rows = collect_sorted_by_id(
        with_fingerprints(make_documents(spark, texts).coalesce(1), shingle_words)
    )
    assert [row["fingerprint"] % 2**64 for row in rows] == [
        fingerprint_by_hand(text, shingle_words) for text in texts
    ]


@pytest.mark.parametrize(
    ("radius", "tile_rows", "n_rows"),
    [(2, 2048, 900), (2, 8, 900), (3, 20, 10**6), (2, 50, 10**11)],
)
def test_tile_pruning_preserves_components_at_any_corpus_size(
    spark, radius, tile_rows, n_rows
):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(800):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = list(dict.fromkeys(fingerprints))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges_df = find_near_duplicate_edges(
        create_df(spark, "fingerprint long", zip(signed)),
        n_rows,
        radius,
        tile_rows,
        Scratch(),
    )
    component_ids = find_connected_components(
        range(len(fingerprints)),
        [(signed.index(a), signed.index(b)) for a, b in edges_df.collect()],
    )
    assert (
        component_ids == reference_simhash_components(fingerprints, radius)
        and 100 < len(set(component_ids)) < 700
    )
    assert "Cartesian" not in get_final_plan(
        edges_df
    ) and "NestedLoop" not in get_final_plan(edges_df)


def test_job_matches_all_pairs_comparison(spark, small_dir, tmp_path):
    texts = [row["text"] for row in sample(small_dir)]
    texts += [
        *(f"{text}{' again' * n}" for text in texts[:50] for n in (1, 2, 3)),
        *EDGE_CASE_TEXTS,
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = list(map(fingerprint_by_hand, texts))
    rows = collect_sorted_by_id(jobs.near_duplicate_groups(spark, str(tmp_path)))
    assert [row["fingerprint"] for row in rows] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row["component_id"] for row in rows] == reference_simhash_components(
        fingerprints, 2
    )
    assert (
        len({row["component_id"] for row in rows})
        < len(set(fingerprints))
        < len(fingerprints)
    )


def test_deduplication_keeps_one_row_per_component(spark):
    long_text = generate_text(0, 5000)
    other_text = generate_text(1, 50)
    rows = [
        (9, long_text, "x"),
        (4, f"{long_text} and more", "b"),
        (4, f"{long_text} and more", "a"),
        (None, long_text.upper(), "x"),
    ]
    rows += [
        (None, other_text, "x"),
        (7, None, "x"),
        (8, " ", "x"),
        *((n, "a hot text", "x") for n in range(100, 3100)),
    ]
    docs_df = create_df(spark, "doc_id long, text string, source string", rows)
    assert to_multiset(group_near_duplicates(docs_df).select("component_id")) == {
        (4,): 4,
        (None,): 1,
        (7,): 2,
        (100,): 3000,
    }
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        [rows[2], rows[4], rows[5], rows[7]]
    )


@pytest.mark.parametrize("n_copies", [1, 2])
def test_deduplication_shuffles_texts_once(spark, n_copies):
    docs_df = create_df(
        spark,
        "doc_id long, text string",
        [(doc_id, generate_text(doc_id, 9)) for doc_id in range(20)] * n_copies,
    )
    plan = get_final_plan(drop_near_duplicates(docs_df))
    assert (
        plan.count("Exchange") == 2
        and "Exchange" not in plan[: plan.index("ShuffledHashJoin")]
    )
