import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from curbstop.llm import jobs
from curbstop.llm.mixing import (
    mix_sources,
    explode_copies,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    sample,
    tokenize_on_whitespace,
)
from tests.support import to_multiset, create_df

SOURCE_DOC_SCHEMA = "doc_id long, text string, source string"


def reference_mix_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        uncapped = [source for source in sorted_sources if source not in targets]
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | shares
        targets |= newly_capped


def assert_valid_mixture(rows, docs):
    rows_by_source = defaultdict(list)
    for row, doc in zip(rows, docs, strict=True):
        assert row["size"] == len(tokenize_on_whitespace(doc["text"]))
        rows_by_source[doc["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_mix_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row["size"] * row["copies"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        assert all(
            (
                abs(row["copies"] - target / sizes[source]) < 1
                if row["size"]
                else not row["copies"]
            )
            for row in source_rows
        )


def test_job_meets_all_source_targets(spark, small_dir):
    rows = collect_sorted_by_id(jobs.source_mix(spark, small_dir))
    assert_valid_mixture(rows, sample(small_dir))
    assert all(row["taken"] == row["size"] * row["copies"] for row in rows)


def test_caps_cascade_deterministically_with_skewed_null_and_empty_sources(spark):
    rng = random.Random(0)
    counts = {
        "B": 1,
        "a": 3000,
        "b": 25,
        "c": 160,
        "é": 400,
        "￿": 5,
        "🙂": 90,
        None: 200,
    }
    texts = [
        ("w " * rng.randint(1, 60), source)
        for source, count in counts.items()
        for _ in range(count)
    ]
    texts += [
        *((text, "b") for text in EDGE_CASE_TEXTS),
        ("", "wordless"),
        ("w " * 20_000, "a"),
    ]
    docs = create_df(
        spark, SOURCE_DOC_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(texts)]
    )
    rows = collect_sorted_by_id(mix_sources(docs, round_robin_weights([5, 2, 1])))
    assert_valid_mixture(rows, collect_sorted_by_id(docs))
    assert (
        len({row["source"] for row in rows if row["target"] == 3 * row["source_size"]})
        >= 4
    )
    assert (
        collect_sorted_by_id(
            mix_sources(docs.repartition(7), round_robin_weights([5, 2, 1]))
        )
        == rows
    )


def test_sample_is_prefix_of_pareto_ranking(spark):
    rng = random.Random(1)
    docs = create_df(
        spark,
        SOURCE_DOC_SCHEMA,
        [(doc_id, "w " * rng.randint(1, 50), "s") for doc_id in range(3000)],
    )
    mixed_df = mix_sources(docs, lit(1.0), total_ratio=1.4, seed=5)
    rows = collect_sorted_by_id(
        mixed_df.withColumn("hash", xxhash64(lit(5), "doc_id", "text"))
    )
    remaining_budget = 0.4 * sum(row["size"] for row in rows)
    scale = remaining_budget / sum(
        row["size"] * math.log1p(row["size"]) for row in rows
    )

    def compute_pareto_key(row):
        uniform = row["hash"] % 2**64 / 2**64
        inclusion_prob = scale * math.log1p(row["size"])
        return uniform / (1 - uniform) / (inclusion_prob / (1 - inclusion_prob))

    ranked = sorted(rows, key=compute_pareto_key)
    n = min(
        range(len(rows)),
        key=lambda n: abs(sum(row["size"] for row in ranked[:n]) - remaining_budget),
    )
    assert [row["copies"] for row in ranked] == [2] * n + [1] * (len(rows) - n)


def test_inclusion_probability_is_proportional_to_preference(spark):
    qualities = [1.0, 3.0, None, -1.0] * 3000 + [1000.0]
    docs = create_df(
        spark,
        f"{SOURCE_DOC_SCHEMA}, quality double",
        [(doc_id, "a b", "s", quality) for doc_id, quality in enumerate(qualities)],
    )
    mixed_df = mix_sources(
        docs, lit(1.0), total_ratio=0.2, preference=lambda size: col("quality")
    )
    sampled_counts = Counter(
        row["quality"] for row in collect_sorted_by_id(mixed_df) if row["copies"]
    )
    assert sampled_counts.total() == 2400 and sampled_counts.keys() == {
        1.0,
        3.0,
        1000.0,
    }
    assert sampled_counts[3.0] / sampled_counts[1.0] == pytest.approx(3, rel=0.12)


def test_precomputed_sizes_do_not_require_text_column(spark):
    rows = [
        *((doc_id, "s", 10) for doc_id in range(100)),
        (100, "s", None),
        (101, "s", -5),
    ]
    docs = create_df(spark, "doc_id long, source string, n_tokens int", rows)
    mixed_df = mix_sources(
        docs, lit(1.0), total_ratio=1.25, size=col("n_tokens"), identity=["doc_id"]
    )
    assert to_multiset(mixed_df.select("size", "copies")) == {
        (10, 2): 25,
        (10, 1): 75,
        (0, 0): 2,
    }


def test_applies_named_weights_and_explodes_copies(spark):
    docs = create_df(
        spark,
        SOURCE_DOC_SCHEMA,
        [(1, "a b", "books"), (2, "a b", "web"), (3, "a b", "spam"), (4, "a b", None)],
    )
    exploded_df = explode_copies(
        mix_sources(docs, weights_by_name({"books": 3, "web": 1}))
    )
    assert to_multiset(exploded_df.select("doc_id", "copy")) == to_multiset(
        [(1, 0), (1, 1), (1, 2), (2, 0)]
    )
