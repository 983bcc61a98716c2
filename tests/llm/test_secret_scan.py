"""All credentials in this file are fake test data."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from curbstop.llm import jobs
from curbstop.llm.secret_scan import (
    ALLOW_LIST,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    sample,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FAKE_SECRET = "q7Zp2LxV9mKc4RtB8nWy3HdF6sJg"


def reference_known_secret_spans(text):
    spans = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 12
    ]
    spans += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 16
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


def scan_texts(spark, texts, **scan_options):
    rows = collect_sorted_by_id(
        find_secrets(make_documents(spark, texts), **scan_options)
    )
    return [
        [
            (span["kind"], row["text"][span["start"] : span["end"]])
            for span in row["secrets"]
        ]
        for row in rows
    ]


@given(st.text("abcdef", min_size=8, max_size=80), st.integers(1, 8))
def test_incremental_entropy_matches_brute_force(text, window_size):
    window_counts = (
        Counter(text[start : start + window_size])
        for start in range(len(text) - window_size + 1)
    )
    expected = [
        -sum(n / window_size * math.log2(n / window_size) for n in counts.values())
        for counts in window_counts
    ]
    assert list(window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-8
    )


def test_job_reports_known_patterns_with_code_point_offsets(spark, small_dir, tmp_path):
    rng = random.Random(0)
    fragments = ["🙂é ", "token", "PassWord", "api_key", "ſecret", "toKen"]
    fragments += ["=", " : ", '"', "AKIA", "0f3a9c1e", "QQ77ZZ0Q7Z7Q0", " "]
    texts = [row["text"] for row in sample(small_dir)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=short token=secret=abcdef",
        f"{generate_text(0, 500_000)} secret='{FAKE_SECRET}'",
    ]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(500)]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_sorted_by_id(jobs.secret_spans(spark, str(tmp_path)))
    kinds = ("assign", "access", "hex")
    for row, text in zip(rows, texts, strict=True):
        expected = reference_known_secret_spans(text or "")
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span.startswith(kinds)
        ] == expected
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in kinds
        )
    assert all(sum(row[f"n_{kind}"] for row in rows) > 20 for kind in kinds)
    assert all(row["n_assign"] for row in rows[:1000] if "random" in row["spans"])


@pytest.mark.parametrize(
    ("alphabet", "length"),
    [
        (string.ascii_letters + string.digits + "+/", 40),
        (string.ascii_uppercase + "234567", 32),
        ("0123456789ABCDEF", 32),
    ],
)
def test_detects_full_span_of_random_keys_for_each_alphabet(spark, alphabet, length):
    rng = random.Random(1)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(500)]
    detections = scan_texts(spark, [f"use {key}, please" for key in keys])
    assert sum(
        [text for _, text in spans] == [key] for spans, key in zip(detections, keys)
    ) >= 0.97 * len(keys)


def test_high_entropy_window_flags_otherwise_low_entropy_string(spark):
    padded_secret = f"{'z' * 300}{FAKE_SECRET}{'z' * 300}"
    assert scan_texts(spark, [padded_secret, "z1" * 300]) == [
        [("random_base64", padded_secret)],
        [],
    ]


def test_allow_list_suppresses_false_positives_but_not_known_patterns(spark):
    non_secrets = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "docs/v2/how-to-fix-my-BMW_quickly",
        "9B2E41D7-C03A-4F86-A5D1-7E3C90B8F264",
        f"sha256-{FAKE_SECRET}",
        f"{FAKE_SECRET}EXAMPLE",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "a" * 10 + "Zz" * 100_000 + "9Z9",
    ]
    assert scan_texts(spark, non_secrets) == [[]] * len(non_secrets)
    assert all(scan_texts(spark, [non_secrets[0], *non_secrets[3:6]], allow_list=[]))
    custom_allow_list = [*ALLOW_LIST, "q7Zp.*"]
    assert scan_texts(
        spark, [FAKE_SECRET, f"token={FAKE_SECRET}"], allow_list=custom_allow_list
    ) == [[], [("assign", f"token={FAKE_SECRET}")]]


def test_redaction_masks_overlapping_spans_once(spark):
    texts = [
        f'🙂 token = "{"0f3a9c1e" * 3}" and {FAKE_SECRET}.',
        FAKE_SECRET,
        "clean",
        "",
        None,
    ]
    redacted_df = find_secrets(make_documents(spark, texts)).withColumn(
        "text", redact_secrets(col("text"), col("secrets"), "#")
    )
    assert [row["text"] for row in collect_sorted_by_id(redacted_df)] == [
        '🙂 #" and #.',
        "#",
        "clean",
        "",
        None,
    ]
