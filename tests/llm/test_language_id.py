import math
import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, crc32, lit, when

from curbstop.llm import jobs
from curbstop.llm.language_id import (
    MAX_LANGUAGES,
    identify_languages,
    fit_language_profiles,
)
from curbstop.llm.suffix_automaton import build_automaton, find_phrase_starts
from tests.llm.corpus import collect_sorted_by_id, make_documents, generate_text, sample
from tests.support import get_final_plan, create_df

LABELLED_SCHEMA = "lang string, text string"


def reference_parse(reference, text):
    starts, start = [], 0
    while start < len(text):
        starts.append(start)
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        start = end
    return starts


@given(st.text("abc", max_size=40), st.text("abcd", max_size=200), st.integers(1, 20))
def test_phrases_are_longest_matches_for_any_lane_size(reference, text, lane_bytes):
    starts = find_phrase_starts(
        build_automaton(reference.encode()),
        np.frombuffer(text.encode(), np.uint8),
        lane_bytes,
    )
    assert np.flatnonzero(starts).tolist() == reference_parse(reference, text)


def test_parse_is_exact_when_speculative_parse_never_converges():
    starts = find_phrase_starts(
        build_automaton(b"a" * 7), np.full(50_000, ord("a"), np.uint8)
    )
    assert np.flatnonzero(starts).tolist() == list(range(0, 50_000, 7))


def test_automaton_size_is_linear_in_reference_length():
    reference = bytes(random.Random(0).choices(b"ab", k=5000))
    edges = build_automaton(reference)
    assert len(edges) <= 3 * len(reference) and edges[:, 2].max() < 2 * len(reference)


def test_predicts_language_of_held_out_documents(spark, small_dir):
    predictions = collect_sorted_by_id(jobs.document_languages(spark, small_dir))
    ground_truth = sample(small_dir)
    assert [row["held_out"] for row in predictions] == [
        zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0 for row in ground_truth
    ]
    is_correct = [
        row["lang_pred"] == expected["lang"]
        for row, expected in zip(predictions, ground_truth)
        if row["held_out"]
    ]
    assert len(is_correct) > 150 and np.mean(is_correct) >= 0.98
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_training_ignores_row_order_and_held_out_or_unlabelled_documents(
    spark, tiny_dir
):
    docs = jobs.read_table(spark, tiny_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    relabelled_df = docs.withColumn("lang", when(held_out, "xx").otherwise(col("lang")))
    augmented_df = (
        relabelled_df.union(relabelled_df)
        .union(docs.withColumn("lang", lit(None)))
        .repartition(5)
    )
    expected = jobs.train_language_profiles(docs)
    actual = jobs.train_language_profiles(augmented_df)
    assert expected.languages == actual.languages == ["de", "en", "es", "fr"]
    assert all(map(np.array_equal, expected.automata, actual.automata))


def test_prediction_uses_full_text_and_handles_edge_cases(spark):
    other_syllables = "zy xo qua wé bjö"
    labelled_df = create_df(
        spark,
        LABELLED_SCHEMA,
        [
            ("aa", generate_text(0, 2000)),
            ("bb", generate_text(1, 300, other_syllables)),
            ("cc", "1"),
            (None, "x"),
        ],
    )
    profiles = fit_language_profiles(labelled_df, reference_bytes=5000)
    assert profiles.languages == ["aa", "bb"] and max(profiles.lengths) == 5000

    bilingual_text = (
        f"{generate_text(2, 20_000)} {generate_text(3, 400_000, other_syllables)}"
    )
    noisy_uppercase_text = generate_text(4, 30).upper().replace(" ", "!! 7 ")
    texts = [
        None,
        "",
        "12 — 3!",
        bilingual_text,
        generate_text(4, 30),
        noisy_uppercase_text,
        "日本語の文",
    ]
    predictions_df = identify_languages(make_documents(spark, texts), profiles)
    assert "Exchange" not in get_final_plan(predictions_df)
    rows = collect_sorted_by_id(predictions_df)
    assert [
        (row["lang_pred"], row["score"], row["bits_per_byte"]) for row in rows[:3]
    ] == [("und", 0.0, None)] * 3
    assert [row["lang_pred"] for row in rows[3:6]] == ["bb", "aa", "aa"]
    assert rows[4]["bits_per_byte"] == rows[5]["bits_per_byte"]
    assert rows[6]["lang_pred"] in profiles.languages and rows[6]["score"] < 0.01


def test_breaks_language_ties_alphabetically(spark):
    profiles = fit_language_profiles(
        create_df(
            spark,
            LABELLED_SCHEMA,
            [("b", "same words here"), ("a", "Same words here.")],
        )
    )
    (row,) = collect_sorted_by_id(
        identify_languages(make_documents(spark, ["words here"]), profiles)
    )
    assert (row["lang_pred"], row["score"]) == ("a", pytest.approx(0.5))
    assert row["bits_per_byte"] == pytest.approx(
        math.log2(len(" same words here ") + 256) / len(" words here ")
    )


def test_predicts_undetermined_without_training_labels(spark):
    profiles = fit_language_profiles(
        create_df(spark, LABELLED_SCHEMA, [(None, "words")])
    )
    assert [
        row["lang_pred"]
        for row in collect_sorted_by_id(
            identify_languages(make_documents(spark, ["words"]), profiles)
        )
    ] == ["und"]


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="different values"):
        fit_language_profiles(
            create_df(
                spark,
                LABELLED_SCHEMA,
                [(str(i), "words") for i in range(MAX_LANGUAGES + 1)],
            )
        )
