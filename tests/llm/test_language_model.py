import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from curbstop.llm import gru, jobs, language_model
from curbstop.llm.gru import (
    EOS_SYMBOL,
    Network,
    NetworkShape,
    Trainer,
    ForwardPass,
    log_likelihoods,
)
from curbstop.llm.language_model import score_documents
from curbstop.llm.texts import sizes_to_offsets
from curbstop.sources.scratch import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    sample,
    tokenize_on_whitespace,
)

SMALL_SHAPE = NetworkShape(hidden=5, n_classes=3, class_size=4)


def make_random_network():
    n_weights = len(
        Network.untrained(SMALL_SHAPE, np.ones(SMALL_SHAPE.n_symbols)).weights
    )
    return Network(SMALL_SHAPE, np.random.default_rng(1).normal(0, 0.7, n_weights))


def reference_log_likelihood(network, symbols):
    state = np.zeros(SMALL_SHAPE.hidden)
    previous_symbol = EOS_SYMBOL
    total = 0.0
    for symbol in symbols:
        input_proj, hidden_proj = np.split(
            network.inputs[:, previous_symbol], 3
        ), np.split(network.recurrent @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_index, member_index = divmod(symbol, SMALL_SHAPE.class_size)
        for weights, target in (
            (network.classes, class_index),
            (network.members[class_index], member_index),
        ):
            exp_logits = np.exp(weights @ [*state, 1])
            total += math.log(exp_logits[target] / exp_logits.sum())
        previous_symbol = symbol
    return total


def reference_unigram_scores(texts, held_out):
    tokenized_docs = [[*tokenize_on_whitespace(text), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            len(tokens),
            sum(counts[t] > 0 for t in tokens),
            sum(math.log10((counts[t] + 0.1) / smoothed_total) for t in tokens),
        )
        for tokens in tokenized_docs
    ], counts.total()


def assert_unigram_scores(rows, texts):
    expected, n_train_tokens = reference_unigram_scores(
        texts, [row["held_out"] for row in rows]
    )
    assert [(row["n_tokens"], row["n_known"]) for row in rows] == [
        row[:2] for row in expected
    ]
    assert [row["base_score"] for row in rows] == pytest.approx(
        [row[2] for row in expected], rel=1e-10, abs=1e-10
    )
    assert all(
        row["train_tokens"] == n_train_tokens and -math.inf < row["score"] <= 0
        for row in rows
    )


def test_gradient_matches_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(2)
    state, (inputs, targets) = rng.normal(size=(SMALL_SHAPE.hidden, 4)), rng.integers(
        SMALL_SHAPE.n_symbols, size=(2, 7, 4)
    )
    inputs[3, 1] = EOS_SYMBOL

    def compute_loss(perturbation):
        return (
            -ForwardPass(
                Network(SMALL_SHAPE, network.weights + perturbation),
                state,
                inputs,
                targets,
            )
            .log_likelihood()
            .sum()
        )

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in np.eye(len(network.weights)) * 1e-6
    ]
    assert ForwardPass(network, state, inputs, targets).gradient() == pytest.approx(
        numerical_gradient, abs=1e-6
    )


@pytest.mark.parametrize(("lanes", "steps"), [(3, 2), (512, 16)])
def test_hidden_state_resets_only_at_document_boundaries(monkeypatch, lanes, steps):
    monkeypatch.setattr(gru, "MAX_LANES", lanes)
    monkeypatch.setattr(gru, "WINDOW_STEPS", steps)
    network = make_random_network()
    rng = random.Random(3)
    sequences = [
        [*rng.choices(range(1, SMALL_SHAPE.n_symbols), k=length), EOS_SYMBOL]
        for length in (5, 0, 2500, 1, 33, 33, 16, 0)
    ]
    stream = np.concatenate(sequences).astype(np.uint16)
    offsets = sizes_to_offsets([len(sequence) for sequence in sequences])
    expected = [reference_log_likelihood(network, sequence) for sequence in sequences]
    assert log_likelihoods(network, stream, offsets) == pytest.approx(expected)


def test_training_learns_long_range_dependency():
    rng = random.Random(4)
    keys = [rng.choice([1, 2]) for _ in range(20_000)]
    stream = np.array(
        [symbol for key in keys for symbol in (key, 5, 5, 5, 5, key + 8, EOS_SYMBOL)]
    )
    network = Network.untrained(
        SMALL_SHAPE, np.bincount(stream, minlength=SMALL_SHAPE.n_symbols) + 0.1
    )
    trainer = Trainer(network, rate=0.03)
    for chunk in np.split(stream, 8):
        trainer.learn(chunk)
    eval_stream = np.array(
        [1, 5, 5, 5, 5, 9, EOS_SYMBOL, 1, 5, 5, 5, 5, 10, EOS_SYMBOL]
    )
    correct_score, incorrect_score = log_likelihoods(
        network, eval_stream, np.array([0, 7, 14])
    )
    assert correct_score > math.log(0.4) and incorrect_score < math.log(0.02)


def test_model_beats_unigram_baseline_on_held_out_documents(spark, small_dir):
    rows = collect_sorted_by_id(jobs.language_model_scores(spark, small_dir))
    input_rows = sample(small_dir)
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(b"%d" % row["doc_id"]) % 10 == 0 for row in input_rows
    ]
    assert_unigram_scores(rows, [row["text"] for row in input_rows])
    held_out = [row for row in rows if row["held_out"]]
    assert (
        sum(row["score"] - row["base_score"] for row in held_out)
        / sum(row["n_tokens"] for row in held_out)
        > 0.25
    )


def test_out_of_lexicon_counts_are_exact_and_averaged_model_learns_word_order(spark):
    sentence = "the crew reads every meter on this route before noon".split()
    texts = [
        " ".join(sentence),
        " ".join(reversed(sentence)),
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        "unseen words",
    ]
    texts += [" ".join(sentence * 3)] * 2000
    held_out = col("doc_id").isin(0, 1, len(EDGE_CASE_TEXTS) + 3)
    rows = collect_sorted_by_id(
        score_documents(
            make_documents(spark, texts).repartition(3),
            held_out,
            NetworkShape(8, 8, 8),
            lexicon_words=32,
        )
    )
    assert_unigram_scores(rows, texts)
    assert (
        rows[0]["base_score"] == pytest.approx(rows[1]["base_score"])
        and rows[0]["score"] > rows[1]["score"] + 10
    )


def test_word_probabilities_sum_to_one(spark):
    docs = make_documents(spark, [generate_text(seed, 200) for seed in range(20)])
    with Scratch() as scratch:
        vocabulary = language_model.build_vocabulary(docs, SMALL_SHAPE, 50, scratch)
        words = [row.word for row in vocabulary.counts.collect() if row.word]
        single_word_docs = make_documents(spark, ["", *words]).withColumn(
            "held_out", lit(True)
        )
        encoded_df = scratch.materialize(
            language_model.encode(single_word_docs, vocabulary), "encoded"
        )
        untrained = Network.untrained(SMALL_SHAPE, vocabulary.masses)
        eos_prob, *word_with_eos_probs = (
            10 ** row["score"]
            for row in collect_sorted_by_id(
                language_model.score(encoded_df, vocabulary, untrained)
            )
        )
    oov_prob = 0.1 * vocabulary.lexicon.n_endings / vocabulary.masses.sum()
    assert eos_prob + sum(word_with_eos_probs) / eos_prob + oov_prob == pytest.approx(
        1, abs=1e-5
    )


@pytest.mark.parametrize(
    ("texts", "held_out"), [([], False), (EDGE_CASE_TEXTS, True), ([None, ""], None)]
)
def test_handles_empty_training_data(spark, texts, held_out):
    docs = make_documents(spark, texts).withColumns(
        dict.fromkeys(["score", "held_out", "row", "word"], lit("x"))
    )
    rows = collect_sorted_by_id(score_documents(docs, lit(held_out).cast("boolean")))
    assert len(rows) == len(texts)
    assert_unigram_scores(rows, texts)
