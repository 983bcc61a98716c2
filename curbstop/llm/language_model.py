"""Score documents with a GRU language model trained on the whole corpus.

The network predicts symbols (word classes). The most frequent words each have their own symbol. All other words are
bucketed by suffix, and a bucket's probability is split among its words in proportion to their corpus counts, so the
model covers every word. Tokens are the words from `tokenize_whitespace` plus one EOS token per document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from curbstop.llm.documents import BATCH_SETTINGS, with_computed_columns
from curbstop.llm.gru import EOS_SYMBOL, Network, NetworkShape, Trainer, log_likelihoods
from curbstop.llm.texts import (
    iter_text_blocks,
    sizes_to_offsets,
    offsets_to_parent_indices,
    to_byte_buffer,
    tokenize_whitespace,
)
from curbstop.operators.joins import lookup_join
from curbstop.session import set_defaults
from curbstop.sources.scratch import Scratch, materialize

SMOOTHING = 0.1

# Sentinel for the EOS token in the word counts; real words are never empty.
EOS_WORD = ""

SUFFIX_BYTES = 3

# Longer words are excluded from the lexicon to bound its size. Like rare words, they get their counts from a join.
MAX_LEXICON_WORD_BYTES = 64

# Number of log-scale frequency bands per doubling of the count. The lexicon only includes whole bands.
BANDS_PER_DOUBLING = 8

# Word counting and lookups benefit from larger blocks than other text operations.
WORD_BLOCK_BYTES = 8 * 2**20

# (fraction of documents, learning rate) for each training phase. Together the phases cover every document once.
TRAINING_SCHEDULE = ((1 / 8, 0.02), (1 / 8, 0.015), (1 / 4, 0.008), (1 / 2, 0.003))

# Weight deltas are summed as integers so that the result does not depend on task completion order.
FIXED_POINT_SCALE = 2.0**44


@dataclass(frozen=True)
class Lexicon:
    """Lookup table for encoding text: the top `words` in descending frequency order, with their counts and symbols."""

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    n_endings: int


@dataclass(frozen=True)
class Vocabulary:
    """Token statistics for the training corpus.

    Attributes:
        counts: Every `word` with its count `n`. It grows with the corpus, so it is joined rather than collected.
        lexicon: A bounded subset of the most frequent words, broadcast to the tasks.
        masses: The total smoothed word count per symbol. Each suffix bucket also reserves mass for one unseen word.
        n_tokens: The total number of tokens.
        n_distinct: The number of distinct tokens.
    """

    counts: DataFrame
    lexicon: Lexicon
    masses: np.ndarray
    n_tokens: int
    n_distinct: int


def score_documents(
    docs: DataFrame,
    held_out: Column,
    shape: NetworkShape = NetworkShape(),
    lexicon_words: int = 2**18,
) -> DataFrame:
    """Train on the documents that are not `held_out`, then score all documents. See `score` for the output columns.

    Null text is treated as empty and has one token. Long texts are scored in full, with the hidden state carried
    across windows. Every row is scored, even with a null id, and duplicate rows each count. Frequency ties are broken
    lexicographically, and other columns are ignored. Without training data, all symbols are about equally likely.
    Empty input gives empty output. Reruns give the same scores, but a different partitioning trains a slightly
    different network.
    """
    texts = docs.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "text"
    )
    with Scratch() as scratch:
        vocabulary = build_vocabulary(
            texts.filter(~col("held_out")), shape, lexicon_words, scratch
        )
        encoded = scratch.materialize(encode(texts, vocabulary), "encoded")
        network = train(encoded.filter(~col("held_out")), vocabulary, shape)
        return materialize(score(encoded, vocabulary, network), "scores")


def build_vocabulary(
    docs: DataFrame, shape: NetworkShape, lexicon_words: int, scratch: Scratch
) -> Vocabulary:
    """Count all tokens and assign symbols: half to suffix buckets, the rest to EOS and the most frequent words."""
    if not 4 <= shape.n_symbols <= min(2**16, 2 * lexicon_words):
        raise ValueError(
            "A network has from 4 to 65536 symbols, and at most twice as many as the lexicon has words."
        )
    n_suffixes = shape.n_symbols // 2

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _count_words(block, n_suffixes)
                for block in iter_text_blocks(batch["text"], WORD_BLOCK_BYTES)
            )

    set_defaults(docs.sparkSession, BATCH_SETTINGS)
    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word string, n long, ending int"
    )
    counts = scratch.materialize(
        partial_counts.groupBy("word", "ending").agg(F.sum("n").alias("n")),
        "word-counts",
    )
    totals = (
        counts.groupBy("ending")
        .agg(F.sum("n").alias("n"), count("word").alias("n_distinct"))
        .collect()
    )
    top_words = _get_top_words(counts, lexicon_words)

    masses = np.zeros(shape.n_symbols)
    masses[1 : n_suffixes + 1] = SMOOTHING
    for row in totals:
        masses[row.ending] += row.n + SMOOTHING * row.n_distinct
    masses[EOS_SYMBOL] = max(masses[EOS_SYMBOL], SMOOTHING)
    frequencies = top_words["n"].to_numpy()
    symbols = top_words["ending"].to_numpy().astype(np.uint16)
    for rank, symbol in zip(
        range(len(top_words)), range(n_suffixes + 1, shape.n_symbols)
    ):
        masses[symbol] = frequencies[rank] + SMOOTHING
        masses[symbols[rank]] -= masses[symbol]
        symbols[rank] = symbol
    lexicon = Lexicon(
        top_words["word"].combine_chunks(), frequencies, symbols, n_suffixes
    )
    return Vocabulary(
        counts,
        lexicon,
        masses,
        sum(row.n for row in totals),
        sum(row.n_distinct for row in totals),
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace `text` with its `symbols` (two bytes per token) and word count statistics from the lexicon.

    Materialize the result before using it: its `row` ids are nondeterministic until then.
    """
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(
        vars(vocabulary.lexicon)
    )
    log_masses = np.log10(np.maximum(vocabulary.masses, SMOOTHING))
    n_eos = round(vocabulary.masses[EOS_SYMBOL] - SMOOTHING)

    def encode_block(texts: pa.Array) -> dict[str, object]:
        return _encode(texts, Lexicon(**broadcast_lexicon.value), log_masses, n_eos)

    schema = "symbols binary, n_known long, log_count_gain double, log_mass double, rare_words array<string>"
    indexed = docs.withColumns(
        {"row": monotonically_increasing_id(), "draw": xxhash64("doc_id", "text")}
    )
    return with_computed_columns(
        indexed, encode_block, schema, block_bytes=WORD_BLOCK_BYTES
    ).drop("text")


def train(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    shape: NetworkShape,
    schedule: Sequence[tuple[float, float]] = TRAINING_SCHEDULE,
) -> Network:
    """Train for one epoch in phases. Each phase trains one network replica per partition and averages the weights."""
    network = Network.untrained(shape, vocabulary.masses)
    hash_fraction = pmod("draw", lit(2**20)) / 2**20
    start = 0.0
    for fraction, learning_rate in schedule:
        phase_docs = encoded.filter(
            (hash_fraction >= start) & (hash_fraction < start + fraction)
        )
        network = _train_phase(
            phase_docs.select("symbols"), network, learning_rate, vocabulary.n_tokens
        )
        start += fraction
    return network


def score(encoded: DataFrame, vocabulary: Vocabulary, network: Network) -> DataFrame:
    """Return `doc_id`, `held_out`, `n_tokens`, `n_known`, `train_tokens` and two log10 probabilities per document.

    `score` comes from the model. `base_score` comes from a smoothed unigram baseline.
    """

    def score_block(symbols: pa.Array) -> dict[str, object]:
        stream, offsets = _to_symbol_stream(symbols)
        return {
            "n_tokens": np.diff(offsets),
            "log_symbols": log_likelihoods(network, stream, offsets) / np.log(10),
        }

    scored = with_computed_columns(
        encoded,
        score_block,
        "n_tokens long, log_symbols double",
        "symbols",
        2 * WORD_BLOCK_BYTES,
    )
    rare_words = encoded.select("row", explode("rare_words").alias("word"))
    rare_word_stats = (
        lookup_join(rare_words, vocabulary.counts, ["word"], "inner")
        .groupBy("row")
        .agg(
            count("n").alias("n_rare"),
            F.sum(log10(col("n") / SMOOTHING + 1)).alias("rare_gain"),
        )
    )
    n_tokens = col("n_tokens")
    log_counts = (
        col("log_count_gain")
        + coalesce("rare_gain", lit(0.0))
        + n_tokens * log10(lit(SMOOTHING))
    )
    total_mass = vocabulary.n_tokens + SMOOTHING * (vocabulary.n_distinct + 1)
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
        lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * log10(lit(total_mass))).alias("base_score"),
        (col("log_symbols") + log_counts - col("log_mass")).alias("score"),
    )


def _get_top_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Return the words above the lowest frequency cutoff that keeps at most `max_words`, most frequent first.

    This avoids a sort with a limit, which would send that many words from every partition to a single task.
    """
    short_words = counts.filter(octet_length("word").between(1, MAX_LEXICON_WORD_BYTES))
    band = floor(log2("n") * BANDS_PER_DOUBLING)
    sizes = dict(sorted(short_words.groupBy(band).count().collect(), reverse=True))
    cutoff = next(
        (
            band_id
            for band_id, n_words in zip(sizes, accumulate(sizes.values()))
            if n_words > max_words
        ),
        -1,
    )
    return (
        short_words.filter(band > cutoff)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )


def _encode_suffixes(words: pa.Array, n_suffixes: int) -> np.ndarray:
    """Hash each word's trailing bytes to a suffix bucket symbol, numbered from 1."""
    data, offsets = to_byte_buffer(words)
    packed = np.zeros(len(words), np.uint32)
    for i in range(1, SUFFIX_BYTES + 1):
        packed = packed << 8 | data[np.maximum(offsets[1:] - i, offsets[:-1])]
    return (1 + (packed * np.uint32(2654435761) >> 12) % n_suffixes).astype(np.int32)


def _count_words(texts: pa.Array, n_suffixes: int) -> pa.RecordBatch:
    words, frequencies = pc.value_counts(tokenize_whitespace(texts)[0]).flatten()
    counts = pa.record_batch(
        {"word": words, "n": frequencies, "ending": _encode_suffixes(words, n_suffixes)}
    )
    return pa.concat_batches(
        [
            counts,
            pa.record_batch(
                [[EOS_WORD], [len(texts)], [EOS_SYMBOL]], schema=counts.schema
            ),
        ]
    )


def _encode(
    texts: pa.Array, lexicon: Lexicon, log_masses: np.ndarray, n_eos: int
) -> dict[str, object]:
    """Encode a block of texts. `log_count_gain` sums log10(smoothed count / `SMOOTHING`) over the known tokens."""
    words, offsets = tokenize_whitespace(texts)
    ranks = pc.index_in(words, lexicon.words).fill_null(-1).to_numpy()
    is_rare = ranks < 0
    rare_words = words.filter(is_rare)
    rare_offsets = sizes_to_offsets(is_rare)[offsets]
    symbols = np.append(lexicon.symbols, np.uint16(EOS_SYMBOL))[ranks]
    symbols[is_rare] = _encode_suffixes(rare_words, lexicon.n_endings)
    gains = np.append(np.log10(lexicon.counts / SMOOTHING + 1), 0.0)
    doc_indices = offsets_to_parent_indices(offsets)
    stream = np.insert(symbols, offsets[1:], EOS_SYMBOL)
    stream_offsets = 2 * (offsets + np.arange(len(offsets)))
    buffers = [None, pa.py_buffer(stream_offsets), pa.py_buffer(stream)]
    return {
        "symbols": pa.Array.from_buffers(pa.large_binary(), len(texts), buffers),
        "n_known": np.diff(offsets - rare_offsets) + (n_eos > 0),
        "log_count_gain": np.bincount(doc_indices, gains[ranks], len(texts))
        + np.log10(n_eos / SMOOTHING + 1),
        "log_mass": np.bincount(doc_indices, log_masses[symbols], len(texts))
        + log_masses[EOS_SYMBOL],
        "rare_words": pa.ListArray.from_arrays(rare_offsets, rare_words),
    }


def _to_symbol_stream(symbols: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(symbols)
    return data.view(np.uint16), offsets // 2


def _train_phase(
    docs: DataFrame, network: Network, learning_rate: float, corpus_tokens: int
) -> Network:
    """Train one replica per partition and return their token-weighted average.

    Each task emits its weight deltas scaled by its fraction of the corpus, with that fraction as the last element.
    """
    shape = network.shape
    initial_weights = network.weights

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(Network(shape, initial_weights.copy()), learning_rate)
        n_tokens = 0
        for batch in batches:
            stream, _ = _to_symbol_stream(batch["symbols"])
            trainer.learn(stream)
            n_tokens += len(stream)
        if n_tokens:
            update = np.append(trainer.network.weights - initial_weights, 1.0) * (
                n_tokens / corpus_tokens * FIXED_POINT_SCALE
            )
            yield pa.record_batch(
                {
                    "position": np.arange(len(update)),
                    "change": np.rint(update).astype(np.int64),
                }
            )

    updates = docs.mapInArrow(train_partition, "position long, change long")
    summed = updates.groupBy("position").agg(F.sum("change").alias("change")).toArrow()
    if not len(summed):
        return network
    deltas = summed.sort_by("position")["change"].to_numpy()
    return Network(
        shape, (initial_weights + deltas[:-1] / deltas[-1]).astype(np.float32)
    )
