"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases found in a language's reference text. A closer language match
produces fewer phrases. Each phrase costs the bits needed to encode a position in the reference, which makes languages
with different reference lengths comparable.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    regexp_instr,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from curbstop.llm.documents import with_computed_columns
from curbstop.llm.suffix_automaton import SEPARATOR, build_automaton, find_phrase_starts
from curbstop.llm.texts import join_words, tokenize_letters, to_byte_buffer

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

# A label column with higher cardinality is assumed not to contain languages. This limit also bounds the model size.
MAX_LANGUAGES = 256

# Oversample by this many texts, because threshold sampling only approximates the requested count.
SAMPLE_MARGIN = 64

# Words per passage. A reference text takes passages from the sampled documents in round-robin order.
PASSAGE_WORDS = 24


@dataclass(frozen=True)
class LanguageProfiles:
    """The trained languages in code point order, each with its reference text's suffix automaton and byte length."""

    languages: list[str]
    automata: list[np.ndarray]
    lengths: list[int]


def fit_language_profiles(
    labelled_df: DataFrame, sample_size: int = 256, reference_bytes: int = 2**16
) -> LanguageProfiles:
    """Build one automaton per `lang` value from at most `sample_size` distinct texts and `reference_bytes` bytes.

    Sampling depends only on the texts, not on ids, row order or partitioning. Rows with a null language or no letters
    are ignored. Each automaton uses at most 36 bytes per byte of reference text.
    """
    valid_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    hashed_df = valid_df.select(
        "lang", shiftrightunsigned(xxhash64("text"), 1).alias("draw"), "text"
    )

    def build_profile(candidates: pa.Table) -> pa.Table:
        sample = candidates.sort_by("draw")[:sample_size]
        reference = _build_reference(sample["text"].combine_chunks(), reference_bytes)
        edges = build_automaton(reference).tobytes()
        return pa.table(
            {"lang": sample["lang"][:1], "edges": [edges], "length": [len(reference)]}
        )

    trimmed_text = substring(
        "text", regexp_instr("text", lit(LETTER_PATTERN)), reference_bytes
    )
    profiles = sorted(
        _sample_per_language(hashed_df, sample_size + SAMPLE_MARGIN)
        .select("lang", "draw", trimmed_text.alias("text"))
        .distinct()
        .groupBy("lang")
        .applyInArrow(build_profile, "lang string, edges binary, length long")
        .collect()
    )
    return LanguageProfiles(
        [row.lang for row in profiles],
        [np.frombuffer(row.edges, np.int32).reshape(-1, 3) for row in profiles],
        [row.length for row in profiles],
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte` columns, computed only from each row's full `text`.

    Case, digits and punctuation are ignored. The score is the predicted language's probability relative to the other
    languages and a raw-byte baseline, so text in an unseen script scores near 0. Ties go to the first language. Texts
    that are null or have no letters, and all texts if `profiles` is empty, get `und` with score 0 and null bits per
    byte. Rows of any length are scored independently, without a shuffle: duplicates are preserved, and empty input
    gives empty output. Other columns pass through unchanged, including nulls, unless they share a result column's name.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(vars(profiles))

    def predict_batch(texts: pa.Array) -> dict[str, object]:
        return _predict_languages(texts, **broadcast_profiles.value)

    return with_computed_columns(
        docs, predict_batch, "lang_pred string, score double, bits_per_byte double"
    )


def _sample_per_language(hashed_df: DataFrame, n_texts: int) -> DataFrame:
    """Sample the rows of about `n_texts` distinct texts per language, using a hash threshold to avoid a sort."""
    distinct_counts = (
        hashed_df.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(distinct_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang holds more than {MAX_LANGUAGES} different values."
        )
    fractions = create_map(
        *(
            lit(item)
            for lang, count in distinct_counts
            for item in (lang, n_texts / count)
        )
    )
    return hashed_df.filter(
        col("draw") / 2.0**63 <= fractions.cast("map<string, double>")[col("lang")]
    )


def _build_reference(texts: pa.Array, max_bytes: int) -> bytes:
    words, offsets = tokenize_letters(texts, digits=False)
    words = words.to_pylist()
    passages = (
        [
            " ".join(words[start : min(start + PASSAGE_WORDS, doc_end)])
            for start in range(doc_start, doc_end, PASSAGE_WORDS)
        ]
        for doc_start, doc_end in zip(offsets, offsets[1:])
    )
    interleaved = dict.fromkeys(
        filter(None, chain.from_iterable(zip_longest(*passages)))
    )
    return f" {' '.join(interleaved)} ".encode()[:max_bytes]


def _predict_languages(
    texts: pa.Array,
    languages: list[str],
    automata: list[np.ndarray],
    lengths: list[int],
) -> dict[str, object]:
    data, offsets = _encode_texts(texts)
    n_bytes = np.diff(offsets) - 1
    bits = np.full((len(languages) + 1, len(texts)), np.inf)
    for lang_index, (automaton, length) in enumerate(zip(automata, lengths)):
        n_phrases = (
            np.add.reduceat(
                find_phrase_starts(automaton, data), offsets[:-1], dtype=np.int32
            )
            - 1
        )
        bits[lang_index] = n_phrases * np.log2(length + 256)
    has_prediction = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    ) & bool(languages)
    min_bits = bits.min(axis=0)
    baseline_bits = 8.0 * n_bytes
    shift = np.minimum(min_bits, baseline_bits)
    score = np.exp2(shift - min_bits) / (
        np.exp2(shift - bits).sum(axis=0) + np.exp2(shift - baseline_bits)
    )
    return {
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(
            np.where(has_prediction, bits.argmin(axis=0), len(languages))
        ),
        "score": np.where(has_prediction, score, 0.0),
        "bits_per_byte": pa.array(min_bits / n_bytes, mask=~has_prediction),
    }


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text as the separator byte followed by its words, with a space on either side of every word."""
    words = join_words(*tokenize_letters(texts, digits=False)).cast(pa.binary())
    return to_byte_buffer(
        pc.binary_join_element_wise(bytes([SEPARATOR]), words, b"", b" ")
    )
