"""Helpers for Arrow string arrays within a Spark task: size-bounded batching and vectorized tokenization."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 * 2**20


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `block_bytes` plus one text. Nulls become empty strings."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    block_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // block_bytes, prepend=-1)
    )
    for start, end in pairwise([*block_starts, len(texts)]):
        yield texts[start:end].fill_null("")


def repair_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8, which Spark and Parquet do not reject, with U+FFFD. `texts` must not contain nulls."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                data.decode(errors="replace")
                for data in texts.cast(pa.binary()).to_pylist()
            ],
            texts.type,
        )
    return texts


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. `texts` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join each text's words with single spaces."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, words), pa.scalar(" ", words.type)
    )


def tokenize_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return a flat word array with per-text offsets. Only A-Z is lowercased."""
    return _split_words(pc.ascii_lower(texts))


def tokenize_letters(texts: pa.Array, digits: bool) -> tuple[pa.Array, np.ndarray]:
    """Like `tokenize_whitespace`, but tokens are lowercased runs of Unicode letters, optionally including `digits`."""
    allowed_classes = r"\pL\pM\pN" if digits else r"\pL\pM"
    allowed_ascii = string.ascii_lowercase + (string.digits if digits else "")
    # ASCII punctuation is so frequent that a byte lookup table is much faster than the regex.
    translation_table = np.array(
        [
            byte if byte > 127 or chr(byte) in allowed_ascii else 32
            for byte in range(256)
        ],
        np.uint8,
    )
    lowered = pc.utf8_lower(repair_utf8(texts))
    data, offsets = to_byte_buffer(
        pc.replace_substring_regex(lowered, rf"[^{allowed_classes}\x00-\x7F]", " ")
    )
    return _split_words(
        pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(translation_table[data])
        )
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    # Leading or trailing whitespace produces an empty token.
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )
