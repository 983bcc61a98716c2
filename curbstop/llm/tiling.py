"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993) on sequences of token ids."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

# A sentinel that matches nothing, not even itself. Tiles are marked by overwriting their tokens with it.
GAP_TOKEN = -1

HASH_BASE = 0x9E3779B97F4A7C15
INVERSE_HASH_BASE = pow(HASH_BASE, -1, 2**64)


class RollingHash:
    """Karp-Rabin hashes modulo 2 ** 64 for token runs of any given length, from prefix sums computed in one pass."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens.copy()
        terms = (tokens + 1).astype(np.uint64) * np.cumprod(
            np.full(len(tokens), HASH_BASE, np.uint64)
        )
        self._prefixes = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        self._shifts = np.cumprod(np.full(len(tokens), INVERSE_HASH_BASE, np.uint64))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every gap-free run of `length` tokens."""
        gap_counts = np.concatenate([[0], np.cumsum(self.tokens == GAP_TOKEN)])
        starts = np.flatnonzero(gap_counts[length:] == gap_counts[:-length])
        return (
            starts,
            (self._prefixes[starts + length] - self._prefixes[starts])
            * self._shifts[starts],
        )


def greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return tiles as (start in pattern, start in text, length), longest first. Tiles overlap in neither sequence.

    Each step marks the longest common unmarked run. Ties are broken by earliest start in the pattern, then in the text.
    """
    hashers = (RollingHash(pattern), RollingHash(text))
    tiles = []
    max_length = min(len(pattern), len(text))
    while max_length >= min_match:
        if _has_common_run(*hashers, max_length):
            tiles += _mark_tiles(*hashers, max_length)
            max_length -= 1
        else:
            lengths = range(min_match, max_length)
            max_length = (
                min_match
                - 1
                + bisect_left(
                    lengths,
                    True,
                    key=lambda length: not _has_common_run(*hashers, length),
                )
            )
    return tiles


def _has_common_run(pattern: RollingHash, text: RollingHash, length: int) -> bool:
    return not set(pattern.runs(length)[1].tolist()).isdisjoint(
        text.runs(length)[1].tolist()
    )


def _mark_tiles(
    pattern: RollingHash, text: RollingHash, length: int
) -> Iterator[tuple[int, int, int]]:
    """Mark and yield all tiles of `length`. Matches are verified token by token, so hash collisions only cost time."""
    starts_by_hash: dict[int, list[int]] = {}
    for start, run_hash in zip(*(array[::-1].tolist() for array in text.runs(length))):
        starts_by_hash.setdefault(run_hash, []).append(start)
    for start, run_hash in zip(*(array.tolist() for array in pattern.runs(length))):
        run = pattern.tokens[start : start + length]
        candidates = starts_by_hash.get(run_hash, [])
        # A tile of this length can only overlap another at one of its ends.
        while candidates and GAP_TOKEN in (
            text.tokens[candidates[-1]],
            text.tokens[candidates[-1] + length - 1],
        ):
            candidates.pop()
        if run[0] == GAP_TOKEN:
            continue
        for text_start in reversed(candidates):
            if np.array_equal(run, text.tokens[text_start : text_start + length]):
                run[:] = text.tokens[text_start : text_start + length] = GAP_TOKEN
                yield start, text_start, length
                break
