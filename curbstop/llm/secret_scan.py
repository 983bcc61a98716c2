"""Detect credentials in text, using regex patterns for known formats and entropy checks for the rest."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    greatest,
    lit,
    struct,
    substring,
    when,
)

from curbstop.llm.documents import with_computed_columns
from curbstop.llm.texts import repair_utf8


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. A match is reported if its last capture group has at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule: a run of `characters` is a secret if any `window` reaches `min_entropy` bits per character."""

    kind: str
    characters: str
    window: int
    min_entropy: float

    @property
    def pattern(self) -> str:
        return f"[{self.characters}]{{{self.window},}}"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 18),
    SecretPattern("hex", r"([0-9a-f]{16,})", 16),
)

# Broadest class first. Each threshold is slightly below the entropy of a random string of that class and window size.
CHARACTER_CLASSES = (
    CharacterClass("random_base64", "A-Za-z0-9+/_-", 24, 4.0),
    CharacterClass("random_base32", "A-Z2-7", 16, 3.4),
    CharacterClass("random_hex", "0-9A-Fa-f", 20, 3.0),
)

# Known false positives: high-entropy strings that are not secrets. A pattern must match the whole candidate.
ALLOW_LIST = (
    r"[0-9]+",
    r"[A-Z/_+-]+",
    r"[/_+-]*+(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[a-zA-Z](?![a-zA-Z]))(?:[0-9]{0,4}+(?:[/_+-]++|$))*+)++",
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"sha(?:1|256|384|512)-.*",
    r"(?i).*?(?:example|sample|placeholder|dummy|xxxxxx|abcdefgh|01234567).*",
)

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, entropy: double>>"


def find_secrets(
    docs: DataFrame,
    forms: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a `secrets` column of spans detected in `text`, each with `kind`, `start`, exclusive `end` and max `entropy`.

    Offsets are in code points. Spans are sorted by start, then by rule order. Every match of a pattern in `forms` is
    reported with null entropy, even where matches overlap. A high-entropy string is reported in full unless it is
    allowlisted or already covered by another span. Patterns are compiled in ASCII mode and, except for the allow list,
    must be compatible with both `re` and RE2.

    Null and empty texts have no spans, and long texts are scanned in full. Rows are scanned independently, without a
    shuffle: duplicate rows are kept, and empty input gives empty output. Other columns pass through, except an
    existing `secrets`.
    """
    allow_regexes = [re.compile(pattern, re.ASCII) for pattern in allow_list]

    def scan_block(texts: pa.Array) -> dict[str, object]:
        texts = repair_utf8(texts)
        spans: list[list[tuple]] = [[] for _ in range(len(texts))]
        for rule in forms:
            for row, _, matches in _iter_matches(texts, rule.pattern):
                valid_matches = (
                    match
                    for match in matches
                    if len(match[match.re.groups]) >= rule.min_length
                )
                spans[row] += [
                    (rule.kind, *match.span(), None) for match in valid_matches
                ]
        allowed_spans: list[list[tuple]] = [[] for _ in range(len(texts))]
        for char_class in classes:
            for row, length, candidates in _iter_matches(texts, char_class.pattern):
                covered = _coverage_mask(length, spans[row] + allowed_spans[row])
                for candidate in candidates:
                    start, end = candidate.span()
                    if covered[start:end].all():
                        continue
                    if any(regex.fullmatch(candidate[0]) for regex in allow_regexes):
                        allowed_spans[row].append((char_class.kind, start, end, None))
                    elif (
                        entropy := max(
                            window_entropies(candidate[0], char_class.window)
                        )
                    ) >= char_class.min_entropy:
                        spans[row].append((char_class.kind, start, end, entropy))
        return {
            "secrets": [
                sorted(row_spans, key=lambda span: span[1]) for row_spans in spans
            ]
        }

    return with_computed_columns(docs, scan_block, f"secrets {SPANS_SCHEMA}")


def redact_secrets(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """Replace each span from `find_secrets` with `mask`, merging overlapping spans."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        redacted = when(
            span["start"] >= acc["end"], concat(acc["text"], gap, lit(mask))
        ).otherwise(acc["text"])
        return struct(
            redacted.alias("text"), greatest(acc["end"], span["end"]).alias("end")
        )

    def append_remainder(acc: Column) -> Column:
        return concat(acc["text"], substring(text, acc["end"] + 1, F.length(text)))

    return aggregate(
        secrets,
        struct(lit("").alias("text"), lit(0).alias("end")),
        redact_span,
        append_remainder,
    )


def window_entropies(string: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window of `window_size` characters, updating two counts per step."""
    terms = [0.0, *(count * math.log2(count) for count in range(1, window_size + 1))]
    counts = Counter(string[:window_size])
    total = sum(terms[count] for count in counts.values())
    yield round(math.log2(window_size) - total / window_size, 9)
    for outgoing, incoming in zip(string, string[window_size:]):
        counts[outgoing] -= 1
        total += terms[counts[outgoing]] - terms[counts[outgoing] + 1]
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        yield round(math.log2(window_size) - total / window_size, 9)


def _iter_matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, int, Iterator[re.Match]]]:
    """Yield (row index, length, matches) for each matching text. Arrow prefilters the texts so few reach Python."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        text = texts[row].as_py()
        yield row, len(text), compiled.finditer(text)


def _coverage_mask(length: int, spans: list[tuple]) -> np.ndarray:
    covered = np.zeros(length, bool)
    for _, start, end, _ in spans:
        covered[start:end] = True
    return covered
