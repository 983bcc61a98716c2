"""Deduplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is a run of lines long enough to count as a duplicate. Its fingerprint is its minimum line hash. Identical
windows select the same fingerprint, so every duplicate is guaranteed to share one with its first occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    crc32,
    explode,
    flatten,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from curbstop.llm.documents import document_key, bind_once, with_lookup_columns
from curbstop.operators.joins import lookup_join
from curbstop.sources.scratch import Scratch, materialize

WHITESPACE = " \t\r\x0b\x0c"


@dataclass(frozen=True)
class MinimumRun:
    """Length thresholds for a duplicate run. It is removed if it reaches either `lines` or `characters`."""

    lines: int = 3
    characters: int = 200


def remove_repeated_lines(
    docs: DataFrame, minimum: MinimumRun = MinimumRun()
) -> DataFrame:
    """Remove duplicate runs of lines that meet `minimum` from `text`, and add their line numbers as `removed_lines`.

    Occurrences are ordered by `doc_id` (nulls last), then by position in the document, and the first occurrence of
    every line is kept. Lines are split on line feeds, numbered from 0 and compared with surrounding whitespace trimmed.
    Blank lines do not break a run and are never removed. Null and empty texts are unchanged; a later copy of a document
    may end up empty. Texts are searched in full regardless of length. Rows with the same id and text are treated as one
    document and get the same result; different texts with the same id are ordered by hash. Other columns pass through,
    except an existing `removed_lines`. Empty input gives empty output.
    """
    with Scratch() as scratch:
        hashed = docs.select(
            document_key().alias("key"), _hash_lines(col("text")).alias("lines")
        )
        lines = scratch.materialize(hashed, "line-hashes")
        fingerprints = scratch.materialize(
            _select_fingerprints(lines, minimum), "line-fingerprints"
        )
        runs = scratch.materialize(
            _extend_matches(_find_shared_fingerprints(fingerprints), lines, minimum),
            "line-runs",
        )
        removals = materialize(_find_duplicate_runs(runs), "removed-lines")

    def build_output_columns(removal: Column) -> dict[str, Column]:
        line_numbers = removal["numbers"]
        return {
            "text": when(line_numbers.isNull(), col("text")).otherwise(
                _remove_lines(col("text"), line_numbers)
            ),
            "removed_lines": coalesce(line_numbers, array().cast("array<int>")),
        }

    # The removals grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    return with_lookup_columns(
        docs, document_key(), removals.hint("shuffle_hash"), build_output_columns
    )


def _hash_lines(text: Column) -> Column:
    """Hash each non-blank line. A checksum and the line length are included to guard against hash collisions."""

    def hash_line(line: Column, line_number: Column) -> Column:
        content = struct(
            xxhash64(line).alias("hash"),
            crc32(line).alias("check"),
            length(line).alias("size"),
        )
        return struct(content.alias("content"), line_number.alias("number"))

    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(WHITESPACE)))
    return F.filter(
        transform(trimmed, hash_line), lambda line: line["content"]["size"] > 0
    )


def _build_windows(df: DataFrame, minimum: MinimumRun) -> DataFrame:
    """Build the windows that begin at `starts` in each document's `lines`, each with its fingerprint's position."""

    def build_window(start: Column, run: Column) -> Column:
        hashes = run["content"]["hash"]
        n_characters = aggregate(
            run["content"]["size"], lit(0), lambda total, size: total + size
        )
        window = struct(
            array_min(hashes).alias("fingerprint"),
            (start + array_position(hashes, array_min(hashes)).cast("int") - 1).alias(
                "position"
            ),
            xxhash64(run["content"]).alias("run"),
            run["number"].alias("numbers"),
        )
        return when(
            (F.size(run) == minimum.lines) | (n_characters >= minimum.characters),
            window,
        )

    def build_windows_at(start: Column) -> Column:
        lengths = sequence(lit(1), least(lit(minimum.lines), F.size("lines") - start))
        return transform(
            lengths,
            lambda n: bind_once(
                F.slice("lines", start + 1, n), lambda run: build_window(start, run)
            ),
        )

    return df.select(
        "key", inline(array_compact(flatten(transform("starts", build_windows_at))))
    )


def _select_fingerprints(lines: DataFrame, minimum: MinimumRun) -> DataFrame:
    with_all_starts = lines.withColumn(
        "starts", transform("lines", lambda _, position: position)
    )
    return (
        _build_windows(with_all_starts, minimum)
        .select("fingerprint", "key", "position")
        .distinct()
    )


def _find_shared_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return, per document, the `positions` of fingerprints that occur more than once in the corpus."""
    shared = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )
    matched = lookup_join(fingerprints, shared, ["fingerprint"], "left_semi")
    return matched.groupBy("key").agg(collect_list("position").alias("positions"))


def _extend_matches(
    matches: DataFrame, lines: DataFrame, minimum: MinimumRun
) -> DataFrame:
    """Extend each match in both directions to its surrounding windows. Overlapping windows cover longer duplicates."""
    start_ranges = transform(
        "positions",
        lambda pos: sequence(greatest(pos - minimum.lines + 1, lit(0)), pos),
    )
    matched = lookup_join(lines, matches, ["key"], "inner")
    return _build_windows(
        matched.withColumn("starts", array_distinct(flatten(start_ranges))), minimum
    )


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Return the line numbers of duplicate runs in each document.

    Each run is compared only with its first occurrence, which avoids pairwise comparisons for widely shared runs.
    """
    location = struct("key", col("numbers")[0].alias("line"))
    bounds = runs.groupBy("fingerprint", "run").agg(
        F.min(location).alias("first"), F.max(location).alias("last")
    )
    repeated = bounds.filter(col("first") != col("last")).drop("last")
    duplicates = lookup_join(runs, repeated, ["fingerprint", "run"], "inner").filter(
        location != col("first")
    )
    duplicate_lines = duplicates.select("key", explode("numbers").alias("number"))
    return duplicate_lines.groupBy("key").agg(
        sort_array(collect_set("number")).alias("numbers")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return bind_once(split(text, "\n"), join_remaining_lines)
