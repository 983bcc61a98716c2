"""Read complete CSV records across file splits, including records with line breaks in quoted fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    struct,
    when,
)

from curbstop.operators.graphs import rank_chains
from curbstop.operators.sequences import with_next_row
from curbstop.operators.tables import union_all
from curbstop.sources.scratch import Scratch, materialize

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'

# Match a line that ends inside a quoted field, and a line that closes such a field and completes the record.
_MULTILINE_START_PATTERN = rf'^(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_MULTILINE_END_PATTERN = rf'^{_QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?\z'


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each record into the `line` column, stripping the trailing LF or CRLF.

    A line break inside a quoted field is part of the record. A line with an unterminated quote is not merged, so one
    malformed line cannot corrupt the records after it.
    """
    lines = spark.read.text(path, lineSep="\n")
    if not lines.filter(
        _has_odd_quotes() & col("value").rlike(_MULTILINE_START_PATTERN)
    ).isEmpty():
        lines = _merge_multiline_records(lines)
    return lines.select(rtrim("value", lit("\r")).alias("line"))


def count_fields(record: Column) -> Column:
    """Count the fields in a record, including empty ones."""
    return (
        _count_occurrences(
            regexp_replace(record, rf'(?<![^,])"{_QUOTED_CONTENT_PATTERN}"', ""), ","
        )
        + 1
    )


def count_lines(record: Column) -> Column:
    return _count_occurrences(record, "\n") + 1


def _count_occurrences(text: Column, character: str) -> Column:
    return (octet_length(text) - octet_length(replace(text, lit(character)))).cast(
        "bigint"
    )


def _has_odd_quotes() -> Column:
    return _count_occurrences(col("value"), '"') % 2 == 1


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each multiline record into one row, without any task holding more than one split of a file."""
    with Scratch() as scratch:
        indexed_lines = lines.select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("piece"),
            monotonically_increasing_id().alias("number"),
            "value",
        )
        indexed_lines = scratch.materialize(indexed_lines, "feed-lines")
        spans = scratch.materialize(
            _find_multiline_spans(indexed_lines, scratch), "feed-spans"
        )
        position = struct("piece", "number")
        # Insert a marker row just before each span's first line, and at the start of every later split it overlaps.
        splits = indexed_lines.select("file", "piece").distinct()
        continues_in_split = (col("piece") > col("span.first.piece")) & (
            col("piece") <= col("span.last.piece")
        )
        continuation_markers = (
            spans.filter("span.first.piece < span.last.piece")
            .join(splits, "file")
            .filter(continues_in_split)
        )
        lines_with_markers = union_all(
            [
                indexed_lines,
                spans.select("file", "span.first.*", "span"),
                continuation_markers,
            ]
        )
        span = F.last("span", ignorenulls=True).over(
            Window.partitionBy("file", "piece").orderBy("number")
        )
        record_start = when(position <= col("span.last"), col("span.first")).otherwise(
            position
        )
        records = (
            lines_with_markers.withColumn("span", span)
            .filter(col("value").isNotNull())
            .groupBy("file", record_start.alias("first"))
            .agg(
                sort_array(collect_list(struct("piece", "number", "value"))).alias(
                    "lines"
                )
            )
        )
        return materialize(
            records.select(array_join("lines.value", "\n").alias("value")),
            "feed-records",
        )


def _find_multiline_spans(indexed_lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Find the first and last line of each multiline record, which are its only lines with an odd number of quotes."""
    is_start = col("value").rlike(_MULTILINE_START_PATTERN).alias("opens")
    is_end = col("value").rlike(_MULTILINE_END_PATTERN).alias("closes")
    odd_quote_lines = indexed_lines.filter(_has_odd_quotes()).select(
        "file", "piece", "number", is_start, is_end
    )
    pairs = with_next_row(
        odd_quote_lines, "file", ["piece", "number", "closes"], col("piece")
    ).filter("opens and next.closes")
    source = struct("file", "piece", "number")
    target = struct("file", "next.piece", "next.number")
    edges = scratch.materialize(
        pairs.select(source.alias("source"), target.alias("target")), "feed-links"
    )
    # A line such as `",x` could either end or start a record. In a chain of these, every other pair forms a record.
    start_nodes = (
        rank_chains(edges, scratch)
        .filter(col("hops") % 2 == 0)
        .select(col("node").alias("source"))
    )
    first, last = (
        col(endpoint).dropFields("file") for endpoint in ("source", "target")
    )
    span = struct(first.alias("first"), last.alias("last"))
    return edges.join(start_nodes, "source").select("source.file", span.alias("span"))
