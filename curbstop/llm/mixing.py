"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using built-in Spark functions.

If a source's target is 2.3 times its size, every document gets two guaranteed copies. The remaining 0.3 is sampled
without replacement: documents are ranked by the ratio of random odds to inclusion odds, and the first n get an extra
copy. Targets are measured in words, so n is chosen to bring the cumulative word count closest to the remainder.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from curbstop.llm.documents import with_lookup_columns
from curbstop.operators.joins import lookup_join
from curbstop.sources.scratch import Scratch, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Log-odds used for guaranteed inclusion: far larger than a 52-bit random draw can offset.
CERTAIN_LOG_ODDS = 200.0


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up source weights by name. Unlisted sources, including null, get `default`."""
    weight_map = create_map(
        *(
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    return coalesce(try_element_at(weight_map, col("source")), lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def mix_sources(
    docs: DataFrame,
    weight: Column,
    total_ratio: float = 1.0,
    max_copies: int = 3,
    preference: Callable[[Column], Column] = log1p,
    seed: int = 0,
    size: Column | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add each document's `size` in words, its source's `source_size` and `target`, and its `copies` in the mix.

    A budget of `total_ratio` times the total word count is split across sources by `weight`, an expression over
    `source`. Each target is capped at `max_copies` times the source's size, and the excess is redistributed to the
    other sources. Each source's final word count differs from its target by at most half its largest document. The
    probability of an extra copy is proportional to `preference(size)`, which may also reference other columns, such as
    a quality score; the default mildly favours longer documents. Pass a precomputed `size`, such as a token count, to
    use it instead of the word count.

    Null is treated as its own source. Documents with no words, including null texts, get no copies, and those without
    a positive preference get only the guaranteed copies. Documents are never split, regardless of length. Sampling
    depends only on `seed` and the `identity` columns, which may be null, so it is deterministic; rows with the same
    identity tie and are included or excluded together. Other columns pass through unless they share a name with an
    output column. Empty input gives empty output.
    """
    size = (
        word_count(col("text")) if size is None else greatest(size, lit(0)).cast("long")
    )
    sized_docs = docs.withColumn("size", size)
    sampling_weight = when(col("size") > 0, greatest(preference(col("size")), lit(0.0)))
    uniform = (shiftrightunsigned(xxhash64(lit(seed), *identity), 12) + 0.5) / 2.0**52
    with Scratch() as scratch:
        projected = sized_docs.select(
            struct("source").alias("key"),
            "size",
            sampling_weight.alias("appeal"),
            uniform.alias("draw"),
        )
        sampling_units = scratch.materialize(projected, "mix-units")
        quotas = scratch.materialize(
            _compute_quotas(sampling_units, weight, total_ratio, max_copies),
            "mix-quotas",
        )
        plan = materialize(
            quotas.join(_find_cutoff_ranks(sampling_units, quotas), "key", "left"),
            "mix-plan",
        )

    def build_output_columns(source_plan: Column) -> dict[str, Column]:
        is_sampled = (
            _pareto_rank(uniform, sampling_weight * source_plan["chance_per_appeal"])
            <= source_plan["last_rank"]
        )
        copies = source_plan["whole_copies"] + coalesce(is_sampled.cast("int"), lit(0))
        return {
            "source_size": source_plan["source_size"],
            "target": source_plan["target"],
            "copies": when(col("size") > 0, copies).otherwise(0),
        }

    return with_lookup_columns(sized_docs, struct("source"), plan, build_output_columns)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of `mix_sources` into one row per copy, with a zero-based `copy` index."""
    return mixed.filter(col("copies") > 0).withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )


def _compute_quotas(
    sampling_units: DataFrame, weight: Column, total_ratio: float, max_copies: int
) -> DataFrame:
    """Return one row per source with its target, guaranteed copies and remaining word count to sample."""
    sources = sampling_units.groupBy("key").agg(
        F.sum("size").alias("source_size"),
        F.sum(col("size") * col("appeal").cast("decimal(18, 6)"))
        .cast("double")
        .alias("appealing_words"),
        count("size").alias("n_documents"),
    )
    cap = col("source_size") * float(max_copies)
    # Water-filling: sources reach their caps in this order. For each possible number of capped sources, the rest split
    # the remaining budget at some level (words per unit of weight). The true level is the maximum of these.
    cap_order = Window.orderBy(try_divide(cap, "weight").asc_nulls_last(), "key")
    full_window = cap_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_size = (
        F.sum(cap).over(cap_order.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    capped_weight = F.sum("weight").over(
        cap_order.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("weight")
    remaining_budget = (
        F.sum("source_size").over(full_window) * total_ratio - capped_size
    )
    level = when(
        col("weight") > 0,
        try_divide(remaining_budget, F.sum("weight").over(full_window) - capped_weight),
    )
    target = least(
        cap, coalesce(F.max("level").over(full_window) * col("weight"), lit(0.0))
    )
    return (
        sources.withColumn("source", col("key.source"))
        .withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("target", target)
        .withColumn(
            "whole_copies",
            coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int"),
        )
        .withColumn("missing", col("target") - col("whole_copies") * col("source_size"))
        .withColumn("chance_per_appeal", try_divide("missing", "appealing_words"))
        .drop("source", "weight", "level", "appealing_words")
    )


def _pareto_rank(uniform: Column, probability: Column) -> Column:
    """Return the log of the Pareto ranking variable, or null if the inclusion probability is not positive."""
    log_odds = when(probability >= 1, CERTAIN_LOG_ODDS).when(
        probability > 0, log(probability / (1 - probability))
    )
    return log(uniform / (1 - uniform)) - log_odds


def _find_cutoff_ranks(sampling_units: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return the rank of the last sampled document for each source.

    To avoid sorting a whole source, word counts are summed in rank bands of about sqrt(n_documents) documents each,
    and only the band containing the cutoff is sorted.
    """
    rank = _pareto_rank(col("draw"), col("appeal") * col("chance_per_appeal"))
    ranked = (
        lookup_join(sampling_units, quotas, ["key"], "inner")
        .select(
            "key",
            "size",
            "missing",
            rank.alias("rank"),
            floor(rank * sqrt("n_documents") / 4).alias("band"),
        )
        .filter(col("rank").isNotNull())
    )

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("words").over(Window.partitionBy("key").orderBy(order_col)) - col(
            "words"
        )

    bands = (
        ranked.groupBy("key", "missing", "band")
        .agg(F.sum("size").alias("words"), F.max("rank").alias("rank"))
        .withColumn("before", sum_preceding_words("band"))
        .filter(col("before") < col("missing"))
    )
    fits_quota = col("before") + col("words") <= col("missing")
    cutoff_band = lookup_join(
        ranked,
        bands.filter(~fits_quota).select("key", "band", "before"),
        ["key", "band"],
        "inner",
    )
    cutoff_band_sample = (
        cutoff_band.groupBy("key", "missing", "before", "rank")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "middle", col("before") + sum_preceding_words("rank") + col("words") / 2
        )
        .filter(col("middle") < col("missing"))
    )
    sampled = (
        bands.filter(fits_quota)
        .select("key", "rank")
        .unionByName(cutoff_band_sample.select("key", "rank"))
    )
    return sampled.groupBy("key").agg(F.max("rank").alias("last_rank"))
