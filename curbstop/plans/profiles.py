"""Low-cost approximate profiling for checking the inputs before a run.

Each source is scanned once into fixed-size sketches. Only the sketches are shuffled, never the keys, so hot keys
cause no skew. Sketches are merged in two stages so that no task receives one from every partition of a large table.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    first,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)

from curbstop.functions.text import empty_to_null
from curbstop.operators.tables import explode_records, union_all, union_labelled

# Sketches of 2 ** 14 entries have a standard error below 1 percent.
SKETCH_BITS = 14

# Tracking TRACKED_PER_SHARE / share items keeps a frequent-items sketch's error below a tenth of that share.
TRACKED_PER_SHARE = 30

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000

PARTITIONS_PER_MERGE = 1024


def profile_key_columns(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, missing (null or empty) and approximate distinct non-missing counts per source and string column."""

    def build_profile_record(source: str, field: str) -> dict[str, Column | str]:
        n_rows, n_values = (
            coalesce(F.sum(name), lit(0)) for name in ("_n_rows", f"{field}.n_values")
        )
        return {
            "source": source,
            "field": field,
            "n_rows": n_rows,
            "n_missing": n_rows - n_values,
            "approx_distinct": hll_sketch_estimate(hll_union_agg(f"{field}.sketch")),
        }

    def build_sketch(field: str) -> Column:
        value = empty_to_null(col(field))
        sketch = hll_sketch_agg(value, SKETCH_BITS)
        return struct(count(value).alias("n_values"), sketch.alias("sketch")).alias(
            field
        )

    return union_all(
        _group_by_partition_batch(df)
        .agg(count(lit(1)).alias("_n_rows"), *map(build_sketch, df.columns))
        .agg(explode_records(build_profile_record(name, field) for field in df.columns))
        for name, df in sources.items()
    )


def estimate_source_overlap(
    sources: Mapping[str, DataFrame], kinds: tuple[str, ...]
) -> DataFrame:
    """Estimate union and intersection cardinality per kind for each pair of (`kind`, `identifier`) sources."""
    identifier = empty_to_null(col("identifier"))
    identifier_by_kind = {kind: when(col("kind") == kind, identifier) for kind in kinds}
    partial_aggs = [
        theta_sketch_agg(value, SKETCH_BITS).alias(kind)
        for kind, value in identifier_by_kind.items()
    ]
    merge_aggs = [theta_union_agg(kind, SKETCH_BITS).alias(kind) for kind in kinds]
    source_sketches = {
        name: _group_by_partition_batch(df).agg(*partial_aggs).agg(*merge_aggs)
        for name, df in sources.items()
    }
    sketches = union_labelled("source", source_sketches)

    def build_overlap_record(
        kind: str, source_a: str, source_b: str
    ) -> dict[str, Column | str]:
        a, b = (
            first(when(col("source") == name, col(kind)), ignorenulls=True)
            for name in (source_a, source_b)
        )
        union = theta_sketch_estimate(theta_union(a, b, SKETCH_BITS))
        intersection = least(theta_sketch_estimate(theta_intersection(a, b)), union)
        return {
            "kind": kind,
            "source_a": source_a,
            "source_b": source_b,
            "approx_union": union,
            "approx_shared": intersection,
        }

    return sketches.agg(
        explode_records(
            build_overlap_record(kind, *pair)
            for kind in kinds
            for pair in combinations(sources, 2)
        )
    )


def find_hot_keys(df: DataFrame, min_share: float) -> DataFrame:
    """Return identifiers that make up roughly `min_share` or more of their field, given (`field`, `identifier`) rows.

    The threshold is 25% below `min_share`, a margin larger than the sketch error, so every identifier that reaches
    `min_share` is reported and none below half of it is.
    """
    threshold = 0.75 * min_share
    max_items_tracked = lit(round(TRACKED_PER_SHARE / min_share))
    sketch = call_function(
        "approx_top_k_accumulate", col("identifier"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_k = call_function(
        "approx_top_k_estimate", merged_sketch, lit(round(2 / min_share))
    )
    return (
        _group_by_partition_batch(df.filter(col("identifier") != ""), "field")
        .agg(count(lit(1)).alias("n_values"), sketch.alias("sketch"))
        .groupBy("field")
        .agg(F.sum("n_values").alias("n_values"), top_k.alias("most"))
        .select("field", "n_values", inline("most").alias("identifier", "approx_count"))
        .filter(col("approx_count") >= col("n_values") * threshold)
        .select("field", "identifier", "n_values", "approx_count")
    )


def compute_drift_quantiles(distances: DataFrame) -> DataFrame:
    """Return the service count and approximate p50, p90 and p99 of `distance_ft` per reading cycle."""
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        "distance_ft", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return distances.groupBy("cycle").agg(
        count(lit(1)).alias("n_services"),
        *(
            quantiles[index].alias(f"p{percent}_ft")
            for index, percent in enumerate(percents)
        ),
    )


def _group_by_partition_batch(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn(
        "_splits", floor(spark_partition_id() / PARTITIONS_PER_MERGE)
    ).groupBy("_splits", *keys)
