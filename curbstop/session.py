"""Spark session configuration."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# By default, AQE leaves a skewed join key in one task if splitting it would add a downstream shuffle.
# Billing has catch-all keys, so splitting is always worthwhile, and at lower thresholds.
SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

SESSION_SETTINGS = {
    **SKEW_SETTINGS,
    # Beyond 2000 shuffle partitions Spark reports only average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "3",
    "spark.ui.enabled": "false",
    # Prefer a shuffled hash join to a sort-merge join when all build-side partitions are within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A full run compiles several hundred classes; the default codegen cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Compressed source bytes per shuffle partition, and the range of partition counts that a cluster handles well.
SOURCE_BYTES_PER_PARTITION = 64 * 2**20
MIN_CLUSTER_PARTITIONS = 200
MAX_PARTITIONS = 200_000

_TEMPORARY_DEFAULTS = threading.Lock()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("curbstop").config(
        map={**SESSION_SETTINGS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shuffle_sizing(spark: SparkSession, source_bytes: int = 0) -> dict[str, str]:
    """Return a shuffle partition config that uses every core and keeps each partition of the input within memory."""
    # With dynamic allocation, a cluster has very few cores when a job starts.
    min_partitions = max(
        spark.sparkContext.defaultParallelism,
        1 if is_local(spark) else MIN_CLUSTER_PARTITIONS,
    )
    target_partitions = min(source_bytes // SOURCE_BYTES_PER_PARTITION, MAX_PARTITIONS)
    return {"spark.sql.shuffle.partitions": str(max(min_partitions, target_partitions))}


def set_defaults(spark: SparkSession, options: Mapping[str, str]) -> list[str]:
    """Apply the options not already set on the session and return their keys."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Apply `set_defaults` for the duration of a `with` block. A lock serializes concurrent callers."""
    with _TEMPORARY_DEFAULTS:
        applied_keys = set_defaults(spark, options)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)
