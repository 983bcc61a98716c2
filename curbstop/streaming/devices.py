"""Streaming jobs for device feed lines (`line_no`, `line`)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from curbstop.operators.joins import lookup_join
from curbstop.plans import matching
from curbstop.plans.cleaning import (
    IDENTIFIERS,
    unpivot_identifiers,
    has_suspect_position,
    with_projected_coordinates,
)
from curbstop.settings import DEFAULTS, Settings
from curbstop.sources import files
from curbstop.sources.feed import MESSAGE, parse_lines
from curbstop.sources.versions import replace_partition
from curbstop.streaming.job import StreamJob, build_append_job, build_upsert_job

_HAS_IDENTIFIERS = "radio is not null and register is not null"
_JOIN_KEYS = ["kind", "identifier"]
_MATCHED_LINE_SCHEMA = "line_no bigint, radio string, register string, outcome string, radio_service_id string, register_service_id string"


def ingest(lines: DataFrame, folder: str, settings: Settings = DEFAULTS) -> StreamJob:
    """Parse, validate and reproject each line, then append it to the accepted or quarantine partition."""
    validation_columns = {
        "suspect": has_suspect_position(settings),
        "destination": when(expr(_HAS_IDENTIFIERS), "accepted").otherwise("quarantine"),
    }
    return build_append_job(
        with_projected_coordinates(parse_lines(lines), settings).withColumns(
            validation_columns
        ),
        folder,
        "destination",
    )


def newest_messages(lines: DataFrame, folder: str) -> StreamJob:
    """Maintain the latest message per radio. Null message times sort oldest; ties go to the highest line number."""
    latest = F.max(
        struct("message_time", "line_no", "register", "longitude", "latitude")
    )
    output_columns = (
        latest[name].alias(name)
        for name in ("line_no", "message_time", "register", "longitude", "latitude")
    )
    messages = parse_lines(lines, MESSAGE).filter(col("radio").isNotNull())
    return build_upsert_job(
        messages.groupBy("radio").agg(*output_columns, count(lit(1)).alias("n_lines")),
        folder,
        "radio",
    )


def repeated_identifiers(lines: DataFrame, folder: str) -> StreamJob:
    """Track duplicate radios and registers among the lines that have both identifiers."""
    identifier_counts = (
        unpivot_identifiers(parse_lines(lines).filter(_HAS_IDENTIFIERS), "line_no")
        .groupBy("kind", "identifier")
        .agg(
            count(lit(1)).alias("n_lines"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
    )
    return build_upsert_job(
        identifier_counts.filter(col("n_lines") > 1), folder, "kind", "identifier"
    )


def build_identifier_lookup(clean_billing: DataFrame) -> DataFrame:
    """Build a cached lookup of clean services by radio and register, partitioned and sorted by the join keys.

    Unpersist it after use.
    """
    lookup_df = unpivot_identifiers(
        clean_billing.withColumn("holder", struct("service_id", "radio")), "holder"
    )
    n_partitions = int(
        clean_billing.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        lookup_df.repartition(n_partitions, *_JOIN_KEYS)
        .sortWithinPartitions(*_JOIN_KEYS)
        .persist()
    )


def match_with_billing(lines: DataFrame, folder: str, holders: DataFrame) -> StreamJob:
    """Match each line that has both identifiers to billing services by radio and register, and append the results.

    `holders` is the lookup table returned by `build_identifier_lookup`.
    """
    spark = lines.sparkSession
    path = f"{folder}/result"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        replace_partition(
            match_feed_lines(batch_df, holders), path, f"batch={batch_id}"
        )

    files.make_folder(spark, path)
    complete_lines = (
        parse_lines(lines).filter(_HAS_IDENTIFIERS).select("line_no", *IDENTIFIERS)
    )
    writer = complete_lines.writeStream.foreachBatch(write_batch)
    return StreamJob(
        spark,
        folder,
        writer,
        lambda: spark.read.schema(_MATCHED_LINE_SCHEMA).parquet(path).drop("batch"),
    )


def match_feed_lines(lines: DataFrame, holders: DataFrame) -> DataFrame:
    """Look up the services for each line's radio and register, and classify the match.

    Only distinct identifiers are joined to the pre-partitioned lookup, which avoids key skew and a lookup shuffle.
    """
    matches = unpivot_identifiers(lines).distinct().join(holders, _JOIN_KEYS)
    for kind in IDENTIFIERS:
        lookup_df = (
            matches.filter(col("kind") == kind)
            .select("identifier", "holder")
            .toDF(kind, f"by_{kind}")
        )
        lines = lookup_join(lines, lookup_df, [kind])
    by_radio = col("by_radio")
    by_register = col("by_register")
    outcome = (
        when(by_radio == by_register, matching.EXACT)
        .when(by_radio != by_register, "crossed")
        .when(by_register.isNotNull(), matching.WRONG_RADIO)
        .when(by_radio.isNotNull(), matching.WRONG_REGISTER)
        .otherwise("unmatched")
    )
    service_ids = (
        col(f"by_{kind}.service_id").alias(f"{kind}_service_id") for kind in IDENTIFIERS
    )
    return lines.select("line_no", *IDENTIFIERS, outcome.alias("outcome"), *service_ids)
