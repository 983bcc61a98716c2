"""Streaming jobs for meter events, which may be late, out of order or duplicated."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from curbstop.plans.events import (
    INSTALL,
    REMOVE,
    get_installs_and_removals,
    explode_latest_events,
    get_latest_event_per_meter,
)
from curbstop.streaming.job import StreamJob, deduplicate_stream, build_upsert_job
from curbstop.streaming.keyed_table import KeyedTable

_DAILY_COUNTS_SCHEMA = "event_date date, n_installs bigint, n_removals bigint"
_DAILY_COUNTS = {"n_installs": INSTALL, "n_removals": REMOVE}


def latest_events(meter_events: DataFrame, folder: str) -> StreamJob:
    """Maintain the latest install or removal per meter. Each meter is one row, so an upsert replaces earlier events."""
    job = build_upsert_job(
        get_latest_event_per_meter(meter_events), folder, "meter_number"
    )
    return replace(job, result=lambda: explode_latest_events(job.result()))


def daily_installs(meter_events: DataFrame, folder: str) -> StreamJob:
    """Maintain daily counts of distinct installs and removals, updating past dates as late events arrive."""
    spark = meter_events.sparkSession
    counts_table = KeyedTable(
        spark, f"{folder}/result", _DAILY_COUNTS_SCHEMA, ["event_date"]
    )

    def upsert_daily_counts(new_events: DataFrame, batch_id: int) -> None:
        indicators = (
            (col("work") == work_type).cast("bigint").alias(name)
            for name, work_type in _DAILY_COUNTS.items()
        )
        increments = new_events.select(
            "event_date", *indicators, lit(True).alias("touched")
        )
        totals = (
            increments.unionByName(counts_table.read(), allowMissingColumns=True)
            .groupBy("event_date")
            .agg(
                *(F.sum(name).alias(name) for name in _DAILY_COUNTS),
                bool_or("touched").alias("touched"),
            )
        )
        counts_table.upsert(totals.filter("touched").drop("touched"), batch_id)

    dated_events = get_installs_and_removals(meter_events).filter(
        col("event_date").isNotNull()
    )
    new_events = deduplicate_stream(
        dated_events.select("meter_number", "work", "event_date", "time_packed")
    )
    return StreamJob(
        spark,
        folder,
        new_events.writeStream.outputMode("update").foreachBatch(upsert_daily_counts),
        counts_table.read,
    )
