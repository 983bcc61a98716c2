"""Installs and removals in the meter event history.

The history is the largest table and is heavily skewed toward one catch-all meter number, so these
transformations avoid processing all of a meter's events in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    explode,
    greatest,
    isnotnull,
    rtrim,
    substring_index,
    when,
    year,
)

from curbstop.functions.dates import (
    is_plain_seconds,
    format_packed_time,
    parse_split_date,
    decode_split_year,
)
from curbstop.functions.parsing import parse_time
from curbstop.functions.text import matches_code, unpadded, zero_pad
from curbstop.operators.sequences import with_next_row

INSTALL = "INSTALL"
REMOVE = "REMOVE"

# The event_type codes for installs and removals. The other types are readings and tests.
EVENT_CODES = {INSTALL: "S", REMOVE: "O"}


def get_installs_and_removals(meter_event: DataFrame) -> DataFrame:
    """Return the installs and removals with a populated date and time, even if the timestamp is invalid.

    `event_text` is the timestamp as recorded. Events are ranked by `rank_text`, which appends the type code so that an
    install ranks above a removal in the same second. Times recorded as plain seconds get no code and can tie.
    """
    event_code = rtrim("event_type")
    packed_time = col("time_packed")
    month, day = col("event_mm"), col("event_dd")
    has_timestamp = (
        (col("event_cc") >= 0)
        & (col("event_yy") >= 0)
        & month.between(1, 12)
        & (day > 0)
        & (packed_time >= 0)
    )
    date_text = concat_ws(
        "-", decode_split_year("event"), zero_pad(month, 2), zero_pad(day, 2)
    )
    events = meter_event.filter(
        matches_code("event_type", EVENT_CODES.values())
        & isnotnull("meter_number")
        & has_timestamp
    )
    return events.withColumn(
        "event_text", concat_ws(" ", date_text, format_packed_time(packed_time))
    ).select(
        unpadded("meter_number"),
        when(event_code == EVENT_CODES[INSTALL], INSTALL)
        .otherwise(REMOVE)
        .alias("work"),
        "event_text",
        concat_ws(
            " ", "event_text", when(~is_plain_seconds(packed_time), event_code)
        ).alias("rank_text"),
        parse_split_date("event").alias("event_date"),
        "time_packed",
    )


def get_latest_event_per_meter(meter_event: DataFrame) -> DataFrame:
    """Return one row per meter with its latest `event_text` and `last_event_types` (both types if they tie).

    This uses a plain aggregation, so it supports both streaming and batch DataFrames.
    """
    sort_key = col("rank_text")
    event_type = col("work")
    latest_by_type = (
        get_installs_and_removals(meter_event)
        .groupBy("meter_number")
        .agg(
            *(
                F.max(when(event_type == kind, sort_key)).alias(kind)
                for kind in EVENT_CODES
            )
        )
    )
    max_sort_key = greatest(*EVENT_CODES)
    latest_types = array_compact(
        array(*(when(col(kind) == max_sort_key, kind) for kind in EVENT_CODES))
    )
    return latest_by_type.select(
        "meter_number",
        latest_types.alias("last_event_types"),
        substring_index(max_sort_key, " ", 2).alias("event_text"),
    )


def explode_latest_events(latest_events: DataFrame) -> DataFrame:
    """Explode the output of `get_latest_event_per_meter` to one row per event type.

    An invalid timestamp can rank as the latest, in which case `last_event_date` is null.
    """
    return latest_events.select(
        "meter_number",
        explode("last_event_types").alias("last_event_type"),
        "event_text",
        parse_time(col("event_text")).alias("last_event_date"),
    )


def build_install_periods(meter_event: DataFrame) -> DataFrame:
    """Return one period per install with a valid timestamp, ending at the meter's next event.

    Within the same second, removals sort before installs.
    """
    events = (
        get_installs_and_removals(meter_event)
        .select(
            "meter_number", "event_text", (col("work") == INSTALL).alias("installs")
        )
        .distinct()
        .select("meter_number", parse_time(col("event_text")).alias("at"), "installs")
        .filter(col("at").isNotNull())
    )
    month_bucket = year("at") * 12 + F.month("at")
    ended_by = when(col("next.installs"), INSTALL).when(~col("next.installs"), REMOVE)
    return (
        with_next_row(events, "meter_number", ["at", "installs"], month_bucket)
        .filter("installs")
        .select(
            "meter_number",
            col("at").alias("installed_at"),
            col("next.at").alias("ended_at"),
            ended_by.alias("ended_by"),
        )
    )
