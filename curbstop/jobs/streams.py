"""Jobs that run a stream until it catches up with the feed or event history, then return its stored output.

Progress is checkpointed under the output folder and tracked by delivered rows, never by date. A later call therefore
processes exactly the rows added since, in several batches. To run a job continuously, start it from
`curbstop.streaming`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from curbstop.jobs.workspace import Workspace
from curbstop.plans.cleaning import IDENTIFIERS
from curbstop.schemas import SOURCE_TABLES
from curbstop.settings import DEFAULTS, Settings
from curbstop.streaming import devices, events, layer
from curbstop.streaming.inbox import Inbox
from curbstop.streaming.job import StreamJob

FEED_TABLE = "device_feed"
EVENTS_TABLE = "meter_event"

# Arrival order column for each table. Events have none, and their jobs do not depend on order.
ARRIVAL_ORDER = {FEED_TABLE: "line_no", EVENTS_TABLE: None}

JobFactory = Callable[[DataFrame, str], StreamJob]


def stream_device_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse, audit and reproject incoming feed lines, quarantining those without identifiers."""
    workspace = Workspace(spark, data_dir, settings)
    return _load(
        workspace,
        FEED_TABLE,
        "device_ingest",
        partial(devices.ingest, settings=settings),
    )


def stream_device_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain a table of the latest message per radio, handling late and resent feed lines."""
    return _load(
        Workspace(spark, data_dir, settings),
        FEED_TABLE,
        "device_state",
        devices.newest_messages,
    )


def stream_duplicate_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag duplicate radios and registers on arrival, before the daily run quarantines their devices."""
    return _load(
        Workspace(spark, data_dir, settings),
        FEED_TABLE,
        "duplicate_keys",
        devices.repeated_identifiers,
    )


def stream_device_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each incoming feed line against the day's clean services.

    `outcome` is exact, wrong_radio, wrong_register, unmatched, or crossed if the radio and register match different
    services.
    """
    workspace = Workspace(spark, data_dir, settings)
    stages = workspace.stages(
        "clean_billing", service_columns=["service_id", *IDENTIFIERS]
    )
    lookup_df = devices.build_identifier_lookup(stages.clean_billing)
    try:
        return _load(
            workspace,
            FEED_TABLE,
            "device_match",
            partial(devices.match_with_billing, holders=lookup_df),
        )
    finally:
        lookup_df.unpersist()
        stages.scratch.clear()


def stream_point_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill missing layer points from incoming device positions without overwriting valid points."""
    workspace = Workspace(spark, data_dir, settings)
    job_factory = partial(
        layer.backfill_points, layer=workspace.layer, settings=settings
    )
    return _load(workspace, FEED_TABLE, "point_backfill", job_factory, in_order=True)


def stream_latest_event(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update each meter's latest install or removal without rescanning the history."""
    return _load(
        Workspace(spark, data_dir, settings),
        EVENTS_TABLE,
        "latest_event",
        events.latest_events,
    )


def stream_daily_installs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count installs and removals per day, including late-arriving events and ignoring duplicates."""
    return _load(
        Workspace(spark, data_dir, settings),
        EVENTS_TABLE,
        "daily_installs",
        events.daily_installs,
    )


def _load(
    workspace: Workspace,
    table: str,
    name: str,
    job_factory: JobFactory,
    in_order: bool = False,
) -> DataFrame:
    inbox = Inbox(
        workspace.spark, f"{workspace.root}/inbox/{table}", SOURCE_TABLES[table]
    )
    job = job_factory(inbox.stream(in_order), workspace.stream_folder(name))
    return inbox.load(job, workspace.tables.path(table), ARRIVAL_ORDER[table])
