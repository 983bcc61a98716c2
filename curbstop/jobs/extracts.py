"""Extract jobs for the billing extracts and their components, the device feed and the layer."""

from __future__ import annotations

from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbstop.functions.parsing import parse_number
from curbstop.functions.text import mask_identifier, trim_column
from curbstop.jobs.workspace import Workspace
from curbstop.plans import billing, events, inventory, reports, services
from curbstop.plans.run import SAVED_FEED
from curbstop.schemas import INVENTORY, LAYER, SERVICE
from curbstop.settings import DEFAULTS, Settings
from curbstop.sources import feed, files
from curbstop.sources.csv_files import read_csv
from curbstop.sources.scratch import tidy


def service_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract installed, unpurged meters with address, account, equipment and customer to CSV, sorted by id.

    A meter with several current customers, addresses or accounts has a row for each, so ids are not unique.
    """
    workspace = Workspace(spark, data_dir, settings)
    stages = workspace.stages("services")
    workspace.publish(stages, reports.SAVED_SERVICES)
    return stages.services


def inventory_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the classified inventory of installed, stocked and recently handled meters to CSV.

    A meter is included if it is at a location, in new or used stock, or was installed or removed after
    `settings.event_cutoff`. `data_issue_type` indicates whether its status, location and warehouse are consistent.
    """
    workspace = Workspace(spark, data_dir, settings)
    stages = workspace.stages("inventory")
    workspace.publish(stages, reports.SAVED_INVENTORY)
    return stages.inventory


def inventory_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write one report per inventory class (six for data issues, five informational) and return the counts."""
    workspace = Workspace(spark, data_dir, settings)
    stages = workspace.stages("inventory")
    workspace.publish(stages, *reports.INVENTORY_CLASSES)
    return inventory.count_by_class(stages.inventory)


def device_feed_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Land the feed as headerless CSV files and parse each line's identifiers, install time and position.

    Every line produces a row, including stray headers and truncated lines. Unparseable values become null.
    """
    workspace = Workspace(spark, data_dir, settings)
    path = f"{workspace.run_folder}/{SAVED_FEED}"
    files.archive_existing_output(spark, workspace.run_folder, SAVED_FEED)
    feed.write_feed(workspace.tables["device_feed"], path)
    return feed.read_feed(spark, path)


def layer_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the live layer as a flat, typed table."""
    return Workspace(spark, data_dir, settings).layer.flat()


@tidy
def service_snapshot_reload(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the service extract to CSV and read it back as a replay would."""
    workspace = Workspace(spark, data_dir, settings)
    workspace.publish(workspace.stages("services"), reports.SAVED_SERVICES)
    return read_csv(
        spark, f"{workspace.run_folder}/{reports.SAVED_SERVICES.path}", SERVICE
    )


def inventory_snapshot_reload(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the inventory to CSV and read it back as a replay would."""
    workspace = Workspace(spark, data_dir, settings)
    workspace.publish(workspace.stages(), reports.SAVED_INVENTORY)
    return read_csv(
        spark, f"{workspace.run_folder}/{reports.SAVED_INVENTORY.path}", INVENTORY
    )


def layer_snapshot_reload(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the flattened layer to CSV and read it back as a replay would."""
    workspace = Workspace(spark, data_dir, settings)
    workspace.publish(workspace.stages(), reports.SAVED_LAYER)
    return read_csv(spark, f"{workspace.run_folder}/{reports.SAVED_LAYER.path}", LAYER)


def service_extract_changes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    later: date | None = None,
) -> DataFrame:
    """Preview rows added to and removed from the service extract by `later`, one month ahead by default."""
    as_of = settings.as_of
    later = later or as_of + timedelta(days=monthrange(as_of.year, as_of.month)[1])
    return services.diff_service_extracts(
        Workspace(spark, data_dir, settings).tables, later, settings
    )


def meter_identifiers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each meter row's service id and a masked meter number that is safe to display."""
    meter_df = Workspace(spark, data_dir, settings).tables["meter"]
    masked_number = mask_identifier(col("meter_number")).alias("masked_meter_number")
    return meter_df.select(
        trim_column("meter_number"),
        "location_id",
        billing.meter_service_id(),
        masked_number,
    )


def location_details(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each location's address line, reading cycle, route, jurisdiction and rate class."""
    workspace = Workspace(spark, data_dir, settings)
    return billing.get_location_details(
        *workspace.open("location_address", "location_account")
    )


def meter_descriptions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decode each meter's placement, make and style using the shared code lookup table."""
    workspace = Workspace(spark, data_dir, settings)
    return billing.get_meter_descriptions(
        *workspace.open("meter", "service_point", "code_lookup")
    )


def meter_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each meter's install, manufacture and purchase dates from billing's legacy numeric formats."""
    workspace = Workspace(spark, data_dir, settings)
    return billing.get_meter_dates(
        *workspace.open("meter", "meter_purchase"), settings.purchase_century
    )


def attribute_pivot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot attribute rows into one multiplier, radio and register per meter.

    If an attribute has several values, the lexicographic maximum is used, so '9' is chosen over '10'.
    """
    pivoted_df = billing.pivot_meter_attributes(
        Workspace(spark, data_dir, settings).tables["meter_attribute"]
    )
    return pivoted_df.withColumn("multiplier", parse_number(col("multiplier")))


def agreements_in_force(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the service agreements active on the business date."""
    agreement_df = Workspace(spark, data_dir, settings).tables["agreement"]
    return billing.filter_active_agreements(
        agreement_df, settings.as_of, settings.service_statuses
    )


def latest_event(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each meter's latest install or removal, or both if they tie.

    `event_text` is the raw timestamp. An event with an invalid date, such as 30 February, can still be the latest;
    its `last_event_date` is null.
    """
    meter_event_df = Workspace(spark, data_dir, settings).tables["meter_event"]
    return events.explode_latest_events(
        events.get_latest_event_per_meter(meter_event_df)
    )


def classify_inventory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign an inventory class to every meter row, including historical ones."""
    classified_df = inventory.classify_meters(
        Workspace(spark, data_dir, settings).tables["meter"]
    )
    return classified_df.select(
        trim_column("meter_number"),
        "location_id",
        "meter_status",
        "warehouse_code",
        "data_issue_type",
    )
