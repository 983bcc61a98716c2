"""Diagnostic jobs for data quality issues that the daily run cannot fix and staff or field crews must resolve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbstop.functions.geo import is_point_set
from curbstop.jobs.workspace import Workspace
from curbstop.operators.keys import find_key_conflicts
from curbstop.operators.tables import union_all
from curbstop.plans import diagnostics, map_repairs, matching, repairs, tangles
from curbstop.plans.changes import REQUIRED_FOR_INSERT
from curbstop.plans.cleaning import IDENTIFIERS
from curbstop.plans.services import get_billed_identifiers
from curbstop.schemas import ATTRIBUTES
from curbstop.settings import DEFAULTS, Settings
from curbstop.sources.scratch import tidy

ONE_METRE_FT = 3.2808


def unmapped_service_reasons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each billed service missing from the map, report whether today's run inserts it or why it is excluded.

    `reason` is the first that applies: the cleaning step that drops the service (duplicate_service_id,
    missing_identifier, duplicate_radio, duplicate_register); no_device or half_match; rejected if it lacks a
    location, cycle or sequence; otherwise added_without_position or added.
    """
    required_columns = ["service_id", *IDENTIFIERS, *REQUIRED_FOR_INSERT]
    stages = Workspace(spark, data_dir, settings).stages(
        "services", "clean_devices", service_columns=required_columns
    )
    return diagnostics.unmapped_service_reasons(
        stages.flagged_billing, stages.clean_devices, stages.layer
    )


def duplicate_service_causes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the columns with conflicting values for each duplicate service id in the billing extract."""
    services_df = Workspace(spark, data_dir, settings).stages().services
    return find_key_conflicts(
        services_df.filter(col("service_id").isNotNull()),
        "service_id",
        [*ATTRIBUTES, "cycle_route"],
    )


@tidy
def device_orphan_causes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each orphan device by the reason it has no matching service.

    `cause` is the first that applies: quarantined_service (a billed service has the radio or register but did not
    pass cleaning), unknown (no meter ever had either), purged, not_installed, other. `n_meters` counts the meters
    that ever had either identifier.
    """
    workspace = Workspace(spark, data_dir, settings)
    orphans_df = matching.find_device_orphans(workspace.mismatches())
    meter_tables = workspace.open("meter", "meter_attribute")
    return diagnostics.device_orphan_causes(
        orphans_df, get_billed_identifiers(*meter_tables), *meter_tables
    )


def match_rate_by_route(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute match rates between billing, devices and the map for each reading route."""
    stages = Workspace(spark, data_dir, settings).stages()
    return diagnostics.match_rate_by_route(stages.matched_services, stages.clean_layer)


def position_drift(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    beyond_ft: float = 100.0,
) -> DataFrame:
    """Find mapped meters more than `beyond_ft` from their device's position. A run never moves these points.

    `device_suspect` flags devices outside the service area, where the device position is probably the incorrect
    one.
    """
    distances_df = diagnostics.point_distances(
        Workspace(spark, data_dir, settings).stages().comparison, settings
    )
    return distances_df.filter(col("distance_ft") > beyond_ft).drop("cycle")


def unplaced_layer_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find active layer rows without a valid point and report whether the feed can backfill it.

    `remedy` is backfill if the next run will set the point; otherwise not_in_billing, no_device or
    device_has_no_position.
    """
    workspace = Workspace(spark, data_dir, settings)
    stages = workspace.stages(
        service_ids=workspace.layer.flat().filter(~is_point_set("x", "y"))
    )
    return diagnostics.unplaced_layer_points(
        stages.clean_layer, stages.matched_services
    )


@tidy
def nearest_orphan_device(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    within_ft: float = 100.0,
) -> DataFrame:
    """Find the nearest orphan device for each mapped service that has no device.

    A match often indicates an exchange that billing did not record. `n_candidates` counts all orphan devices within
    `within_ft`; a higher count makes the nearest match less reliable.
    """
    workspace = Workspace(spark, data_dir, settings)
    mismatches_df = workspace.mismatches()
    services_df = matching.find_billing_orphans(mismatches_df)
    devices_df = matching.find_device_orphans(mismatches_df)
    return diagnostics.nearest_orphan_device(
        services_df, devices_df, workspace.stages().clean_layer, within_ft
    )


@tidy
def near_miss_identifiers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fuzzy-match unmatched services to orphan devices whose radio or register differs by a typo."""
    mismatches_df = Workspace(spark, data_dir, settings).mismatches()
    return diagnostics.near_misses(
        matching.find_billing_orphans(mismatches_df).select("service_id", *IDENTIFIERS),
        matching.find_device_orphans(mismatches_df).select(
            "device_radio", "device_register"
        ),
    )


@tidy
def identifier_conflict_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group conflicting radios and registers across billing and the feed into connected components.

    Each billing row and feed line is an edge between its radio and its register. Components with just one radio and
    one register are excluded. Each group is identified by its minimum radio.
    """
    workspace = Workspace(spark, data_dir, settings)
    billed_df = get_billed_identifiers(*workspace.open("meter", "meter_attribute"))
    return tangles.find_identifier_conflict_groups(
        union_all([billed_df, workspace.stages().devices])
    )


@tidy
def radio_swap_chains(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find chains and cycles of services assigned each other's radios through swaps or off-by-one data entry.

    Each service has an edge to the service whose register is reported with its radio. `hops` is the distance from
    the head of the chain, whose register is the `chain_id`. The head of a cycle is its minimum register.
    """
    return tangles.find_radio_swap_chains(
        Workspace(spark, data_dir, settings).mismatches()
    )


def stacked_point_groups(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    within_ft: float = ONE_METRE_FT,
) -> DataFrame:
    """Cluster nearly coincident map points, which can hide duplicates and unsurveyed meters.

    A cluster is a connected component of active rows, with edges between points at most `within_ft` apart. It is
    identified by its minimum object id.
    """
    return tangles.cluster_nearby_points(
        Workspace(spark, data_dir, settings).layer.flat(), within_ft
    )


@tidy
def identifier_repair_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the fewest radio and register corrections that let quarantined and half-matched services match a device.

    Each row sets one `field` of one service to `new_value`: a device's identifier, or null where the old value
    belongs to another service. Ambiguous cases are excluded.
    """
    stages = Workspace(spark, data_dir, settings).stages(
        "services", "clean_devices", service_columns=repairs.EVIDENCE_COLUMNS
    )
    return repairs.build_repair_plan(stages.services, stages.clean_devices)


def layer_id_recovery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Propose a service for each layer row with a missing or altered id, before a run retires and reinserts it.

    `evidence` lists what the row and the proposed service match on: place, meter_number, radio, register.
    """
    workspace = Workspace(spark, data_dir, settings)
    billed_df = get_billed_identifiers(*workspace.open("meter", "meter_attribute"))
    return map_repairs.recover_service_ids(workspace.layer.flat(), billed_df)


@tidy
def layer_duplicate_resolution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend which row to keep for each service duplicated in the layer. Runs never modify these rows."""
    workspace = Workspace(spark, data_dir, settings)
    quarantined_df = workspace.stages("layer_quarantine").layer_quarantine
    return map_repairs.resolve_layer_duplicates(
        quarantined_df, workspace.stages(service_ids=quarantined_df).services
    )


def position_repairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify suspect positions and correct those caused by swapped coordinates or a missing sign.

    `fault` is swapped, longitude_sign or latitude_sign for repairable positions; otherwise outside_area or
    missing.
    """
    return map_repairs.repair_positions(
        Workspace(spark, data_dir, settings).stages().suspect_devices, settings.area
    )
