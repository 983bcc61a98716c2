"""Jobs that check each source for missing and duplicate keys and validate device positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbstop.jobs.workspace import Workspace
from curbstop.plans import reports
from curbstop.settings import DEFAULTS, Settings
from curbstop.sources.scratch import tidy


@tidy
def clean_billing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return services with a unique id and a populated, unique radio and register, and report the rest."""
    workspace = Workspace(spark, data_dir, settings)
    run = workspace.stages("services", "flagged_billing")
    counts = workspace.publish(run, reports.BILLING_QUARANTINE, reports.CLEAN_BILLING)
    workspace.record("clean_billing", reports.build_counts_table(spark, counts))
    return run.clean_billing


@tidy
def billing_quarantine(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return services with a duplicate id or a missing or duplicate radio or register, one row per reason."""
    workspace = Workspace(spark, data_dir, settings)
    run = workspace.stages("services", "billing_quarantine")
    workspace.publish(run, reports.BILLING_QUARANTINE)
    return run.billing_quarantine


@tidy
def clean_devices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return devices with a populated, unique radio and register, including projected points, and report the rest."""
    workspace = Workspace(spark, data_dir, settings)
    run = workspace.stages("devices", "flagged_devices")
    counts = workspace.publish(
        run, reports.SUSPECT_POSITIONS, reports.DEVICE_QUARANTINE, reports.CLEAN_DEVICES
    )
    workspace.record("clean_devices", reports.build_counts_table(spark, counts))
    return run.clean_devices


@tidy
def device_quarantine(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return feed rows with a missing or duplicate radio or register, one row per reason."""
    workspace = Workspace(spark, data_dir, settings)
    run = workspace.stages("devices", "device_quarantine")
    workspace.publish(run, reports.DEVICE_QUARANTINE)
    return run.device_quarantine


def clean_layer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return layer rows uniquely identified by their service id, and report the rest."""
    workspace = Workspace(spark, data_dir, settings)
    run = workspace.stages("flagged_layer")
    counts = workspace.publish(run, reports.LAYER_QUARANTINE, reports.CLEAN_LAYER)
    workspace.record("clean_layer", reports.build_counts_table(spark, counts))
    return run.clean_layer


def layer_quarantine(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return layer rows with a missing or duplicate service id. Runs never modify these rows."""
    workspace = Workspace(spark, data_dir, settings)
    run = workspace.stages("layer_quarantine")
    workspace.publish(run, reports.LAYER_QUARANTINE)
    return run.layer_quarantine


def suspect_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return feed rows whose position is missing or outside the service area. Other jobs do not filter them out."""
    workspace = Workspace(spark, data_dir, settings)
    run = workspace.stages("suspect_devices")
    workspace.publish(run, reports.SUSPECT_POSITIONS)
    return run.suspect_devices


def reproject_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all feed rows with their positions reprojected to the layer's planar coordinates, in feet."""
    return Workspace(spark, data_dir, settings).stages().devices
