"""Jobs for the individual steps from matching to merging. Each can be run and verified independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from curbstop.jobs.workspace import Workspace
from curbstop.plans import changes, matching, reports
from curbstop.plans.run import apply_changes
from curbstop.plans.services import get_billed_service_ids
from curbstop.plans.stages import Stages
from curbstop.settings import DEFAULTS, Settings
from curbstop.sources.scratch import tidy


@tidy
def reconcile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match clean services with clean devices, returning exact matches, partial matches and orphans on both sides.

    `outcome` is exact if both radio and register match, wrong_radio if only the register matches, wrong_register if
    only the radio matches, and billing_orphan or device_orphan if neither matches any row on the other side.
    """
    workspace = Workspace(spark, data_dir, settings)
    run = workspace.stages("radio_pairs", "mismatches")
    workspace.publish(run, *reports.RECONCILIATION)
    outcomes = run.exact_matches.withColumn("outcome", lit(matching.EXACT)).unionByName(
        run.mismatches
    )
    service_cols = ("service_id", "meter_number", "radio", "register")
    return outcomes.select(
        "outcome",
        *service_cols,
        "device_radio",
        "device_register",
        "device_install_date",
        "x",
        "y",
    )


def match_exact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join clean services to clean devices on radio and register, keeping all columns from both sides."""
    return Workspace(spark, data_dir, settings).stages().exact_matches


@tidy
def half_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find partial matches where billing has the wrong radio or register, keeping all columns from both sides."""
    return matching.find_partial_matches(
        Workspace(spark, data_dir, settings).stages("loose_ends").mismatches
    )


@tidy
def billing_orphans(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find clean services with no matching device, including the address and customer for a field visit."""
    return matching.find_billing_orphans(
        Workspace(spark, data_dir, settings).stages("loose_ends").mismatches
    )


@tidy
def device_orphans(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find clean devices with no matching clean service, including their positions."""
    return matching.find_device_orphans(
        Workspace(spark, data_dir, settings).mismatches()
    )


def match_left(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left join billed services, including quarantined ones, to devices, returning one row per service id.

    Deduplication keeps the row that sorts first for each id, so the result does not depend on input order.
    """
    workspace = Workspace(spark, data_dir, settings)
    run = workspace.stages("matched_services")
    workspace.publish(run, reports.MATCHED_SERVICES)
    return run.matched_services.drop("has_device")


def layer_differences(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each mapped service with billing, returning its changed fields, new status and any candidate point.

    In addition to column names, `changed_fields` can contain missing_coordinates (the device can supply a point) and
    status (a removed service was reactivated). It is null if there are no differences.
    """
    workspace = Workspace(spark, data_dir, settings)
    run = workspace.stages("comparison")
    workspace.publish(run, reports.LAYER_DIFFERENCES, reports.CHANGED_ROWS)
    return run.comparison.select(
        "service_id", "object_id", "changed_fields", "new_status", "new_x", "new_y"
    )


@tidy
def plan_adds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Plan inserts for cleanly matched services that are missing from the layer.

    Ids already in the layer are skipped, even if they are duplicated or soft-deleted there.
    """
    workspace = Workspace(spark, data_dir, settings)
    run = workspace.stages("add_candidates")
    workspace.publish(
        run, reports.ADDS, reports.ADD_CANDIDATES, reports.ADDS_WITHOUT_COORDINATES
    )
    return run.adds


def plan_updates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Plan updates for mapped services that differ from billing, lack coordinates or were reactivated."""
    workspace = Workspace(spark, data_dir, settings)
    run = workspace.stages("updates")
    workspace.publish(run, reports.UPDATES)
    return run.updates


def plan_removes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Plan soft deletes for layer rows whose service is no longer in billing."""
    workspace = Workspace(spark, data_dir, settings)
    run = _build_removal_stages(workspace, "absent")
    workspace.publish(run, reports.REMOVES, reports.ABSENT_FROM_BILLING)
    return run.removes


def missing_in_billing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find clean layer rows whose service is missing from billing, including rows already soft-deleted."""
    return _build_removal_stages(Workspace(spark, data_dir, settings)).absent


def rejected_adds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find planned inserts that the layer will reject until billing provides a location, cycle and sequence."""
    return (
        Workspace(spark, data_dir, settings)
        .stages()
        .adds.filter(changes.is_missing_required_value())
    )


def apply_inserts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append the planned inserts, then save and return the layer. Rejected rows are stored separately."""
    workspace = Workspace(spark, data_dir, settings)
    return _apply_layer_changes(
        workspace, workspace.stages("adds"), changes.ADD, "adds", workspace.run_folder
    )


def apply_updates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the planned updates on service id, then save and return the layer."""
    workspace = Workspace(spark, data_dir, settings)
    return _apply_layer_changes(
        workspace, workspace.stages("updates"), changes.UPDATE, "updates"
    )


def apply_soft_deletes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Mark retired services as removed, then save and return the layer. No rows are physically deleted."""
    workspace = Workspace(spark, data_dir, settings)
    return _apply_layer_changes(
        workspace,
        _build_removal_stages(workspace, "removes"),
        changes.REMOVE,
        "removes",
    )


@tidy
def layer_change_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Log the old and new value of each layer field that the day's plan overwrites. Reruns replace that day's rows.

    Applied runs write this log themselves. After an applied run, this job returns the logged changes plus any that
    are still pending.
    """
    workspace = Workspace(spark, data_dir, settings)
    plan = changes.change_set(
        update=workspace.stages("updates").updates,
        remove=_build_removal_stages(workspace).removes,
    )
    return workspace.layer.log.preview(
        changes.build_change_log(workspace.layer.flat(), plan), settings.as_of
    )


def _apply_layer_changes(
    workspace: Workspace,
    run: Stages,
    action: str,
    stage: str,
    run_folder: str | None = None,
) -> DataFrame:
    with run.scratch:
        plan = changes.change_set(**{action: run[stage]})
        apply_changes(
            workspace.layer, plan, run_folder, workspace.settings.as_of, action
        )
    return workspace.layer.flat()


def _build_removal_stages(workspace: Workspace, *stored: str) -> Stages:
    """Build the removal stages. They only need the billed service ids, so the service extract's joins are skipped."""
    inputs = {
        "services": get_billed_service_ids(workspace.tables["meter"]),
        "layer": workspace.layer.flat(),
    }
    return Stages(inputs, workspace.settings, stored)
