"""The daily run: extract or replay, clean, reconcile, plan, report and apply."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbstop.concurrency import LazyCache, run_concurrently
from curbstop.operators.sieve import should_use_bloom_filter, may_match
from curbstop.operators.tables import union_labelled
from curbstop.plans import changes, reports
from curbstop.plans.inventory import build_inventory_extract
from curbstop.plans.services import build_service_extract
from curbstop.plans.stages import Stages
from curbstop.schemas import CHANGE_OVERVIEW, INVENTORY, LAYER, SERVICE
from curbstop.settings import DEFAULTS, Settings
from curbstop.sources import feed, files
from curbstop.sources.csv_files import read_csv
from curbstop.sources.layer import LayerStore, flatten_layer
from curbstop.sources.run_folders import (
    DAY_FORMAT,
    MAX_RETAINED_RUNS,
    RunFolders,
    is_date_folder_name,
)
from curbstop.sources.scratch import materialize
from curbstop.sources.tables import Tables

log = logging.getLogger(__name__)

SAVED_FEED = "inputs/device_feed"
OVERVIEW = "overview"
REJECTED_ADDS = "rejected_adds"

# Stages read by multiple reports, or by a report and a downstream stage.
SHARED_STAGES = (
    "services",
    "inventory",
    "devices",
    "flagged_billing",
    "flagged_devices",
    "flagged_layer",
    "radio_pairs",
    "loose_ends",
    "mismatches",
    "matched_services",
    "comparison",
    "changed",
    "add_candidates",
    "absent",
)

# Shared stages for a job that only plans changes and writes no other reports.
PLANNING_STAGES = (
    "services",
    "clean_devices",
    "clean_layer",
    "add_candidates",
    "changed",
    "absent",
)

# Stages that do not depend on the layer and can be reused across plans.
MATCHING_STAGES = (
    "services",
    "devices",
    "flagged_billing",
    "flagged_devices",
    "radio_pairs",
    "matched_services",
)


class MissingInputError(FileNotFoundError):
    """Raised when a run folder is missing files required for a replay or rollback."""


@dataclass(frozen=True)
class RunResult:
    """The stages and row count summary of a completed run."""

    stages: Stages
    summary: DataFrame

    def release(self) -> None:
        """Free the run's scratch space. Its reports and the stored layer remain, but its stages can no longer be read."""
        self.stages.scratch.clear()

    def keep_only(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame derived from the run's stages, then release the stages."""
        with self.stages.scratch:
            return materialize(df, "result")


def load_live_inputs(
    tables: Tables,
    layer: LayerStore,
    settings: Settings,
    feed_folder: str | None = None,
) -> Tables:
    """Lazily load a run's four inputs from the sources. If `feed_folder` is set, land the feed there and read it back."""

    def load_devices() -> DataFrame:
        lines = tables["device_feed"].select("line")
        if feed_folder is None:
            return feed.parse_lines(lines)
        feed.write_feed(lines, feed_folder)
        return feed.read_feed(lines.sparkSession, feed_folder)

    builders = {
        "services": lambda: build_service_extract(tables, settings),
        "inventory": lambda: build_inventory_extract(tables, settings),
        "devices": load_devices,
        "layer": layer.flat,
    }
    return LazyCache(lambda name: builders[name]())


def load_saved_inputs(spark: SparkSession, run_folder: str) -> Tables:
    """Lazily load the four inputs saved by an earlier run. Fail fast if any is missing or incomplete."""
    required_paths = [*(report.path for report in reports.SAVED_INPUTS), SAVED_FEED]
    missing = [
        path
        for path in required_paths
        if not files.is_complete(spark, f"{run_folder}/{path}")
    ]
    if missing:
        raise MissingInputError(
            f"Cannot replay {run_folder}: {', '.join(missing)} missing or unfinished. "
            "Run without replay, or name a folder that holds a run's inputs."
        )
    builders = {
        "services": lambda: read_csv(
            spark, f"{run_folder}/{reports.SAVED_SERVICES.path}", SERVICE
        ),
        "inventory": lambda: read_csv(
            spark, f"{run_folder}/{reports.SAVED_INVENTORY.path}", INVENTORY
        ),
        "devices": lambda: feed.read_feed(spark, f"{run_folder}/{SAVED_FEED}"),
        "layer": lambda: read_csv(
            spark, f"{run_folder}/{reports.SAVED_LAYER.path}", LAYER
        ),
    }
    return LazyCache(lambda name: builders[name]())


def save_inputs(
    spark: SparkSession,
    tables: Tables,
    layer: LayerStore,
    run_folder: str,
    settings: Settings,
) -> None:
    """Snapshot a run's inputs for a later replay, without planning changes."""
    files.archive_existing_output(spark, run_folder, "inputs")
    stages = Stages(
        load_live_inputs(tables, layer, settings), settings, stored=["services"]
    )
    run_concurrently(
        spark,
        [
            lambda: reports.publish(spark, stages, run_folder, reports.SAVED_INPUTS),
            lambda: feed.write_feed(
                tables["device_feed"], f"{run_folder}/{SAVED_FEED}"
            ),
        ],
    )
    stages.scratch.clear()


def synchronize(
    spark: SparkSession,
    tables: Tables | None,
    layer: LayerStore | None,
    *,
    as_of: date,
    run_folder: str,
    replay: bool = False,
    dry_run: bool = False,
    settings: Settings = DEFAULTS,
) -> RunResult:
    """Synchronize the layer with billing and the device feed, saving inputs and reports to `run_folder`.

    The layer is updated last, in a single step, so a run interrupted at any point is safe to retry.

    Args:
        tables: The billing tables and `device_feed`. Unused during a replay.
        layer: The live layer. Unused when both `replay` and `dry_run` are set.
        as_of: The business date.
        replay: Plan from the inputs already saved in `run_folder` instead of from the sources.
        dry_run: Plan and report, but leave the layer unchanged.
    """
    settings = replace(settings, as_of=as_of)
    if replay:
        stages = Stages(
            load_saved_inputs(spark, run_folder),
            settings,
            (*SHARED_STAGES, "layer"),
            counting=True,
        )
        reports_to_write, reports_to_count = reports.FINDINGS, reports.SAVED_INPUTS
    else:
        files.archive_existing_output(spark, run_folder, "inputs")
        inputs = load_live_inputs(tables, layer, settings, f"{run_folder}/{SAVED_FEED}")
        stages = Stages(inputs, settings, SHARED_STAGES, counting=True)
        reports_to_write, reports_to_count = (
            *reports.SAVED_INPUTS,
            *reports.FINDINGS,
        ), ()
    files.archive_existing_output(
        spark, run_folder, reports.SUMMARY, OVERVIEW, REJECTED_ADDS
    )

    counts, _ = run_concurrently(
        spark,
        [
            lambda: reports.publish(
                spark, stages, run_folder, reports_to_write, reports_to_count
            ),
            lambda: reports.replace_csv(stages.overview, run_folder, OVERVIEW),
        ],
    )
    for count in counts:
        log.info("%s / %s: %d rows", *count)
    summary = reports.build_counts_table(spark, counts)
    reports.replace_csv(summary, run_folder, reports.SUMMARY)
    if not dry_run:
        apply_changes(
            layer, stages.change_set, run_folder, as_of, as_of.strftime(DAY_FORMAT)
        )
    return RunResult(stages, summary)


def apply_changes(
    layer: LayerStore,
    change_set: DataFrame,
    run_folder: str | None,
    as_of: date,
    label: str,
) -> None:
    """Record the values being overwritten in the change log, then merge the changes into the layer.

    Changes are merged into the current layer version, preserving other writes made since planning. If `run_folder`
    is set, rejected adds are written there.
    """

    def log_and_merge(stored_layer: DataFrame) -> DataFrame:
        tasks = [
            lambda: layer.log.record(
                changes.build_change_log(flatten_layer(stored_layer), change_set), as_of
            )
        ]
        if run_folder:
            rejected = change_set.filter(changes.is_rejected())
            tasks.append(
                lambda: reports.replace_csv(rejected, run_folder, REJECTED_ADDS)
            )
        run_concurrently(layer.spark, tasks)
        return changes.merge_changes(stored_layer, change_set)

    layer.rewrite(log_and_merge, label)


def match_sources(inputs: Tables, settings: Settings = DEFAULTS) -> Stages:
    """Validate, match and materialize billing and the feed for reuse across plans. The caller must clear `scratch`."""
    return Stages(inputs, settings, MATCHING_STAGES).store_now()


def plan_only(
    inputs: Tables, settings: Settings = DEFAULTS, matched: Stages | None = None
) -> Stages:
    """Eagerly compute the adds, updates and removes. The returned stages are valid only for those outputs.

    Validation covers all services and devices, because each record's validity depends on the others. Downstream steps
    are keyed by service id, so for a large layer, services already in sync are pruned first. If `matched` is supplied
    from `match_sources`, only the layer is read from `inputs`.
    """
    if matched is not None:
        return _plan_matched(inputs, settings, matched)
    if not should_use_bloom_filter(inputs["layer"]):
        return Stages(inputs, settings, PLANNING_STAGES).store_now()
    unfiltered = Stages(
        inputs, settings, ("services", "devices", "flagged_billing", "flagged_devices")
    )
    with unfiltered.scratch:
        unfiltered.store_now()
        is_change_candidate = may_match(
            changes.find_change_candidate_ids(unfiltered.services, unfiltered.layer),
            ["service_id"],
        )
        overrides = {
            name: unfiltered[name].filter(is_change_candidate)
            for name in ("services", "flagged_billing", "layer")
        }
        overrides["clean_devices"] = unfiltered.clean_devices.filter(
            may_match(overrides["services"], ["radio"])
        )
        stages_to_materialize = (
            "flagged_layer",
            "radio_pairs",
            "add_candidates",
            "changed",
            "absent",
        )
        return Stages(inputs, settings, stages_to_materialize, overrides).store_now()


def _plan_matched(inputs: Tables, settings: Settings, matched: Stages) -> Stages:
    overrides = {
        name: matched[name]
        for name in ("flagged_billing", "radio_pairs", "matched_services")
    }
    overrides |= {
        "services": matched.services.select("service_id"),
        "layer": inputs["layer"],
    }
    change_stages = ("add_candidates", "changed", "absent")
    if not should_use_bloom_filter(inputs["layer"]):
        return Stages(
            inputs, settings, ("clean_layer", *change_stages), overrides
        ).store_now()
    is_change_candidate = may_match(
        changes.find_change_candidate_ids(matched.services, inputs["layer"]),
        ["service_id"],
    )
    overrides = {name: df.filter(is_change_candidate) for name, df in overrides.items()}
    return Stages(
        inputs,
        settings,
        ("services", "layer", "flagged_layer", *change_stages),
        overrides,
    ).store_now()


def catch_up(
    spark: SparkSession,
    tables: Tables,
    layer: LayerStore,
    run_folder: str,
    settings: Settings = DEFAULTS,
    actions: Sequence[str] = changes.ACTIONS,
    matched: Stages | None = None,
) -> DataFrame:
    """Plan against the stored layer, replace the change files, and apply the changes with the given actions.

    This completes an earlier partial attempt without regenerating its reports. Returns each planned change's
    `action` and `service_id`, and whether it was `applied`. Attempts on the same tables and day can reuse the
    result of `match_sources` through `matched`; the layer is always reloaded.
    """
    stages = plan_only(load_live_inputs(tables, layer, settings), settings, matched)
    reports.publish(spark, stages, run_folder, reports.CHANGE_FILES)
    is_selected = col("action").isin(*actions)
    apply_changes(
        layer,
        stages.change_set.filter(is_selected),
        run_folder,
        settings.as_of,
        "-".join(actions),
    )
    is_applied = (is_selected & ~changes.is_rejected()).alias("applied")
    planned_changes = materialize(
        stages.change_set.select("action", "service_id", is_applied), "attempt"
    )
    stages.scratch.clear()
    return planned_changes


def run_days(
    spark: SparkSession,
    tables: Tables,
    layer: LayerStore,
    runs_root: str,
    days: Iterable[date],
    settings: Settings = DEFAULTS,
    max_retained_runs: int = MAX_RETAINED_RUNS,
) -> DataFrame:
    """Run each day in order, in its own YYYYMMDD folder, and return the planned changes by `run_date`.

    Days up to and including the last committed one are skipped, so repeating an interrupted call resumes it. Run
    folders beyond the latest `max_retained_runs` are deleted if this call created them, and otherwise only logged.
    """
    last_committed_day = next(
        (
            version.label
            for version in layer.newest_first()
            if is_date_folder_name(version.label)
        ),
        "",
    )
    runs, overviews = RunFolders(spark, runs_root), {}
    for day in sorted(days):
        if day.strftime(DAY_FORMAT) > last_committed_day:
            synchronize(
                spark,
                tables,
                layer,
                as_of=day,
                run_folder=runs.make(day),
                settings=settings,
            ).release()
        if files.is_complete(spark, f"{runs.path(day)}/{OVERVIEW}"):
            overviews[day] = read_csv(
                spark, f"{runs.path(day)}/{OVERVIEW}", CHANGE_OVERVIEW
            )
    if not overviews:
        raise MissingInputError(
            f"None of the days has a run folder left in {runs_root}."
        )
    planned_changes = materialize(
        union_labelled("run_date", overviews), "daily-changes"
    )
    runs.retain(max_retained_runs)
    return planned_changes
