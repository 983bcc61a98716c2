"""CSV reports written to a run folder, and the row counts for the run summary.

`bad_data` holds records that staff should correct at the source, `debug` holds diagnostics, and `output` holds the
changes. Reports that share a schema are written in one pass, partitioned into subfolders. Large reports are
compressed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    from_json,
    inline,
    lit,
    map_from_arrays,
    xxhash64,
)

from curbstop.concurrency import run_concurrently
from curbstop.operators.packing import pack_string_columns
from curbstop.operators.screening import Screen
from curbstop.operators.tables import explode_records
from curbstop.plans import matching
from curbstop.plans.changes import is_missing_coordinates
from curbstop.plans.cleaning import BILLING_VALIDATOR, DEVICE_VALIDATOR, LAYER_VALIDATOR
from curbstop.plans.inventory import CLASSES_BY_GROUP
from curbstop.plans.stages import Stages
from curbstop.sources import feed, files
from curbstop.sources.csv_files import (
    choose_archive_codec,
    write_csv,
    write_partitioned_csv,
)
from curbstop.sources.scratch import materialize

SUMMARY = "summary"
IRREGULAR_RECORDS = "bad_data/irregular_feed_records"


class SummaryCount(NamedTuple):
    """One row of the run summary."""

    section: str
    name: str
    n_rows: int


@dataclass(frozen=True)
class Report:
    """A single-table report, written to `path` under the run folder or only counted if `path` is None.

    If the report holds all rows of a `stage` whose row count is known, counting reuses that value to avoid a scan.
    """

    section: str
    name: str
    path: str | None
    rows: Callable[[Stages], DataFrame]
    stage: str | None = None

    def tally(self, stages: Stages) -> DataFrame:
        return _count_by_condition(
            self.rows(stages), self.section, {self.name: lit(True)}
        )

    def count(self, stages: Stages) -> list[SummaryCount]:
        cached_count = stages.n_rows(self.stage) if self.stage else None
        return (
            _collect_counts(self.tally(stages))
            if cached_count is None
            else [SummaryCount(self.section, self.name, cached_count)]
        )

    def write(self, stages: Stages, folder: str) -> list[SummaryCount]:
        df = self.rows(stages)
        return [
            SummaryCount(
                self.section,
                self.name,
                write_csv(df, f"{folder}/{self.path}", choose_archive_codec(df)),
            )
        ]


@dataclass(frozen=True)
class PartitionedReport:
    """A report partitioned by `column`. `names` maps each partition value to its name in the summary."""

    section: str
    names: Mapping[str, str]
    path: str
    column: str
    rows: Callable[[Stages], DataFrame]

    def tally(self, stages: Stages) -> DataFrame:
        conditions = {
            name: col(self.column) == value for value, name in self.names.items()
        }
        return _count_by_condition(self.rows(stages), self.section, conditions)

    def count(self, stages: Stages) -> list[SummaryCount]:
        return _collect_counts(self.tally(stages))

    def write(self, stages: Stages, folder: str) -> list[SummaryCount]:
        df = self.rows(stages)
        counts = write_partitioned_csv(
            df,
            f"{folder}/{self.path}",
            self.column,
            list(self.names),
            choose_archive_codec(df),
        )
        return [
            SummaryCount(self.section, name, counts[value])
            for value, name in self.names.items()
        ]


def _count_by_condition(
    df: DataFrame, section: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one summary row per named condition with its matching row count, including zero counts."""
    records = (
        {"section": section, "name": name, "n_rows": count_if(condition)}
        for name, condition in conditions.items()
    )
    return df.agg(explode_records(records))


def _collect_counts(counts_df: DataFrame) -> list[SummaryCount]:
    return [SummaryCount(*row) for row in counts_df.collect()]


def _quarantine(section: str, validator: Screen) -> PartitionedReport:
    names = {reason: reason for reason in validator.reasons}
    return PartitionedReport(
        section, names, f"bad_data/{section}", "reason", lambda run: run[section]
    )


def _build_inventory_report(group: str) -> PartitionedReport:
    classes = {
        re.sub(r"\W", "_", label.lower()): label for label in CLASSES_BY_GROUP[group]
    }

    def select_group_rows(run: Stages) -> DataFrame:
        label = col("data_issue_type")
        folder_names = map_from_arrays(lit(list(classes.values())), lit(list(classes)))
        return run.inventory.filter(label.isin(*classes.values())).withColumn(
            "class", folder_names[label]
        )

    return PartitionedReport(
        "inventory", classes, f"{group}/inventory", "class", select_group_rows
    )


def _sort_services(run: Stages) -> DataFrame:
    """Sort services by id, using a row hash as a secondary key to spread a skewed id across tasks."""
    packed_df, unpack = pack_string_columns(run.services, ["service_id"], "_texts")
    sorted_df = packed_df.orderBy(
        asc_nulls_last("service_id"), xxhash64(*packed_df.columns)
    )
    return unpack(sorted_df).select(*run.services.columns)


SAVED_SERVICES = Report(
    "input", "service_extract", "inputs/services", _sort_services, "services"
)
SAVED_INVENTORY = Report(
    "input",
    "inventory_extract",
    "inputs/inventory",
    lambda run: run.inventory,
    "inventory",
)
SAVED_LAYER = Report(
    "input", "layer_load", "inputs/layer", lambda run: run.layer, "layer"
)
DEVICES_READ = Report(
    "input", "device_feed_load", None, lambda run: run.devices, "devices"
)

BILLING_QUARANTINE = _quarantine("billing_quarantine", BILLING_VALIDATOR)
DEVICE_QUARANTINE = _quarantine("device_quarantine", DEVICE_VALIDATOR)
LAYER_QUARANTINE = _quarantine("layer_quarantine", LAYER_VALIDATOR)

CLEAN_BILLING = Report(
    "clean", "clean_billing", None, lambda run: run.clean_billing, "clean_billing"
)
CLEAN_DEVICES = Report(
    "clean", "clean_devices", None, lambda run: run.clean_devices, "clean_devices"
)
CLEAN_LAYER = Report(
    "clean", "clean_layer", None, lambda run: run.clean_layer, "clean_layer"
)

SUSPECT_POSITIONS = Report(
    "audit",
    "suspect_positions",
    "bad_data/suspect_positions",
    lambda run: run.suspect_devices,
)

INVENTORY_CLASSES = tuple(map(_build_inventory_report, CLASSES_BY_GROUP))

EXACT_MATCHES = Report(
    "reconcile", matching.EXACT, "debug/exact_matches", lambda run: run.exact_matches
)
PARTIAL_MATCHES = PartitionedReport(
    "reconcile",
    {outcome: outcome for outcome in (matching.WRONG_RADIO, matching.WRONG_REGISTER)},
    "bad_data/half_matches",
    "outcome",
    lambda run: matching.find_partial_matches(run.mismatches),
)
BILLING_ORPHANS = Report(
    "reconcile",
    matching.BILLING_ORPHAN,
    "bad_data/billing_orphans",
    lambda run: matching.find_billing_orphans(run.mismatches),
)
DEVICE_ORPHANS = Report(
    "reconcile",
    matching.DEVICE_ORPHAN,
    "bad_data/device_orphans",
    lambda run: matching.find_device_orphans(run.mismatches),
)
RECONCILIATION = (EXACT_MATCHES, PARTIAL_MATCHES, BILLING_ORPHANS, DEVICE_ORPHANS)

MATCHED_SERVICES = Report(
    "match", "match_left", "debug/match_left", lambda run: run.matched_services
)
LAYER_DIFFERENCES = Report(
    "match", "layer_differences", "debug/layer_differences", lambda run: run.comparison
)

ADD_CANDIDATES = Report(
    "plan", "add_candidates", "debug/add_candidates", lambda run: run.add_candidates
)
ADDS_WITHOUT_COORDINATES = Report(
    "plan",
    "adds_without_coordinates",
    "debug/adds_without_coordinates",
    lambda run: run.add_candidates.filter(is_missing_coordinates()),
)
CHANGED_ROWS = Report(
    "plan", "changed_rows", "debug/changed_rows", lambda run: run.changed
)
ABSENT_FROM_BILLING = Report(
    "plan", "absent_from_billing", "debug/absent_from_billing", lambda run: run.absent
)

ADDS = Report("output", "plan_adds", "output/adds", lambda run: run.adds)
UPDATES = Report("output", "plan_updates", "output/updates", lambda run: run.updates)
REMOVES = Report("output", "plan_removes", "output/removes", lambda run: run.removes)
CHANGE_FILES = (ADDS, UPDATES, REMOVES)

# The fourth input, the device feed, is saved separately as raw lines.
SAVED_INPUTS = (SAVED_SERVICES, SAVED_INVENTORY, SAVED_LAYER)

# All other reports that a run writes or counts.
FINDINGS = (
    DEVICES_READ,
    BILLING_QUARANTINE,
    DEVICE_QUARANTINE,
    LAYER_QUARANTINE,
    CLEAN_BILLING,
    CLEAN_DEVICES,
    CLEAN_LAYER,
    SUSPECT_POSITIONS,
    *INVENTORY_CLASSES,
    *RECONCILIATION,
    MATCHED_SERVICES,
    LAYER_DIFFERENCES,
    ADD_CANDIDATES,
    ADDS_WITHOUT_COORDINATES,
    CHANGED_ROWS,
    ABSENT_FROM_BILLING,
    *CHANGE_FILES,
)


def publish(
    spark: SparkSession,
    stages: Stages,
    folder: str,
    reports_to_write: Sequence[Report | PartitionedReport],
    reports_to_count: Sequence[Report | PartitionedReport] = (),
) -> list[SummaryCount]:
    """Write `reports_to_write`, replacing earlier output, and return row counts for them and `reports_to_count`."""

    def write_or_count(report: Report | PartitionedReport) -> list[SummaryCount]:
        if report in reports_to_count or report.path is None:
            return report.count(stages)
        return report.write(stages, folder)

    files.archive_existing_output(
        spark, folder, *(report.path for report in reports_to_write if report.path)
    )
    report_counts = run_concurrently(
        spark,
        (
            partial(write_or_count, report)
            for report in (*reports_to_count, *reports_to_write)
        ),
    )
    return [count for counts in report_counts for count in counts]


def audit_feed(spark: SparkSession, feed_path: str, folder: str) -> DataFrame:
    """Return `audit_records` for the feed files and report short and long records, which are read without validation."""
    audited = materialize(feed.audit_records(spark, feed_path), "feed-audit")
    replace_csv(
        audited.filter(col("layout") != feed.REGULAR), folder, IRREGULAR_RECORDS
    )
    return audited


def build_counts_table(
    spark: SparkSession, counts: Iterable[SummaryCount]
) -> DataFrame:
    """Build the summary DataFrame in the JVM so that executors do not need Python."""
    counts_json = lit(json.dumps([count._asdict() for count in counts]))
    parsed = from_json(
        counts_json, "array<struct<section: string, name: string, n_rows: bigint>>"
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def replace_csv(df: DataFrame, folder: str, name: str) -> int:
    """Write `df` to the run folder, replacing any earlier output of that name, and return its row count."""
    files.archive_existing_output(df.sparkSession, folder, name)
    return write_csv(df, f"{folder}/{name}")
