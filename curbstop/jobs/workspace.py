"""Shared job context: the source tables and the output folder layout."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from curbstop.concurrency import LazyCache
from curbstop.plans import reports
from curbstop.plans.cleaning import IDENTIFIERS
from curbstop.plans.run import load_live_inputs
from curbstop.plans.services import filter_sources_by_service, build_service_extract
from curbstop.plans.stages import Stages
from curbstop.schemas import BILLING_TABLES, SERVICE
from curbstop.settings import Settings
from curbstop.sources.layer import LayerStore, get_export_fingerprint
from curbstop.sources.records import read_records
from curbstop.sources.run_folders import DAY_FORMAT
from curbstop.sources.scratch import Scratch
from curbstop.sources.tables import ParquetTables, open_tables


class Sources(ParquetTables):
    """Source tables, read from the data folder unless overridden in the settings."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings):
        super().__init__(spark, data_dir)
        self.settings = settings

    def path(self, name: str) -> str:
        return (name == "meter_layer" and self.settings.layer_export) or super().path(
            name
        )

    def open(self, name: str) -> DataFrame:
        if name == "device_feed" and self.settings.feed_files:
            return read_records(self.spark, self.settings.feed_files)
        if name in BILLING_TABLES and self.settings.billing is not None:
            return self.settings.billing[name]
        return super().open(name)


class Workspace:
    """Defines the layout of `settings.output_dir`, or of a scratch folder if it is unset:

    layer/                  versions of the live layer; a new meter_layer export takes precedence
    runs/YYYYMMDD/          the daily run's inputs, reports and summary
    single_runs/YYYYMMDD/   the same for standalone jobs, which must not overwrite a dry run awaiting approval
    change_log/             overwritten layer values, by run date
    layer_history/          the values of each layer row on each day
    inbox/TABLE/            source table rows, each staged once as input for the streaming jobs
    streams/NAME/           a streaming job's checkpoint and output
    """

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.tables = Sources(spark, data_dir, settings)

    @cached_property
    def root(self) -> str:
        return self.settings.output_dir or Scratch().new_folder(self.spark, "output")

    @property
    def runs_root(self) -> str:
        return f"{self.root}/runs"

    @property
    def daily_run_folder(self) -> str:
        return f"{self.runs_root}/{self.settings.as_of.strftime(DAY_FORMAT)}"

    @property
    def run_folder(self) -> str:
        return f"{self.root}/single_runs/{self.settings.as_of.strftime(DAY_FORMAT)}"

    def stream_folder(self, name: str) -> str:
        return f"{self.root}/streams/{name}"

    @cached_property
    def layer(self) -> LayerStore:
        return LayerStore(
            self.spark,
            f"{self.root}/layer",
            export=lambda: self.tables.open("meter_layer"),
            stamp=lambda: get_export_fingerprint(
                self.spark, self.tables.path("meter_layer")
            ),
            log_root=f"{self.root}/change_log",
        )

    def open(self, *names: str) -> list[DataFrame]:
        """Return the named source tables in the given order."""
        return list(open_tables(self.tables, names).values())

    def stages(
        self,
        *to_materialize: str,
        service_columns: Iterable[str] = SERVICE,
        service_ids: DataFrame | None = None,
    ) -> Stages:
        """Build the day's pipeline stages from the live sources and materialize the named ones.

        Materialized stages are not column-pruned, so a job should pass only the `service_columns` it needs. A job
        that does not clean billing can pass `service_ids` to build the extract for just those services.
        """
        live_inputs = load_live_inputs(self.tables, self.layer, self.settings)

        def build_services() -> DataFrame:
            tables = (
                self.tables
                if service_ids is None
                else filter_sources_by_service(self.tables, service_ids)
            )
            return build_service_extract(tables, self.settings).select(*service_columns)

        inputs = LazyCache(
            lambda name: build_services() if name == "services" else live_inputs[name]
        )
        return Stages(inputs, self.settings, to_materialize).store_now()

    def mismatches(self) -> DataFrame:
        """Materialize the day's half-matches and orphans, with service columns limited to the id and identifiers."""
        return self.stages(
            "loose_ends", "mismatches", service_columns=["service_id", *IDENTIFIERS]
        ).mismatches

    def publish(
        self, stages: Stages, *report_specs: reports.Report | reports.PartitionedReport
    ) -> list[reports.SummaryCount]:
        """Write reports to the job's run folder."""
        return reports.publish(self.spark, stages, self.run_folder, report_specs)

    def record(self, name: str, metrics_df: DataFrame) -> None:
        """Write a small metrics table to the job's run folder."""
        reports.replace_csv(metrics_df, self.run_folder, f"figures/{name}")
