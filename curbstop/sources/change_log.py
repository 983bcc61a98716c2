"""Audit trail of overwritten layer values, stored as a Parquet table partitioned by run date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbstop.sources import files
from curbstop.sources.versions import METADATA_FILE, replace_partition


class ChangeLog:
    """Log of overwritten values by run date. A partition holds a preview until a run is applied for that date."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def record(self, entries: DataFrame, run_date: date) -> None:
        """Log the values a run is about to overwrite, deduplicating against entries from an interrupted run."""
        replace_partition(
            self._with_recorded(entries, run_date),
            self.root,
            f"run_date={run_date}",
            {"applied": True},
        )

    def preview(self, entries: DataFrame, run_date: date) -> DataFrame:
        """Preview the date's log with `entries` added. Overwrites an earlier preview, but never an applied run."""
        if self._is_recorded(run_date):
            return self._with_recorded(entries, run_date)
        return replace_partition(entries, self.root, f"run_date={run_date}")

    def _is_recorded(self, run_date: date) -> bool:
        return files.read_metadata(
            self.spark, f"{self.root}/run_date={run_date}/{METADATA_FILE}"
        ).get("applied", False)

    def _with_recorded(self, entries: DataFrame, run_date: date) -> DataFrame:
        if not self._is_recorded(run_date):
            return entries
        return (
            self.spark.read.schema(entries.schema)
            .parquet(f"{self.root}/run_date={run_date}")
            .union(entries)
            .distinct()
        )
