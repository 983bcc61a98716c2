"""Incrementally load a growing table into a file stream that delivers each row exactly once."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from curbstop.schemas import Schema, to_ddl
from curbstop.sources import files
from curbstop.sources.tables import conform_to_schema
from curbstop.sources.versions import VersionedFolder
from curbstop.streaming.job import StreamJob

# Approximate micro-batch size per core when processing a backlog.
BATCH_BYTES_PER_CORE = 512 * 2**20

# Split new input into at least this many deliveries, so that an interruption loses less work.
MIN_DELIVERIES = 3


class Inbox:
    """A landing folder of deliveries (groups of files) that multiple streaming jobs can consume independently.

    New rows are first staged atomically with metadata listing their source files. They are then published one
    delivery at a time, each with a single rename. An interrupted load can therefore resume without skipping or
    duplicating rows.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: Schema):
        self.spark = spark
        self.layout = schema
        self.path = f"{folder}/delivered"
        self.batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        self._staged = VersionedFolder(spark, f"{folder}/staged")
        files.make_folder(spark, self.path)

    def stream(self, in_order: bool = False) -> DataFrame:
        """Stream existing and future deliveries, splitting the backlog into size-limited micro-batches.

        A micro-batch may contain a partial delivery. Set `in_order` to always read whole deliveries instead.
        """
        reader = self.spark.readStream.schema(to_ddl(self.layout)).option(
            "recursiveFileLookup", True
        )
        if not in_order:
            half_total_bytes = files.size(self.spark, self.path) // 2
            reader = reader.option(
                "maxBytesPerTrigger",
                min(half_total_bytes or self.batch_bytes, self.batch_bytes),
            )
        return reader.parquet(self.path)

    def load(
        self, job: StreamJob, table_path: str, order_by: str | None = None
    ) -> DataFrame:
        """Process a Parquet table's new rows with a job that reads this inbox, and return the job's result.

        The table, a single file or a folder, may have been appended to or overwritten. Deliveries are ordered by the
        `order_by` column, if given.
        """
        self._release_to(job)
        self._stage_new_rows(table_path, order_by)
        return self.feed(job)

    def stage(self, df: DataFrame, delivery_id: Column) -> None:
        """Stage rows for `feed`, as one delivery per value of the integer `delivery_id`, in ascending order."""
        base = self._staged.latest()
        self._staged.commit(
            self._numbered(df, delivery_id),
            "rows",
            base,
            self._staged.note(base),
            "delivery",
        )

    def feed(self, job: StreamJob) -> DataFrame:
        """Publish the staged deliveries, resuming the job after each, and return its result."""
        if not self._release_to(job):
            job.catch_up()
        return job.result()

    def _stage_new_rows(self, table_path: str, order_by: str | None) -> None:
        base = self._staged.latest()
        current_files = files.list_data_files(self.spark, table_path)
        known_files = self._staged.note(base)
        changed_files = {
            path: stats
            for path, stats in current_files.items()
            if known_files.get(path) != stats
        }
        if not changed_files:
            return
        if known_files.items() <= current_files.items():
            new_df = self._read(table_path, list(changed_files))
        else:
            delivered_df = self.spark.read.schema(to_ddl(self.layout)).parquet(
                self.path, recursiveFileLookup=True
            )
            new_df = self._read(table_path, list(current_files)).exceptAll(delivered_df)
        n_deliveries = max(
            MIN_DELIVERIES,
            -(-sum(size for size, _ in changed_files.values()) // self.batch_bytes),
        )
        hash_bucket = pmod(xxhash64(*self.layout), lit(n_deliveries))
        delivery_id = (
            _assign_range_bucket(new_df, order_by, n_deliveries)
            if order_by
            else hash_bucket
        )
        self._staged.commit(
            self._numbered(new_df, delivery_id),
            "files",
            base,
            current_files,
            "delivery",
        )

    def _read(self, table_path: str, paths: list[str]) -> DataFrame:
        reader = (
            self.spark.read
            if files.is_file(self.spark, table_path)
            else self.spark.read.option("basePath", table_path)
        )
        return conform_to_schema(reader.parquet(*paths), self.layout, table_path)

    def _numbered(self, df: DataFrame, delivery_id: Column) -> DataFrame:
        return df.select(
            *self.layout, format_string("%06d", delivery_id).alias("delivery")
        )

    def _release_to(self, job: StreamJob) -> int:
        pending = list(self._waiting())
        for source, target in pending:
            # Another job reading this inbox may have already published the delivery.
            if not files.exists(self.spark, target):
                files.move(self.spark, source, target)
            job.catch_up()
        return len(pending)

    def _waiting(self) -> Iterator[tuple[str, str]]:
        for version in reversed(list(self._staged.newest_first())):
            for name in files.list_subfolders(self.spark, version.path):
                yield f"{version.path}/{name}", f"{self.path}/{version.number:08d}-{name.removeprefix('delivery=')}"


def _assign_range_bucket(df: DataFrame, column: str, n_buckets: int) -> Column:
    """Assign each row to one of `n_buckets` range buckets using approximate quantiles of `column`."""
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    upper_bounds = df.agg(percentile_approx(column, probabilities)).first()[0] or [0]
    return F.size(F.filter(lit(upper_bounds), lambda bound: bound < col(column)))
