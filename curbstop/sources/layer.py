"""The map layer: one point per service, stored as versions that can each be read as a full snapshot."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from curbstop.functions.dates import truncate_to_seconds
from curbstop.functions.text import empty_to_null
from curbstop.schemas import LAYER, POINT, STORED_LAYER, to_ddl
from curbstop.sources import files
from curbstop.sources.change_log import ChangeLog
from curbstop.sources.versions import Version, VersionedFolder

# Approximate bucket size for a layer that streaming jobs write to. Rows are bucketed by service id.
ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 8

LayerTransform = Callable[[DataFrame], DataFrame]


def flatten_layer(stored_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Normalize the layer for comparison: flatten x and y, null out empty strings, truncate timestamps to seconds."""
    return stored_df.select(
        *(_flatten_column(name, dtype).alias(name) for name, dtype in LAYER.items()),
        *extra_columns,
    )


def _flatten_column(name: str, dtype: str) -> Column:
    if name in POINT:
        return col(f"shape.{name}")
    if dtype == "string":
        return empty_to_null(col(name))
    if dtype == "timestamp_ntz":
        return truncate_to_seconds(col(name))
    return col(name)


class ExportFingerprint(NamedTuple):
    """The total size and latest modification time that identify a layer export, regardless of its path."""

    n_bytes: int
    written: int

    def supersedes(self, other: ExportFingerprint) -> bool:
        """Return whether this is a new export. One of equal size that is no newer counts as `other` or its source."""
        return self.n_bytes != other.n_bytes or self.written > other.written


def get_export_fingerprint(spark: SparkSession, path: str) -> ExportFingerprint | None:
    """Return the fingerprint of the export at `path`, or None if there is no export."""
    file_stats = (
        files.list_data_files(spark, path).values() if files.exists(spark, path) else []
    )
    return (
        ExportFingerprint(
            sum(size for size, _ in file_stats), max(mtime for _, mtime in file_stats)
        )
        if file_stats
        else None
    )


@dataclass(frozen=True)
class LayerSnapshot:
    """A point-in-time snapshot of the layer.

    Attributes:
        rows: The layer's rows in the storage schema.
        base: The latest version when the snapshot was taken.
        export: The fingerprint of the export that the rows were read or derived from.
        n_buckets: The number of buckets, or 0 if the layer is not bucketed.
        buckets: The folder of each non-empty bucket, relative to the store's root.
    """

    rows: DataFrame
    base: Version | None
    export: ExportFingerprint | None
    n_buckets: int = 0
    buckets: dict[str, str] = field(default_factory=dict)


class LayerStore(VersionedFolder):
    """Versioned storage for the layer. The latest version under `root` is live unless there is a newer export.

    Staff edit the map and its server assigns the object ids, so an export always supersedes versions derived from an
    earlier one. `export` reads the export and `stamp` returns its fingerprint. Runs log overwritten values in `log`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        export: Callable[[], DataFrame],
        stamp: Callable[[], ExportFingerprint | None] = lambda: None,
        log_root: str | None = None,
    ):
        super().__init__(spark, root)
        self._export = export
        self._stamp = stamp
        self.log = ChangeLog(spark, log_root or f"{root}/_change_log")

    def live(self) -> LayerSnapshot:
        base, fingerprint = self.latest(), self._stamp()
        metadata = self.note(base)
        base_fingerprint = (
            ExportFingerprint(*metadata["export"])
            if metadata.get("export")
            else fingerprint
        )
        if base is None or (fingerprint and fingerprint.supersedes(base_fingerprint)):
            return LayerSnapshot(self._export(), base, fingerprint)
        return LayerSnapshot(
            self.read(base),
            base,
            base_fingerprint,
            metadata.get("n_buckets", 0),
            self._buckets(base),
        )

    def current(self) -> DataFrame:
        """Return the live layer in the storage schema, including its point column and global ids."""
        return self.live().rows if self.latest() else self._export()

    def flat(self) -> DataFrame:
        return flatten_layer(self.current())

    def read(self, version: Version) -> DataFrame:
        """Read the complete layer as of `version`."""
        return self._scan(
            [f"{self.root}/{folder}" for folder in self._buckets(version).values()]
            or [version.path]
        )

    def rewrite(
        self,
        transform: LayerTransform,
        label: str,
        snapshot: LayerSnapshot | None = None,
    ) -> Version:
        """Apply `transform` to the live snapshot and commit an unbucketed version. Fails on a concurrent write."""
        snapshot = snapshot or self.live()
        return self.commit(
            transform(snapshot.rows), label, snapshot.base, {"export": snapshot.export}
        )

    def rewrite_services(
        self,
        services: DataFrame,
        transform: LayerTransform,
        label: str,
        snapshot: LayerSnapshot | None = None,
    ) -> Version:
        """Like `rewrite`, for a transform that affects only rows whose `service_id` is in `services`.

        Only the affected buckets are read and written; the new version references earlier ones for the rest. An
        unbucketed layer is bucketed first. If every bucket is affected, the result is stored unbucketed, because
        bucketing would shuffle the whole layer without saving any writes.
        """
        snapshot = snapshot or self.live()
        n_buckets = snapshot.n_buckets or max(
            MIN_BUCKETS, snapshot.rows.count() // ROWS_PER_BUCKET
        )
        bucket = pmod(xxhash64(empty_to_null(col("service_id"))), lit(n_buckets))
        affected_buckets = {
            f"bucket={bucket_id}"
            for (bucket_id,) in services.select(bucket).distinct().collect()
        }
        if len(affected_buckets) == n_buckets:
            return self.rewrite(transform, label, snapshot)
        df, inherited_buckets = snapshot.rows, {}
        if snapshot.n_buckets:
            inherited_buckets = {
                name: folder
                for name, folder in snapshot.buckets.items()
                if name not in affected_buckets
            }
            paths = [
                f"{self.root}/{folder}"
                for name, folder in snapshot.buckets.items()
                if name in affected_buckets
            ]
            df = self._scan(paths) if paths else df.limit(0)
        return self.commit(
            transform(df).withColumn("bucket", bucket).hint("rebalance", "bucket"),
            label,
            snapshot.base,
            {
                "export": snapshot.export,
                "n_buckets": n_buckets,
                "inherited": inherited_buckets,
            },
            partition_by="bucket",
            uses=(
                f"{self.root}/{folder.partition('/')[0]}"
                for folder in inherited_buckets.values()
            ),
        )

    def _buckets(self, version: Version) -> dict[str, str]:
        folder = version.path.rpartition("/")[2]
        written_buckets = {
            name: f"{folder}/{name}"
            for name in files.list_subfolders(self.spark, version.path)
            if "bucket=" in name
        }
        return self.note(version).get("inherited", {}) | written_buckets

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(STORED_LAYER)).parquet(*paths)
