"""Parquet tables versioned as numbered folders, so that a write never modifies files that readers are using."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from curbstop.sources import files

VERSION_FOLDER_PATTERN = re.compile(r"v(\d{8})-(.+)")
MAX_RETAINED_VERSIONS = 30
METADATA_FILE = "_note.json"


class ConcurrentWriteError(RuntimeError):
    """Raised when committing a version would discard another job's concurrent write."""


@dataclass(frozen=True)
class Version:
    number: int
    label: str
    path: str


class VersionedFolder:
    """A folder of versions named v00000001-LABEL, v00000002-LABEL and so on.

    A version becomes visible once it is marked complete. Incomplete versions are skipped,
    so an interrupted write leaves the previous version current. A long-running writer, such as a streaming
    job, prunes its own versions beyond the latest `keep`, unless one of those still references them.
    """

    def __init__(
        self, spark: SparkSession, root: str, keep: int = MAX_RETAINED_VERSIONS
    ):
        self.spark = spark
        self.root = root
        self.keep = keep
        self._own: list[tuple[files.ManagedFolder, set[str]]] = []

    def _started(self) -> list[Version]:
        matches = filter(
            None,
            map(
                VERSION_FOLDER_PATTERN.fullmatch,
                files.list_subfolders(self.spark, self.root),
            ),
        )
        return [
            Version(int(match[1]), match[2], f"{self.root}/{match[0]}")
            for match in matches
        ]

    def newest_first(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return (
            version
            for version in reversed(self._started())
            if files.is_complete(self.spark, version.path)
        )

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def note(self, version: Version | None) -> dict:
        """Return the metadata stored with `version`."""
        return (
            files.read_metadata(self.spark, f"{version.path}/{METADATA_FILE}")
            if version
            else {}
        )

    def commit(
        self,
        df: DataFrame,
        label: str,
        base: Version | None,
        metadata: dict | None = None,
        partition_by: str | None = None,
        uses: Iterable[str] = (),
    ) -> Version:
        """Commit `df` as the next version. Fails if `base`, the latest version at read time, has been superseded.

        `uses` lists the paths of the earlier versions that this one depends on.
        """
        self._require_latest(base)
        next_number = (
            max((version.number for version in self._started()), default=0) + 1
        )
        folder = files.ManagedFolder(
            self.spark, f"{self.root}/v{next_number:08d}-{label}"
        )
        writer = df.write.options(**files.NO_SUCCESS_MARKER_OPTIONS, compression="zstd")
        writer.parquet(folder.path, mode="append", partitionBy=partition_by)
        if metadata:
            files.write_metadata(self.spark, f"{folder.path}/{METADATA_FILE}", metadata)
        self._require_latest(base)
        files.mark_complete(self.spark, folder.path)
        self._own.append((folder, set(uses)))
        self._prune()
        return Version(next_number, label, folder.path)

    def _require_latest(self, base: Version | None) -> None:
        if self.latest() != base:
            raise ConcurrentWriteError(
                f"Another job has written to {self.root} since this one read it. Run again."
            )

    def _prune(self) -> None:
        retained_paths = {
            path
            for folder, dependencies in self._own[-self.keep :]
            for path in (folder.path, *dependencies)
        }
        for folder, _ in self._own:
            if folder.path not in retained_paths:
                folder.remove()
        self._own = [
            (folder, dependencies)
            for folder, dependencies in self._own
            if folder.path in retained_paths
        ]


def replace_partition(
    df: DataFrame, root: str, partition: str, metadata: dict | None = None
) -> DataFrame:
    """Overwrite one partition of a Parquet table with `df` and return a DataFrame that reads it back.

    The data is written to a staging folder first, so a failed write leaves the partition unchanged.
    """
    spark = df.sparkSession
    staging_path = f"{root}/_staged/{uuid.uuid4().hex}"
    path = f"{root}/{partition}"
    df.write.parquet(staging_path)
    if metadata:
        files.write_metadata(spark, f"{staging_path}/{METADATA_FILE}", metadata)
    files.archive_existing_output(spark, root, partition)
    files.move(spark, staging_path, path)
    return spark.read.schema(df.schema).parquet(path)
