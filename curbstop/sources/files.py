"""File and directory operations using the Hadoop FileSystem API, so they work on any path Spark can read."""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
SUPERSEDED_FOLDER = "_superseded"

# Writer options that enable or disable the _SUCCESS marker regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
NO_SUCCESS_MARKER_OPTIONS = dict.fromkeys(SUCCESS_MARKER_OPTIONS, "false")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file or a directory with a _SUCCESS marker."""
    return is_file(spark, path) or exists(spark, f"{path}/{SUCCESS_MARKER}")


def mark_complete(spark: SparkSession, path: str) -> None:
    file_system, marker = _resolve_hadoop_path(spark, f"{path}/{SUCCESS_MARKER}")
    file_system.create(marker, False).close()


def write_metadata(spark: SparkSession, path: str, metadata: dict) -> None:
    """Write `metadata` to a small JSON file. The file must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(metadata).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Read a JSON file written by `write_metadata`, or return an empty dict if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return {}
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def list_entries(spark: SparkSession, path: str) -> dict[str, bool]:
    """Map each name directly under `path`, sorted, to whether it is a directory. Empty if `path` does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return {}
    statuses = file_system.listStatus(hadoop_path)
    return dict(
        sorted(
            (status.getPath().getName(), status.isDirectory()) for status in statuses
        )
    )


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the directories directly under `path`. Empty if `path` does not exist."""
    return [name for name, is_dir in list_entries(spark, path).items() if is_dir]


def list_data_files(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Map each data file of a table (a single file or a directory) to its size and modification time."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return dict(
        files_df.selectExpr(
            "path", "array(length, unix_micros(modificationTime))"
        ).collect()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not exist."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def archive_existing_output(spark: SparkSession, root: str, *names: str) -> None:
    """Archive any previous run's output at `root`/name so that new output can be written there.

    The old output is moved under `root`/_superseded, which Spark's readers skip, so users can still review
    the results from before the rerun.
    """
    archive_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    for name in names:
        if exists(spark, f"{root}/{name}"):
            move(
                spark,
                f"{root}/{name}",
                f"{root}/{SUPERSEDED_FOLDER}/{archive_id}/{name}",
            )


class ManagedFolder:
    """A directory created by this process. These are the only directories the library ever deletes."""

    def __init__(self, spark: SparkSession, path: str):
        if exists(spark, path):
            raise FileExistsError(path)
        make_folder(spark, path)
        self.path = path
        self._file_system, self._hadoop_path = _resolve_hadoop_path(spark, path)

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
        self._file_system.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)
