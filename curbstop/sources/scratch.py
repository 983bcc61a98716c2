"""Intermediate tables in the cluster's shared checkpoint folder.

A stage that several jobs read is materialized once as Parquet. Unlike a cache, the table survives
executor loss, truncates the lineage, lets each reader prune columns, and gives the planner accurate
size statistics for choosing broadcast joins.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from curbstop.session import is_local
from curbstop.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Parameters = ParamSpec("Parameters")


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only a local session falls back to a temporary folder."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="curbstop-"))
    return context.getCheckpointDir()


class Scratch:
    """Temporary folders deleted when the `with` block exits, on `clear`, or at the latest on application exit.

    Clearing the parent scratch space, `within`, also deletes them. `codec` overrides the session's Parquet compression.
    """

    def __init__(self, within: Scratch | None = None, codec: str | None = None) -> None:
        self._folders: list[ManagedFolder] = []
        self._within = within
        self._codec = codec

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self.clear()

    def clear(self) -> None:
        while self._folders:
            self._folders.pop().remove()

    def adopt(self, other: Scratch, read_by: DataFrame | None = None) -> None:
        """Take over cleanup of the folders in `other`, limited to those that `read_by` reads if it is given."""
        transferred = other._folders
        if transferred and read_by is not None:
            path_segments = {
                segment for path in read_by.inputFiles() for segment in path.split("/")
            }
            transferred = [
                folder
                for folder in transferred
                if folder.path.rpartition("/")[2] in path_segments
            ]
        self._folders += transferred
        other._folders = [
            folder for folder in other._folders if folder not in transferred
        ]

    def new_folder(self, spark: SparkSession, label: str) -> str:
        folder = ManagedFolder(
            spark, f"{get_shared_root(spark)}/curbstop-{label}-{uuid.uuid4().hex}"
        )
        folder.remove_on_exit()
        self._folders.append(folder)
        if self._within:
            self._within._folders.append(folder)
        return folder.path

    def materialize(self, df: DataFrame, label: str) -> DataFrame:
        """Eagerly write `df` to Parquet and return a DataFrame that reads it back."""
        spark = df.sparkSession
        path = f"{self.new_folder(spark, label)}/rows"
        df.write.parquet(path, compression=self._codec)
        return spark.read.schema(df.schema).parquet(path)

    def materialize_counting(
        self, df: DataFrame, label: str, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Materialize `df` and, in the same pass, count the rows matching `condition` (all rows by default)."""
        observation = Observation()
        count = count_if(lit(True) if condition is None else condition)
        materialized_df = self.materialize(
            df.observe(observation, count.alias("n")), label
        )
        return materialized_df, observation.get["n"]


_RESULT_SCRATCH: ContextVar[Scratch | None] = ContextVar("results", default=None)


def get_result_scratch() -> Scratch:
    """Return the scratch space backing returned DataFrames. It lasts until the application or `result_scope` ends."""
    return _RESULT_SCRATCH.get() or Scratch()


@contextmanager
def result_scope() -> Iterator[None]:
    """Delete the tables backing this block's results on exit. Results needed afterwards must be stored elsewhere."""
    with Scratch() as scratch:
        token = _RESULT_SCRATCH.set(scratch)
        try:
            yield
        finally:
            _RESULT_SCRATCH.reset(token)


@contextmanager
def kept_in(scratch: Scratch) -> Iterator[None]:
    """Use `scratch` as this block's result scratch space, so the result tables are deleted when it is cleared."""
    token = _RESULT_SCRATCH.set(scratch)
    try:
        yield
    finally:
        _RESULT_SCRATCH.reset(token)


def tidy(job: Callable[Parameters, DataFrame]) -> Callable[Parameters, DataFrame]:
    """Decorate a job to delete, on return or failure, the result scratch tables that its output does not read."""

    @wraps(job)
    def wrapper(*args: Parameters.args, **kwargs: Parameters.kwargs) -> DataFrame:
        outer_scratch = get_result_scratch()
        with result_scope():
            result = job(*args, **kwargs)
            outer_scratch.adopt(get_result_scratch(), read_by=result)
        return result

    return wrapper


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Call `Scratch.materialize` on the result scratch space."""
    return get_result_scratch().materialize(df, label)


def materialize_counting(
    df: DataFrame, label: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Call `Scratch.materialize_counting` on the result scratch space."""
    return get_result_scratch().materialize_counting(df, label, condition)
