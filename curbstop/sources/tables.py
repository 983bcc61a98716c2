"""Read the source tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from curbstop.concurrency import LazyCache, run_concurrently
from curbstop.schemas import SOURCE_TABLES, Schema
from curbstop.sources import files


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


class Tables(Protocol):
    """Provides source tables by name. A plain dict of DataFrames satisfies this protocol."""

    def __getitem__(self, name: str) -> DataFrame: ...


def open_tables(tables: Tables, names: Sequence[str]) -> dict[str, DataFrame]:
    """Open the named tables concurrently, since each requires a file listing or a database fetch."""
    dfs = run_concurrently(
        SparkSession.active(), (partial(tables.__getitem__, name) for name in names)
    )
    return dict(zip(names, dfs))


def require_columns(columns: list[str], schema: Schema, source: str) -> None:
    """Raise if a declared column is missing. Reading it as null would blank out or retire every service on the map."""
    present = {name.lower() for name in columns}
    missing = [name for name in schema if name not in present]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: Schema, source: str) -> DataFrame:
    """Select the declared columns by name, in schema order, and cast them to their declared types."""
    require_columns(df.columns, schema, source)
    return df.selectExpr(
        *(f"cast(`{name}` as {dtype}) as `{name}`" for name, dtype in schema.items())
    )


class ParquetTables:
    """Source tables stored under one folder, each as a file or folder named NAME.parquet."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._opened = LazyCache(self.open)

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def size(self) -> int:
        """Return the total size in bytes of the source tables present in the folder."""
        paths = map(self.path, SOURCE_TABLES)
        return sum(
            files.size(self.spark, path)
            for path in paths
            if files.exists(self.spark, path)
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._opened[name]

    def open(self, name: str) -> DataFrame:
        """Read the table's current contents, bypassing the cache of opened tables."""
        return conform_to_schema(
            self.spark.read.parquet(self.path(name)),
            SOURCE_TABLES[name],
            self.path(name),
        )
