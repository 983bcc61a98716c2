"""Start, stop and resume streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbstop.session import (
    SKEW_SETTINGS,
    set_defaults,
    shuffle_sizing,
    temporary_defaults,
)
from curbstop.sources import files
from curbstop.streaming.keyed_table import KeyedTable

# State holds one entry per key ever seen, so store it on disk in RocksDB rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query and a function that reads its output so far.

    The checkpoint is stored under `folder`, so a restart resumes where the query stopped.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with a trigger such as `processingTime="1 minute"`."""
        set_defaults(self.spark, SKEW_SETTINGS)
        # The state partition count is fixed on first start, and AQE does not coalesce small state partitions.
        with temporary_defaults(
            self.spark, {**STATE_SETTINGS, **shuffle_sizing(self.spark)}
        ):
            return (
                self.writer.option("checkpointLocation", f"{self.folder}/progress")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()


def build_append_job(df: DataFrame, folder: str, *partition_by: str) -> StreamJob:
    """Build a job that appends each row of a stream exactly once to the Parquet table `folder`/result."""
    spark, path = df.sparkSession, f"{folder}/result"
    files.make_folder(spark, path)
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    return StreamJob(
        spark, folder, writer, lambda: spark.read.schema(df.schema).parquet(path)
    )


def build_upsert_job(aggregated_df: DataFrame, folder: str, *keys: str) -> StreamJob:
    """Build a job that upserts a streaming aggregate into the table `folder`/result, writing only the changed keys."""
    table = KeyedTable(
        aggregated_df.sparkSession, f"{folder}/result", aggregated_df.schema, keys
    )
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return StreamJob(aggregated_df.sparkSession, folder, writer, table.read)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream in update mode, emitting each distinct row in the first micro-batch that contains it.

    `dropDuplicates` would send every duplicate to one task, whereas partial aggregation combines them before the
    shuffle. A batch's timestamp is logged with its offsets, so it also identifies a replayed batch.
    """
    timestamped_df = df.withColumn("_batch", current_timestamp())
    flagged_df = timestamped_df.groupBy(*df.columns).agg(
        (F.min("_batch") == F.max("_batch")).alias("_new")
    )
    return flagged_df.filter("_new").drop("_new")
