"""Streaming jobs that merge into the stored layer, rewriting only the buckets affected by each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from curbstop.functions.geo import is_point_set, make_point
from curbstop.operators.joins import lookup_join
from curbstop.operators.keys import first_per_key
from curbstop.plans.changes import is_rejected, merge_in_order
from curbstop.plans.cleaning import (
    IDENTIFIERS,
    LAYER_VALIDATOR,
    with_projected_coordinates,
)
from curbstop.schemas import CHANGE, NUMBERED_CHANGE, STORED_LAYER, to_ddl
from curbstop.settings import DEFAULTS, Settings
from curbstop.sources.feed import parse_lines
from curbstop.sources.layer import (
    ExportFingerprint,
    LayerStore,
    LayerSnapshot,
    flatten_layer,
)
from curbstop.sources.scratch import Scratch
from curbstop.sources.versions import Version
from curbstop.streaming.job import StreamJob, deduplicate_stream
from curbstop.streaming.keyed_table import KeyedTable

# Spark local property that holds a micro-batch's streaming query ID. The ID is stable across query restarts.
QUERY_ID_PROPERTY = "sql.streaming.queryId"


def get_rejected_adds_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of adds rejected by `merge_change_stream`, deduplicated by `service_id`."""
    return KeyedTable(spark, f"{folder}/rejected_adds", to_ddl(CHANGE), ["service_id"])


def merge_change_stream(
    changes: DataFrame, folder: str, layer: LayerStore
) -> StreamJob:
    """Merge adds, updates and removes into the layer exactly once, even if they are redelivered.

    Within a micro-batch, each service's changes are applied in `change_no` order.
    """
    spark = layer.spark
    rejected_table = get_rejected_adds_table(layer.spark, folder)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"changes-{spark.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)[:8]}-{batch_id}"
        with Scratch(codec="zstd") as scratch:
            changes_df, n_changes = scratch.materialize_counting(batch_df, "changes")
            if n_changes and all(
                version.label != label for version in layer.newest_first()
            ):
                rejected_table.upsert(
                    first_per_key(
                        changes_df.filter(is_rejected()).select(*CHANGE), "service_id"
                    ),
                    batch_id,
                )
                layer.rewrite_services(
                    changes_df,
                    lambda stored_df: merge_in_order(stored_df, changes_df),
                    label,
                )

    writer = deduplicate_stream(
        changes.select(*NUMBERED_CHANGE)
    ).writeStream.outputMode("update")
    return StreamJob(spark, folder, writer.foreachBatch(merge_batch), layer.flat)


def backfill_points(
    lines: DataFrame, folder: str, layer: LayerStore, settings: Settings = DEFAULTS
) -> StreamJob:
    """Backfill valid layer rows that lack a usable point from the first feed line matching on radio and register.

    The job's result contains all of the layer's points, with `source_line_no` set on the backfilled ones.
    """
    lineage_table = KeyedTable(
        layer.spark,
        f"{folder}/sources",
        "service_id string, source_line_no bigint",
        ["service_id"],
    )
    missing_points = _MissingPointCache()

    def backfill_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = layer.live()
        with Scratch() as scratch:
            backfills_df, n_backfills = scratch.materialize_counting(
                _find_point_backfills(missing_points.rows_of(snapshot), batch_df),
                "points",
            )
            if n_backfills:
                lineage_table.upsert(
                    backfills_df.select("service_id", "source_line_no"), batch_id
                )
                version = layer.rewrite_services(
                    backfills_df,
                    lambda df: _apply_point_backfills(df, backfills_df),
                    f"points-{batch_id}",
                    snapshot,
                )
                missing_points.advance(version, backfills_df)

    def read_result() -> DataFrame:
        joined_df = layer.flat().join(lineage_table.read(), "service_id", "left")
        return joined_df.select("object_id", "service_id", "x", "y", "source_line_no")

    feed_points_df = with_projected_coordinates(parse_lines(lines), settings).select(
        "line_no", *IDENTIFIERS, "x", "y"
    )
    return StreamJob(
        layer.spark,
        folder,
        feed_points_df.writeStream.foreachBatch(backfill_batch),
        read_result,
    )


class _MissingPointCache:
    """Small materialized table of valid layer rows with no point. Rescans the layer only after external changes."""

    def __init__(self) -> None:
        self._scratch = Scratch()
        self._rows: DataFrame | None = None
        self._version: Version | None = None
        self._export: ExportFingerprint | None = None

    def rows_of(self, snapshot: LayerSnapshot) -> DataFrame:
        if self._rows is None or (self._version, self._export) != (
            snapshot.base,
            snapshot.export,
        ):
            valid_df = LAYER_VALIDATOR.clean(
                flatten_layer(snapshot.rows).select(
                    "service_id", *IDENTIFIERS, "x", "y"
                )
            )
            self._store(
                valid_df.filter(~is_point_set("x", "y")).drop("x", "y"), snapshot.base
            )
            self._export = snapshot.export
        return self._rows

    def advance(self, version: Version, backfills_df: DataFrame) -> None:
        self._store(self._rows.join(backfills_df, "service_id", "left_anti"), version)

    def _store(self, df: DataFrame, version: Version | None) -> None:
        previous_scratch, self._scratch = self._scratch, Scratch()
        self._rows, self._version = self._scratch.materialize(df, "unplaced"), version
        previous_scratch.clear()


def _find_point_backfills(
    missing_points_df: DataFrame, feed_points_df: DataFrame
) -> DataFrame:
    first_line = F.min(struct("line_no", "x", "y"))
    candidates_df = (
        feed_points_df.filter(is_point_set("x", "y"))
        .groupBy(*IDENTIFIERS)
        .agg(
            first_line["line_no"].alias("source_line_no"),
            make_point(first_line["x"], first_line["y"]).alias("point"),
        )
    )
    return lookup_join(missing_points_df, candidates_df, IDENTIFIERS, "inner").select(
        "service_id", "source_line_no", "point"
    )


def _apply_point_backfills(stored_df: DataFrame, backfills_df: DataFrame) -> DataFrame:
    joined_df = stored_df.join(backfills_df, "service_id", "left")
    return joined_df.withColumn("shape", coalesce("point", "shape")).select(
        *STORED_LAYER
    )
