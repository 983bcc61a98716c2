"""Roll back an applied run from its run folder while preserving later staff edits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from curbstop.operators.joins import lookup_join
from curbstop.operators.sieve import should_use_bloom_filter, build_bloom_filter
from curbstop.operators.tables import union_all
from curbstop.plans import changes, reports
from curbstop.plans.run import REJECTED_ADDS, MissingInputError
from curbstop.schemas import BILLED_SERVICE, CHANGE, LAYER, STATUS_REMOVED, STORED_LAYER
from curbstop.sources import files
from curbstop.sources.csv_files import read_csv
from curbstop.sources.layer import LayerStore, flatten_layer
from curbstop.sources.scratch import Scratch, materialize

# Maps each action to its change file report and columns.
CHANGE_FILES = {
    changes.ADD: (reports.ADDS, (*BILLED_SERVICE, "x", "y", "status")),
    changes.UPDATE: (
        reports.UPDATES,
        (*BILLED_SERVICE, "object_id", "status", "x", "y"),
    ),
    changes.REMOVE: (reports.REMOVES, ("service_id", "object_id", "status")),
}

COUNT_COLUMNS = ("n_restored", "n_conflicts")


def roll_back(spark: SparkSession, layer: LayerStore, run_folder: str) -> DataFrame:
    """Revert the run in `run_folder` on the live layer, commit it, and return it flattened with `revert_changes` counts."""
    required_paths = [
        reports.SAVED_LAYER.path,
        *(report.path for report, _ in CHANGE_FILES.values()),
        REJECTED_ADDS,
    ]
    missing = [
        path
        for path in required_paths
        if not files.is_complete(spark, f"{run_folder}/{path}")
    ]
    if missing:
        raise MissingInputError(
            f"Cannot roll back {run_folder}: {', '.join(missing)} missing or unfinished. "
            "Name the folder of a run that was applied."
        )
    flat_snapshot = read_csv(spark, f"{run_folder}/{reports.SAVED_LAYER.path}", LAYER)
    plans = {
        action: read_csv(
            spark,
            f"{run_folder}/{report.path}",
            {name: CHANGE[name] for name in columns},
        )
        for action, (report, columns) in CHANGE_FILES.items()
    }
    live = layer.live()
    with Scratch(codec="zstd") as scratch:
        saved_inputs = scratch.materialize(flat_snapshot, "layer"), scratch.materialize(
            changes.change_set(**plans), "changes"
        )
        reverted = materialize(revert_changes(live.rows, *saved_inputs), "rolled-back")
    layer.rewrite(lambda _: reverted.drop(*COUNT_COLUMNS), "rollback", live)
    return flatten_layer(reverted, *COUNT_COLUMNS)


def revert_changes(
    stored_layer: DataFrame, flat_snapshot: DataFrame, change_set: DataFrame
) -> DataFrame:
    """Return the stored layer with the effects of `change_set` on `flat_snapshot` reverted. Reverting is idempotent.

    A changed field that still holds the value the run wrote is restored and counted in `n_restored`. A field edited
    since the run is left unchanged and counted in `n_conflicts`. Rows that the run added are marked as removed.
    """
    existing_ids = (
        flat_snapshot.select("object_id", lit(True).alias("known")).dropna().distinct()
    )
    added = changes.filter_accepted_adds(flat_snapshot, change_set).select(
        "service_id", "action"
    )
    applied = union_all([changes.compute_row_diffs(flat_snapshot, change_set), added])
    applied = applied.select(
        _row_key(col("object_id").isNotNull()), "action", "old", "new"
    )

    flat_layer = flatten_layer(
        stored_layer.withColumn("stored", struct(*STORED_LAYER)), "stored"
    )
    unchanged_dfs = []
    if should_use_bloom_filter(stored_layer):
        might_contain = build_bloom_filter(applied.select(xxhash64("row")))
        object_hit, service_hit = (
            might_contain(xxhash64(_row_key(lit(had_id)))) for had_id in (True, False)
        )
        zero_counts = (lit(0).cast("bigint").alias(name) for name in COUNT_COLUMNS)
        unchanged_dfs.append(
            flat_layer.filter(~(object_hit | service_hit)).select(
                "stored.*", *zero_counts
            )
        )
        flat_layer = flat_layer.filter(object_hit | service_hit)
    joined = lookup_join(
        lookup_join(flat_layer, existing_ids, ["object_id"]).select(
            "*", _row_key(col("known").isNotNull())
        ),
        applied,
        ["row"],
    )
    values = {name: col("stored")[name] for name in STORED_LAYER}
    restored, conflicts = [], []
    for name, current in changes.editable_fields().items():
        old, new = col("old")[name], col("new")[name]
        restored.append(~old.eqNullSafe(new) & current.eqNullSafe(new))
        conflicts.append(~old.eqNullSafe(new) & ~current.eqNullSafe(new))
        values[name] = when(restored[-1], old).otherwise(values[name])
    values["status"] = when(col("action") == changes.ADD, STATUS_REMOVED).otherwise(
        values["status"]
    )
    values |= {
        name: sum(flag.cast("bigint") for flag in flags)
        for name, flags in zip(COUNT_COLUMNS, (restored, conflicts))
    }
    return union_all(
        [
            joined.select(*(value.alias(name) for name, value in values.items())),
            *unchanged_dfs,
        ]
    )


def _row_key(had_object_id: Column) -> Column:
    """Build the join key. Rows with no object id during the run use the service id, as they may have gained one since."""
    object_key = when(had_object_id, col("object_id"))
    service_key = when(~had_object_id, col("service_id"))
    return struct(object_key.alias("object_id"), service_key.alias("service_id")).alias(
        "row"
    )
