"""Predict a point's reading cycle from the cycles of nearby points.

Training labels are counted as votes in a multi-resolution square grid. A point gets the most common label of its
smallest cell with any votes, unless that vote is ambiguous and a slightly larger cell's is not. This behaves like a
nearest-neighbour classifier but needs only counts, so dense clusters add no cost and a single wrong label is outvoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    min_by,
    shiftright,
    struct,
    when,
)

from curbstop.functions.geo import is_valid_point
from curbstop.models.holdout import TEST, TRAIN, role
from curbstop.operators.joins import lookup_join
from curbstop.operators.tables import explode_records
from curbstop.sources.scratch import materialize

MIN_CELL_SIZE_FT = 128
# Cell width doubles at each level.
N_LEVELS = 9
CLEAR_MAJORITY_VOTES = 3
# An ambiguous vote is overridden by a clear majority fewer than this many levels above it.
AMBIGUITY_PENALTY = 2.5

_CELL = ["column", "row"]
_AREA = ["level", "area_column", "area_row"]


def predict_cycles(layer: DataFrame) -> DataFrame:
    """Return `object_id`, `role`, `cycle` and `predicted_cycle` for each layer row with valid coordinates."""
    points = layer.filter(is_valid_point("x", "y")).select(
        "object_id",
        role(col("cycle").isNotNull(), "unlabelled"),
        "cycle",
        floor(col("x") / MIN_CELL_SIZE_FT).alias("column"),
        floor(col("y") / MIN_CELL_SIZE_FT).alias("row"),
    )
    label = when(col("role") == TRAIN, col("cycle")).alias("label")
    cells = materialize(
        points.groupBy(*_CELL, label).agg(count(lit(1)).alias("votes")), "votes"
    )
    label_counts = cells.filter(col("label").isNotNull())
    fallback_label = (
        label_counts.groupBy("label")
        .agg(F.sum("votes").alias("votes"))
        .agg(_majority_vote()["label"])
        .first()[0]
    )

    area_labels = (
        label_counts.select("label", "votes", _explode_grid_levels())
        .groupBy(*_AREA, "label")
        .agg(F.sum("votes").alias("votes"))
        .groupBy(*_AREA)
        .agg(
            _majority_vote()["label"].alias("label"),
            (
                (F.max("votes") < CLEAR_MAJORITY_VOTES)
                | (F.max("votes") * 2 <= F.sum("votes"))
            ).alias("unclear"),
        )
    )
    predictions = (
        lookup_join(
            cells.select(*_CELL).distinct().select(*_CELL, _explode_grid_levels()),
            area_labels,
            _AREA,
            "inner",
        )
        .groupBy(*_CELL)
        .agg(
            min_by(
                "label", col("level") + col("unclear").cast("int") * AMBIGUITY_PENALTY
            ).alias("label")
        )
    )
    predicted_cycle = coalesce("label", lit(fallback_label).cast("bigint")).alias(
        "predicted_cycle"
    )
    return lookup_join(points, predictions, _CELL).select(
        "object_id", "role", "cycle", predicted_cycle
    )


def compute_test_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the test set size and the prediction accuracy on it."""
    is_correct = (col("cycle") == col("predicted_cycle")).cast("double")
    return predictions.filter(col("role") == TEST).agg(
        count(lit(1)).alias("n_test"), avg(is_correct).alias("accuracy")
    )


def _majority_vote() -> Column:
    return F.max(struct("votes", "label"))


def _explode_grid_levels() -> Column:
    """Explode a row's base cell into its enclosing cell at each grid level."""
    return explode_records(
        {
            "level": lit(level),
            "area_column": shiftright("column", level),
            "area_row": shiftright("row", level),
        }
        for level in range(N_LEVELS)
    )
