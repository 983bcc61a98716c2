"""Tests that validate sketches against exact counts and models against held-out rows."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when
from curbstop.models import districts, zones
from curbstop.plans import profiles
from curbstop.schemas import LAYER
from tests.rows import device
from tests.support import (
    to_multiset,
    run_duckdb_query,
    create_df,
    collect_records,
    run_reference_sql,
)


@pytest.fixture(scope="module")
def key_values(dirty_dir):
    """Return all values of each key column, indexed by (table, field)."""

    def fetch_values(query):
        return run_duckdb_query(dirty_dir, query).column(0).to_pylist()

    feed = run_reference_sql(dirty_dir, "device_feed_load")
    values_by_column = {
        ("meter_layer", "service_id"): fetch_values(
            "SELECT service_id FROM meter_layer"
        )
    }
    for table in ("meter", "meter_attribute", "meter_event"):
        values_by_column[table, "meter_number"] = fetch_values(
            f"SELECT rtrim(meter_number, ' ') FROM {table}"
        )
    for kind, code in (("radio", "FX"), ("register", "ER")):
        billing_query = f"SELECT trim(attr_value, ' ') FROM meter_attribute WHERE rtrim(attr_type, ' ') = '{code}'"
        values_by_column["meter_attribute", kind] = fetch_values(billing_query)
        values_by_column["device_feed", kind] = feed[kind].to_pylist()
        values_by_column["meter_layer", kind] = fetch_values(
            f"SELECT {kind} FROM meter_layer"
        )
    return values_by_column


TABLE_BY_ALIAS = {
    "billing": "meter_attribute",
    "device": "device_feed",
    "layer": "meter_layer",
}


def test_sketches_stay_within_error_bounds_when_cardinality_exceeds_capacity(spark):
    row_id = col("id")
    key = (
        when(row_id % 500 == 0, "hot")
        .when(row_id % 1100 == 1, "warm")
        .otherwise(row_id.cast("string"))
    )

    def make_identifiers(start, end):
        return spark.range(start, end, numPartitions=8).select(
            lit("radio").alias("kind"), key.alias("identifier")
        )

    (hot_key,) = profiles.find_hot_keys(
        make_identifiers(0, 600_000).withColumnRenamed("kind", "field"), 0.002
    ).collect()
    assert hot_key.identifier == "hot" and hot_key.approx_count == pytest.approx(
        1200, abs=600
    )
    sources = {
        "a": make_identifiers(0, 400_000),
        "b": make_identifiers(300_000, 600_000),
    }
    (overlap,) = profiles.estimate_source_overlap(sources, ("radio",)).collect()
    assert (overlap.approx_union, overlap.approx_shared) == pytest.approx(
        (598_000, 99_700), abs=29_000
    )


def test_cycle_prediction_uses_majority_vote_of_training_rows_only(spark):
    cycles = {1: 7, 2: 7, 3: 7, 4: 8, 5: 9, 10: 9, 15: 9, 20: 9, 6: None}
    rows = [
        {"object_id": n, "cycle": cycle, "x": 10.0, "y": 10.0}
        for n, cycle in cycles.items()
    ]
    rows += [
        {"object_id": 7, "x": -1e300, "y": 1.0},
        {"object_id": 8, "cycle": 1, "x": 0.0, "y": 1.0},
    ]
    assert to_multiset(
        districts.predict_cycles(create_df(spark, LAYER, rows)).select(
            "predicted_cycle"
        )
    ) == {(7,): 10}


@pytest.mark.parametrize("n_points", [0, 1, 3, 4])
def test_no_empty_zones_with_few_distinct_points(spark, n_points):
    points = [(float(n), 1.0) for n in range(n_points)] * 2 + [(0.0, 1.0)] * 50 * min(
        n_points, 1
    )
    assignments = collect_records(
        zones.assign_zones(create_df(spark, "x double, y double", points), 3)
    )
    assert len(assignments) == len(points)
    assert {row["zone_id"] for row in assignments} == set(range(min(n_points, 3)))
