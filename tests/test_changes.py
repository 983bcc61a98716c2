"""Tests for matching, change planning and merging, using one service per case."""

from dataclasses import replace

import pytest

from curbstop.plans import changes
from curbstop.plans.stages import Stages
from curbstop.schemas import CHANGE, DEVICE, SERVICE, STORED_LAYER
from curbstop.settings import DEFAULTS
from curbstop.sources.layer import flatten_layer
from curbstop.sources.scratch import materialize
from tests.rows import SURVEYED_POINT, device, drawn, service
from tests.support import to_multiset, create_df, collect_records

DEVICE_POINT = {"x": 2065245.3, "y": 742528.9}

SERVICES = [
    *map(service, [1, 2, 3, 4, 5, 6, 7, 8, 10, 14]),
    service(9, radio=None, register=None, address=None),
    service(10, customer_name="TWO"),
    service(11, radio="rA"),
    service(12, radio="rA", register="gB"),
    service(13, register="gB"),
    service(15, cycle=None),
]
DEVICES = [
    *map(device, [1, 2, 4, 5, 10, 14, 15, 90, 92]),
    device(3, latitude=None),
    device(6, radio="rX"),
    device(7, register="gX"),
    device(13, register="gB", latitude=36.5, longitude=-78.8),
    device(91, radio=None),
    device(93, radio="r92"),
]
LAYER_ROWS = [
    drawn(1),
    drawn(4, address="OLD"),
    drawn(5, status=2, shape={"x": 0.0, "y": 9.0}),
    drawn(9, radio="", register=None, customer_name=None, status=None),
    drawn(10, customer_name="TWO"),
    drawn(14, address="OLD"),
    drawn(14, address="OLD", object_id=140),
    drawn(80),
    drawn(81, status=2),
    drawn(82, status=None),
    drawn(83, service_id=None),
]


def plan(spark, stored_layer_df, services=SERVICES, settings=DEFAULTS):
    inputs = {
        "services": create_df(spark, SERVICE, services),
        "devices": create_df(spark, DEVICE, DEVICES),
        "layer": flatten_layer(stored_layer_df),
    }
    return Stages(inputs, settings, ["radio_pairs", "change_set"])


@pytest.fixture(scope="module")
def layer(spark):
    return create_df(spark, STORED_LAYER, LAYER_ROWS)


@pytest.fixture(scope="module")
def run(spark, layer):
    return plan(spark, layer)


@pytest.fixture(scope="module")
def merged(layer, run):
    return materialize(changes.merge_changes(layer, run.change_set), "layer")


def test_classifies_exact_matches_partial_matches_and_orphans(run):
    assert to_multiset(run.exact_matches.select("location_id")) == to_multiset(
        (n,) for n in [1, 2, 3, 4, 5, 13, 14, 15]
    )
    assert to_multiset(
        run.mismatches.select("outcome", "service_id", "device_radio")
    ) == to_multiset(
        [
            ("wrong_radio", "S6", "rX"),
            ("wrong_register", "S7", "r7"),
            ("billing_orphan", "S8", None),
            ("device_orphan", None, "r10"),
            ("device_orphan", None, "r90"),
        ]
    )


def test_overview_lists_planned_changes_with_reasons(run):
    assert to_multiset(run.overview) == to_multiset(
        [
            *(("add", f"S{number}", None, 0, None) for number in (2, 3, 13, 15)),
            ("update", "S4", 4, 1, "address"),
            ("update", "S5", 5, 0, "missing_coordinates,status"),
            ("update", "S9", 9, None, "address,customer_name"),
            ("update", "S10", 10, 1, "customer_name"),
            ("remove", "S80", 80, 2, None),
            ("remove", "S82", 82, 2, None),
        ]
    )


def test_merge_applies_only_planned_changes(spark, merged):
    updates = {
        4: {"address": "12 OAK ST"},
        5: {"status": 0, "shape": DEVICE_POINT},
        9: {"address": None, "customer_name": "ONE", "radio": None},
        10: {"customer_name": "ONE"},
        80: {"status": 2},
        82: {"status": 2},
    }
    expected = [row | updates.get(row["object_id"], {}) for row in LAYER_ROWS]
    expected += [
        service(2, status=0, shape=DEVICE_POINT),
        service(3, status=0, shape={"x": 0.0, "y": 0.0}),
        service(13, register="gB", status=0, shape={"x": 2058793.1, "y": 1000989.2}),
    ]
    assert sorted(collect_records(merged), key=str) == sorted(
        collect_records(create_df(spark, STORED_LAYER, expected)), key=str
    )


def test_merge_is_idempotent(run, merged):
    assert to_multiset(
        flatten_layer(changes.merge_changes(merged, run.change_set))
    ) == to_multiset(flatten_layer(merged))


def test_merge_preserves_coordinates_set_after_planning(spark, run):
    merged_df = changes.merge_changes(
        create_df(spark, STORED_LAYER, [drawn(5, status=2)]), run.change_set
    )
    assert collect_records(
        merged_df.filter("object_id = 5").select("status", "shape")
    ) == [{"status": 0, "shape": SURVEYED_POINT}]


def test_replanning_after_merge_returns_only_rejected_add(spark, merged):
    remaining_changes_df = plan(spark, merged).change_set
    assert to_multiset(
        remaining_changes_df.select("service_id", changes.is_rejected())
    ) == to_multiset([("S15", True)])


def test_change_set_is_independent_of_row_order(spark, run):
    reversed_layer_df = create_df(spark, STORED_LAYER, LAYER_ROWS[::-1]).repartition(3)
    assert to_multiset(
        plan(spark, reversed_layer_df, SERVICES[::-1]).change_set
    ) == to_multiset(run.change_set)


def test_device_without_coordinates_can_be_excluded_from_adds(spark, layer):
    run = plan(spark, layer, settings=replace(DEFAULTS, missing_coordinate=None))
    assert to_multiset(run.adds.select("service_id")) == to_multiset(
        [("S2",), ("S13",), ("S15",)]
    )
    assert to_multiset(
        run.add_candidates.filter(changes.is_missing_coordinates()).select("service_id")
    ) == to_multiset([("S3",)])


@pytest.mark.parametrize(("held_id", "n_rows"), [("S1", 2), (None, 1), ("", 1)])
def test_add_without_id_is_skipped_if_layer_has_row_without_id(spark, held_id, n_rows):
    add_df = create_df(
        spark, CHANGE, [service(2, service_id=None, action="add", x=1.0, y=1.0)]
    )
    assert (
        changes.merge_changes(
            create_df(spark, STORED_LAYER, [drawn(1, service_id=held_id)]), add_df
        ).count()
        == n_rows
    )
