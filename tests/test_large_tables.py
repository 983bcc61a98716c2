"""Tests for shuffle volume, written output and result consistency when jobs run on large tables."""

import math
import random
from itertools import product

import pytest

from curbstop.operators.packing import pack_string_columns
from curbstop.operators.tables import union_all
from curbstop.plans import changes, inventory, reports, run
from curbstop.plans.cleaning import BILLING_VALIDATOR
from curbstop.plans.rollback import revert_changes
from curbstop.plans.services import build_service_extract
from curbstop.plans.stages import Stages
from curbstop.schemas import (
    CHANGE,
    DEVICE,
    NUMBERED_CHANGE,
    SERVICE,
    SOURCE_TABLES,
    STORED_LAYER,
)
from curbstop.sources import feed
from curbstop.sources.csv_files import read_csv
from curbstop.sources.layer import LayerStore, flatten_layer
from curbstop.sources.scratch import Scratch
from curbstop.sources.tables import ParquetTables
from tests.rows import device, drawn, make_event, make_feed_line, make_meter, service
from tests.support import to_multiset, configured, create_df


@pytest.fixture(autouse=True)
def as_with_large_tables(spark):
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "2",
    }
    with configured(
        spark,
        {
            **options,
            "spark.curbstop.plainCsvBytes": "0",
            "spark.curbstop.sieveBytes": "0",
        },
    ):
        yield


def test_large_inputs_round_trip_through_compressed_files(spark, tmp_path):
    # The edge-case strings are synthetic.
    services = create_df(
        spark, SERVICE, [service(2, address=' a,"b"\r\n\\霧'), service(1, radio=None)]
    )
    reports.publish(
        spark, Stages({"services": services}), str(tmp_path), [reports.SAVED_SERVICES]
    )
    lines = create_df(
        spark,
        "line string",
        [(make_feed_line(radio="007", comment='"a,\nb"', latitude="35.7"),)],
    )
    feed.write_feed(lines, str(tmp_path / "feed"))
    assert {path.suffix for path in tmp_path.rglob("part-*")} == {".gz"}
    assert to_multiset(
        read_csv(spark, str(tmp_path / "inputs/services"), SERVICE)
    ) == to_multiset(services)
    assert to_multiset(feed.read_feed(spark, str(tmp_path / "feed"))) == to_multiset(
        feed.parse_lines(lines)
    )


def count_shuffled_rows(df, column):
    """Execute the DataFrame and count the records written by shuffles that include the column."""

    def count_in_subtree(node):
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_in_subtree(node.plan())
        shuffles_column = name == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return records_written + sum(
            count_in_subtree(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@pytest.fixture(scope="module")
def layer(spark):
    return create_df(
        spark, STORED_LAYER, [drawn(1, address="OLD"), *map(drawn, range(2, 1001))]
    )


@pytest.fixture(scope="module")
def inputs(spark, layer):
    """Inputs for 1,000 services with one add, one update, one removal, one billing duplicate and one register mismatch."""
    return {
        "services": create_df(
            spark,
            SERVICE,
            [*map(service, range(1000)), service(7, customer_name="TWO")],
        ),
        "devices": create_df(
            spark, DEVICE, [*map(device, range(998)), device(998, register="other")]
        ),
        "layer": flatten_layer(layer),
    }


def test_validation_shuffles_only_potential_duplicates(spark, inputs):
    flagged_df = union_all(BILLING_VALIDATOR.flag_in_parts(inputs["services"]))
    assert count_shuffled_rows(flagged_df, "address") < 100
    assert to_multiset(flagged_df) == to_multiset(
        BILLING_VALIDATOR.flag(inputs["services"])
    )


@pytest.fixture(scope="module")
def plan(spark):
    edits = [
        service(1, action="update", status=1),
        service(1000, action="remove", status=2),
    ]
    return create_df(spark, CHANGE, [service(0, action="add", status=0), *edits])


def test_merge_and_change_log_do_not_shuffle_unchanged_rows(layer, plan):
    merged_df = changes.merge_changes(layer, plan)
    change_log_df = changes.build_change_log(flatten_layer(layer), plan)
    assert (
        count_shuffled_rows(merged_df, "address") < 100
        and count_shuffled_rows(change_log_df, "address") < 100
    )
    assert to_multiset(merged_df.select("address", "status")) == {
        ("12 OAK ST", 0): 1,
        ("12 OAK ST", 1): 999,
        ("12 OAK ST", 2): 1,
    }
    assert to_multiset(change_log_df.select("service_id", "field")) == to_multiset(
        [("S1", "address"), ("S1000", "status")]
    )


def test_get_affected_rows_does_not_shuffle_unaffected_rows(spark, layer, plan):
    affected_df = changes.get_affected_rows(
        layer,
        plan,
        flatten_layer(create_df(spark, STORED_LAYER, map(drawn, range(1001)))),
    )
    assert count_shuffled_rows(affected_df, "address") < 100
    assert to_multiset(affected_df.select("action", "object_id")) == to_multiset(
        [("add", 0), ("update", 1), ("remove", 1000)]
    )


def test_plan_only_compares_only_change_candidates(inputs):
    result = run.plan_only(inputs)
    assert to_multiset(result.change_set) == to_multiset(
        Stages(inputs, stored=["radio_pairs"]).change_set
    )
    assert set(
        to_multiset(
            changes.find_change_candidate_ids(inputs["services"], inputs["layer"])
        )
    ) == {(f"S{number}",) for number in (0, 1, 7, 1000)}


def test_change_candidates_include_removed_rows_missing_geometry_and_shifted_values(
    spark,
):
    rows = [
        drawn(1),
        drawn(2, status=2),
        drawn(3, shape=None),
        drawn(4, customer_name=None, rate_class="ONE"),
    ]
    flat_layer = flatten_layer(create_df(spark, STORED_LAYER, rows))
    candidate_ids = changes.find_change_candidate_ids(
        create_df(spark, SERVICE, map(service, range(1, 5))), flat_layer
    )
    assert set(to_multiset(candidate_ids)) == {("S2",), ("S3",), ("S4",)}


def test_revert_changes_shuffles_only_affected_rows(spark, layer, plan):
    live_df = create_df(
        spark, STORED_LAYER, [*map(drawn, range(1000)), drawn(1000, status=2)]
    )
    reverted_df = revert_changes(live_df, flatten_layer(layer), plan)
    assert count_shuffled_rows(reverted_df, "address") < 100
    expected = {
        ("12 OAK ST", 1, 0): 998,
        ("12 OAK ST", 2, 0): 1,
        ("OLD", 1, 1): 1,
        ("12 OAK ST", 1, 1): 1,
    }
    assert (
        to_multiset(reverted_df.select("address", "status", "n_restored")) == expected
    )


def test_matched_services_reuse_materialized_pairs(inputs):
    matched_df = Stages(
        inputs, stored=["flagged_billing", "radio_pairs"]
    ).matched_services
    assert count_shuffled_rows(matched_df, "address") < 100
    assert to_multiset(matched_df) == to_multiset(Stages(inputs).matched_services)


def test_packed_string_columns_round_trip_byte_for_byte(spark):
    # The edge-case and malformed strings are synthetic.
    values = [
        None,
        b"",
        b" ",
        b"a",
        b"\x1f",
        b"a\x1fb",
        b"\xff",
        b"\xe9",
        "霧".encode(),
    ]
    df = create_df(spark, "a binary, b binary, c binary", product(values, repeat=3))
    packed_df, unpack = pack_string_columns(
        df.selectExpr(*(f"string({name}) as {name}" for name in "abc")), [], "texts"
    )
    assert to_multiset(
        unpack(packed_df.repartition(2)).selectExpr(
            *(f"binary({name})" for name in "abc")
        )
    ) == to_multiset(df)


@pytest.mark.parametrize(
    ("stage", "service_id"), [("add_candidates", "S0"), ("absent", "S1000")]
)
def test_unmatched_ids_are_found_before_shuffling_full_rows(inputs, stage, service_id):
    unmatched_df = Stages(inputs, stored=["services", "flagged_layer", "radio_pairs"])[
        stage
    ]
    assert count_shuffled_rows(unmatched_df, "address") < 100
    assert to_multiset(unmatched_df.select("service_id")) == to_multiset(
        [(service_id,)]
    )


def test_inventory_deduplicates_without_shuffling_full_rows(spark):
    tables = {
        name: create_df(spark, SOURCE_TABLES[name], []) for name in inventory.SOURCES
    }
    meters = [
        *(make_meter(str(number), number) for number in range(1, 1001)),
        make_meter("1 ", 1),
        make_meter(" 2", 2),
    ]
    tables["meter"] = create_df(spark, SOURCE_TABLES["meter"], meters)
    tables["meter_event"] = create_df(
        spark, SOURCE_TABLES["meter_event"], [make_event("3", "S", 0)]
    )
    extract = inventory.build_inventory_extract(tables)
    assert count_shuffled_rows(extract, "last_event_type") < 100
    assert to_multiset(extract.select("meter_number")) == to_multiset(
        (str(number),) for number in range(1, 1001)
    )


def test_batch_merge_does_not_shuffle_layer(layer, plan):
    merged_df = changes.merge_in_order(layer, plan.selectExpr("1L as change_no", "*"))
    assert count_shuffled_rows(merged_df, "address") < 100
    assert to_multiset(flatten_layer(merged_df)) == to_multiset(
        flatten_layer(changes.merge_changes(layer, plan))
    )


def test_service_extract_shuffles_identifiers_once(spark, tiny_dir):
    extract = build_service_extract(ParquetTables(spark, tiny_dir))
    assert count_shuffled_rows(extract, "radio") < 1.5 * extract.count()


def track_shuffled_rows_on_write(monkeypatch, target_class, method_name, column):
    """Patch a write method and return a list that records `count_shuffled_rows` for each DataFrame it writes."""
    shuffle_counts = []
    original_method = getattr(target_class, method_name)

    def write_spy(self, df, *args, **kwargs):
        shuffle_counts.append(count_shuffled_rows(df, column))
        return original_method(self, df, *args, **kwargs)

    monkeypatch.setattr(target_class, method_name, write_spy)
    return shuffle_counts


def make_address_updates(spark, service_numbers, address):
    return create_df(
        spark,
        NUMBERED_CHANGE,
        [
            service(n, action="update", status=1, address=address)
            for n in service_numbers
        ],
    )


def test_batch_affecting_all_buckets_commits_without_shuffling_layer(
    spark, layer, tmp_path, monkeypatch
):
    store = LayerStore(spark, str(tmp_path), lambda: layer)
    shuffle_counts = track_shuffled_rows_on_write(
        monkeypatch, LayerStore, "commit", "global_id"
    )

    def merge_batch(batch):
        store.rewrite_services(
            batch, lambda df: changes.merge_changes(df, batch), "batch"
        )
        return to_multiset(store.flat().select("address"))

    assert merge_batch(make_address_updates(spark, range(1, 101), "ELM")) == {
        ("ELM",): 100,
        ("12 OAK ST",): 900,
    }
    assert merge_batch(make_address_updates(spark, [1], "ASH")) == {
        ("ASH",): 1,
        ("ELM",): 99,
        ("12 OAK ST",): 900,
    }
    assert store.live().n_buckets
    assert merge_batch(make_address_updates(spark, range(2, 102), "FIR")) == {
        ("ASH",): 1,
        ("FIR",): 100,
        ("12 OAK ST",): 899,
    }
    assert shuffle_counts[0] < 200 and shuffle_counts[2] < 200


def test_batch_merge_finds_edited_ids_without_shuffling_value_columns(
    spark, layer, monkeypatch
):
    shuffle_counts = track_shuffled_rows_on_write(
        monkeypatch, Scratch, "materialize", "address"
    )
    add_df = create_df(spark, NUMBERED_CHANGE, [service(0, action="add", status=0)])
    merged_df = changes.merge_in_order(
        layer, add_df.union(make_address_updates(spark, range(101), "ELM"))
    )
    assert shuffle_counts and not any(shuffle_counts)
    assert to_multiset(merged_df.select("address")) == {
        ("ELM",): 101,
        ("12 OAK ST",): 900,
    }


def test_plan_only_shuffles_each_stale_layer_row_once(spark, inputs, monkeypatch):
    stale_layer = flatten_layer(
        create_df(
            spark,
            STORED_LAYER,
            [drawn(number, address="OLD") for number in range(1, 1001)],
        )
    )
    shuffle_counts = track_shuffled_rows_on_write(
        monkeypatch, Scratch, "materialize", "object_id"
    )
    result = run.plan_only({**inputs, "layer": stale_layer})
    assert sum(shuffle_counts) < 1200
    assert to_multiset(result.change_set.select("action")) == {
        ("add",): 1,
        ("update",): 999,
        ("remove",): 1,
    }
