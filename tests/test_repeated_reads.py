"""Tests that jobs avoid redundant table scans without changing the results for edge-case rows."""

import pytest
from curbstop.plans import inventory, reports, run
from curbstop.plans.stages import Stages
from curbstop.schemas import DEVICE, SERVICE, SOURCE_TABLES, STORED_LAYER
from curbstop.sources import files
from curbstop.sources.layer import flatten_layer
from curbstop.sources.scratch import Scratch
from tests.rows import device, drawn, make_meter, service
from tests.support import to_multiset, configured, create_df

LARGE_TABLE_CONF = {"spark.curbstop.sieveBytes": "0"}


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def stored(monkeypatch):
    """Record the DataFrames materialized to scratch space during the test."""
    materialized_dfs = []
    original_materialize = Scratch.materialize

    def materialize_spy(scratch, df, label):
        materialized_dfs.append(df)
        return original_materialize(scratch, df, label)

    monkeypatch.setattr(Scratch, "materialize", materialize_spy)
    return materialized_dfs


def count_file_scans(dfs, path):
    """Count the scans of files under `path` in the DataFrames' optimized plans."""
    leaves = [df._jdf.queryExecution().optimizedPlan().collectLeaves() for df in dfs]
    leaves = [
        plan_leaves.apply(index)
        for plan_leaves in leaves
        for index in range(plan_leaves.size())
    ]
    scans = (
        leaf.relation().inputFiles()
        for leaf in leaves
        if leaf.nodeName() == "LogicalRelation"
    )
    return sum(any(path in file for file in input_files) for input_files in scans)


@pytest.fixture(scope="module")
def odd_inputs(spark):
    """Synthetic inputs with null, empty and duplicate keys across the sources."""
    services = [
        *map(service, range(1, 6)),
        service(3, customer_name="TWO"),
        service(6, service_id=None),
    ]
    services += [service(7, radio=None), service(8, register="")]
    devices = [
        *map(device, range(1, 8)),
        device(4, register="other"),
        device(8, radio=None),
    ]
    layer = [
        drawn(1),
        drawn(3, address=None),
        drawn(5, address="OLD"),
        drawn(5),
        drawn(7, status=2),
        drawn(9),
    ]
    return {
        "services": create_df(spark, SERVICE, services),
        "devices": create_df(spark, DEVICE, devices),
        "layer": flatten_layer(
            create_df(spark, STORED_LAYER, [*layer, drawn(10, service_id="")])
        ),
    }


@pytest.mark.parametrize("options", [{}, LARGE_TABLE_CONF], ids=["small", "large"])
def test_matched_sources_can_be_reused_across_layers(spark, odd_inputs, options):
    def plan_changes(layer):
        return to_multiset(
            run.plan_only({"layer": layer}, matched=matched).change_set.select(
                "action", "service_id"
            )
        )

    with configured(spark, options):
        matched = run.match_sources(odd_inputs)
        expected = [("add", "S2"), ("update", "S3"), ("update", "S7"), ("remove", "S9")]
        assert plan_changes(odd_inputs["layer"]) == to_multiset(expected)
        assert plan_changes(odd_inputs["layer"].limit(0)) == to_multiset(
            ("add", key) for key in ("S1", "S2", "S5", None)
        )


def test_large_inventory_deduplicates_only_rows_equal_before_casting(spark):
    # The edge-case meter numbers are synthetic.
    meters = [
        make_meter(number, 1) for number in ("1", "1", " 1", "1 ", None, None, "", " ")
    ]
    meters += [
        make_meter("2", 2, meter_size=""),
        make_meter("2", 2),
        make_meter(" 3", 3, meter_size=""),
        make_meter("3", 3),
    ]
    tables = {
        name: create_df(spark, SOURCE_TABLES[name], meters if name == "meter" else [])
        for name in inventory.SOURCES
    }
    with configured(spark, LARGE_TABLE_CONF):
        meter_numbers = to_multiset(
            inventory.build_inventory_extract(tables).select("meter_number")
        )
    assert meter_numbers == {("1",): 1, (None,): 2, ("2",): 2, ("3",): 2}


@pytest.mark.parametrize(
    ("source", "kind", "n_keys"), [("services", "billing", 3), ("layer", "layer", 1)]
)
def test_large_table_is_scanned_once_per_unique_key_and_once_for_invalid_rows(
    spark, odd_inputs, stored, source, kind, n_keys
):
    with configured(spark, LARGE_TABLE_CONF):
        quarantine_df = Stages(odd_inputs, stored=[source, f"flagged_{kind}"])[
            f"{kind}_quarantine"
        ]
    assert to_multiset(quarantine_df) == to_multiset(
        Stages(odd_inputs)[f"{kind}_quarantine"]
    )
    assert (
        count_file_scans([*stored, quarantine_df], f"curbstop-{source}-") == n_keys + 1
    )


@pytest.mark.parametrize("options", [{}, LARGE_TABLE_CONF], ids=["small", "large"])
def test_input_and_clean_row_counts_need_no_extra_scan(
    spark, odd_inputs, tmp_path, monkeypatch, options
):
    monkeypatch.delattr(reports.Report, "tally")
    inputs = {**odd_inputs, "devices": odd_inputs["devices"].limit(0)}
    stages = Stages(inputs, stored=[*run.SHARED_STAGES, "layer"], counting=True)
    reports_to_count = [
        reports.SAVED_SERVICES,
        reports.SAVED_LAYER,
        reports.DEVICES_READ,
    ]
    reports_to_count += [
        reports.CLEAN_BILLING,
        reports.CLEAN_LAYER,
        reports.CLEAN_DEVICES,
    ]
    with configured(spark, options):
        counts = reports.publish(spark, stages, str(tmp_path), [], reports_to_count)
    assert [count.n_rows for count in counts] == [9, 7, 0, 5, 4, 0]


def test_change_stages_scan_comparison_once(odd_inputs, stored):
    stages = Stages(odd_inputs, stored=run.SHARED_STAGES)
    downstream_dfs = [
        stages.changed,
        stages.updates,
        stages.overview,
        stages.change_set,
    ]
    expected = [("add", "S2", None), ("remove", "S9", None)]
    expected += [("update", "S3", "address"), ("update", "S7", "radio,status")]
    assert to_multiset(
        stages.overview.select("action", "service_id", "changed_fields")
    ) == to_multiset(expected)
    assert count_file_scans([*stored, *downstream_dfs], "curbstop-comparison-") == 1
