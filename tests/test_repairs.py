from datetime import datetime

from curbstop.jobs.diagnostics import identifier_repair_plan
from curbstop.plans.map_repairs import recover_service_ids
from curbstop.plans.repairs import build_repair_plan
from curbstop.schemas import DEVICE, LAYER, SERVICE
from curbstop.sources.scratch import Scratch
from tests.support import to_multiset, create_df


def collect_corrections(spark, services, devices):
    columns = ("service_id", "radio", "register", "install_date")
    rows = [
        dict(zip(columns, service)) | {"meter_number": service[0]}
        for service in services
    ]
    plan = build_repair_plan(
        create_df(spark, SERVICE, rows),
        create_df(spark, DEVICE, [dict(zip(DEVICE, row)) for row in devices]),
    )
    return to_multiset(plan.select("step", "service_id", "field", "new_value"))


def test_corrects_swapped_radios_and_clears_conflicting_identifier(spark):
    services = [
        ("A", "r2", "g1"),
        ("B", "r1", "g2"),
        ("C", "r3", "g3"),
        ("D", "r3", "gX"),
        ("E", None, "g5"),
    ]
    devices = [("r1", "g1"), ("r2", "g2"), ("r3", "g3"), ("r5", "g5")]
    expected = [
        (1, "A", "radio", "r1"),
        (1, "B", "radio", "r2"),
        (1, "D", "radio", None),
        (1, "E", "radio", "r5"),
    ]
    assert collect_corrections(spark, services, devices) == to_multiset(expected)


def test_dependent_corrections_are_planned_in_order(spark):
    services = [("A", "r1", "g2"), ("B", None, "g2")]
    expected = [(1, "A", "register", "g1"), (2, "B", "radio", "r2")]
    assert collect_corrections(
        spark, services, [("r1", "g1"), ("r2", "g2")]
    ) == to_multiset(expected)


def test_install_date_breaks_ties_and_unresolved_ties_are_skipped(spark):
    install_date = datetime(2020, 1, 1)
    services = [
        ("A", "rA", "g1", datetime(2001, 1, 1)),
        ("B", "rB", "g1", install_date),
        ("C", "rC", "g2"),
        ("D", "rD", "g2"),
    ]
    expected = [(1, "B", "radio", "r1"), (1, "A", "register", None)]
    assert collect_corrections(
        spark, services, [("r1", "g1", install_date.replace(hour=9)), ("r2", "g2")]
    ) == to_multiset(expected)


def make_tie_chain(prefix, n_services, n_uncontested_ends):
    """Build services and devices where adjacent services tie for a device. An uncontested end also has an exclusive match."""
    services = [
        (f"{prefix}{n}", f"{prefix}r{n + n % 2}", f"{prefix}g{n + 1 - n % 2}")
        for n in range(n_services)
    ]
    device_numbers = range(
        1 - (n_uncontested_ends > 0), n_services + (n_uncontested_ends > 1)
    )
    return services, [(f"{prefix}r{n}", f"{prefix}g{n}") for n in device_numbers]


def test_long_tie_chains_converge_in_few_iterations(spark, monkeypatch):
    materialized_labels = []
    original_materialize = Scratch.materialize
    monkeypatch.setattr(
        Scratch,
        "materialize",
        lambda self, df, label: materialized_labels.append(label)
        or original_materialize(self, df, label),
    )
    chains = [
        make_tie_chain("A", 1000, 1),
        make_tie_chain("B", 6, 2),
        make_tie_chain("C", 5, 0),
    ]
    services, devices = (
        [row for rows in row_lists for row in rows] for row_lists in zip(*chains)
    )

    def make_correction(prefix, service_number, device_number, step):
        field, value = (
            ("radio", f"{prefix}r{device_number}")
            if device_number % 2
            else ("register", f"{prefix}g{device_number}")
        )
        return step, f"{prefix}{service_number}", field, value

    expected = [make_correction("A", n, n, n + 1) for n in range(1000)]
    expected += [make_correction("B", n, n, n + 1) for n in range(3)] + [
        make_correction("B", n, n + 1, 6 - n) for n in range(3, 6)
    ]
    assert collect_corrections(spark, services, devices) == to_multiset(expected)
    assert (
        materialized_labels.count("best-claims") + materialized_labels.count("chains")
        < 20
    )


def test_recovers_service_ids_only_for_unambiguous_matches(spark):
    services = [
        {"service_id": "S1", "meter_number": "M1", "radio": "r1", "register": "0"},
        {"service_id": "S2", "meter_number": "M2", "radio": "r2", "register": "0"},
        {"service_id": "S3", "meter_number": "M3"},
    ]
    layer = [
        {"object_id": 1, "service_id": "s1 ", "meter_number": "M1", "radio": "r1"},
        {"object_id": 2, "service_id": None, "meter_number": "M1", "radio": "r2"},
        {"object_id": 3, "service_id": None, "meter_number": "M3", "register": "0"},
        {"object_id": 4, "service_id": "S3"},
    ]
    recovered_df = recover_service_ids(
        create_df(spark, LAYER, layer), create_df(spark, SERVICE, services)
    )
    assert to_multiset(recovered_df) == to_multiset(
        [(1, "s1 ", "S1", "meter_number,radio")]
    )
