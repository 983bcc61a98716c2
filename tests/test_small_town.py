"""Report tests on a small synthetic dataset with hand-computed results and one case for every label."""

from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from curbstop.jobs import audits, changes, diagnostics
from curbstop.schemas import SOURCE_TABLES
from tests.rows import make_event, make_feed_line, make_meter, split
from tests.support import to_multiset, create_df

DEFAULT_COORDINATES = {"latitude": "35.79", "longitude": "-78.78"}
X, Y = 2065245.3, 742528.9


def sid(location):
    return f"{location:09d}-WA-00001"


def make_mapped_meter(n, **overrides):
    billing_fields = {
        "meter_number": f"M{n}",
        "location_id": n,
        "service_type": "WA",
        "sequence": 1,
        "cycle": 2,
    }
    layer_fields = {
        "object_id": n,
        "service_id": sid(n),
        "status": 1,
        "shape": {"x": X, "y": Y},
    }
    return (
        billing_fields
        | layer_fields
        | {"radio": f"r{n}", "register": f"g{n}"}
        | overrides
    )


def make_agreement(customer_id, location_id, start=None, end=None, status_code="A"):
    dates = (split("start", *start) if start else {}) | (
        split("end", *end) if end else {}
    )
    return dict(
        dates,
        customer_id=customer_id,
        location_id=location_id,
        service_type="WA",
        status_code=status_code,
    )


@pytest.fixture(scope="module")
def write(spark, tmp_path_factory):
    """Return a function that writes all source tables to a new directory, leaving unspecified tables empty."""

    def write_tables(**tables):
        data_dir = tmp_path_factory.mktemp("town")
        for name, schema in SOURCE_TABLES.items():
            pq.write_table(
                create_df(spark, schema, tables.get(name, [])).toArrow(),
                data_dir / f"{name}.parquet",
            )
        return str(data_dir)

    return write_tables


@pytest.fixture(scope="module")
def town(write):
    """Write a dataset with services 1-11 in billing only, 21-28 in billing and the layer, and 29-30 in the layer only."""
    locations = [*range(1, 12), *range(21, 29)]
    billing_identifiers = {n: (f"r{n}", f"g{n}") for n in locations} | {
        2: ("", "g2"),
        4: ("r3", "g4"),
        6: ("r6", "g5"),
    }
    feed_records = {
        n: {"radio": f"r{n}", "register": f"g{n}", **DEFAULT_COORDINATES}
        for n in (8, 9, 10, 11, 21, 22, 23, 24, 25, 27, 28)
    }
    feed_records[8]["register"] = "other"
    feed_records[10]["latitude"] = feed_records[25]["latitude"] = ""
    feed_records[23] |= {"latitude": "36.5", "longitude": "-78.8"}
    return write(
        meter=[*(make_meter(f"M{n}", n) for n in locations), make_meter("second", 1)],
        meter_attribute=[
            (f"M{n}", *attribute)
            for n in locations
            for attribute in zip(("FX", "ER"), billing_identifiers[n])
        ],
        location_account=[
            (n, "01" if n < 20 else "02", "7", None, None) for n in locations if n != 9
        ],
        device_feed=[
            (n, make_feed_line(**fields)) for n, fields in feed_records.items()
        ],
        meter_layer=[
            make_mapped_meter(21, shape={"x": X + 99, "y": Y}),
            make_mapped_meter(22, shape={"x": X + 300, "y": Y - 400}),
            make_mapped_meter(23, shape={"x": 2058793.1, "y": 1000989.2 - 2000}),
            make_mapped_meter(24, shape=None),
            make_mapped_meter(25, shape={"x": 0.0, "y": Y}),
            make_mapped_meter(26, shape={"x": X, "y": None}),
            make_mapped_meter(
                27, cycle=9, address="OLD", install_date=datetime(2020, 1, 2, 3, 4, 5)
            ),
            make_mapped_meter(28, status=2),
            make_mapped_meter(29, shape=None, status=None),
            make_mapped_meter(30, shape=None, status=2),
        ],
    )


def test_classifies_unmapped_services_by_reason(spark, town):
    reasons = [
        "duplicate_service_id",
        "missing_identifier",
        *["duplicate_radio"] * 2,
        *["duplicate_register"] * 2,
    ]
    reasons += [
        "no_device",
        "half_match",
        "rejected",
        "added_without_position",
        "added",
    ]
    assert to_multiset(
        diagnostics.unmapped_service_reasons(spark, town)
    ) == to_multiset(zip(map(sid, range(1, 12)), reasons))


def test_computes_match_rate_by_route(spark, town):
    expected = [
        ("01-7", 10, 2, 0, 0, 0.2),
        ("02-7", 8, 7, 8, 3, 0.875),
        (None, 1, 1, 0, 0, 1.0),
    ]
    assert to_multiset(diagnostics.match_rate_by_route(spark, town)) == to_multiset(
        expected
    )


def test_reports_drift_above_threshold_and_flags_suspect_positions(spark, town):
    expected = [(sid(22), 22, "r22", 500.0, False), (sid(23), 23, "r23", 2000.0, True)]
    assert to_multiset(diagnostics.position_drift(spark, town)) == to_multiset(expected)


def test_classifies_unplaced_points_by_remedy(spark, town):
    remedies = {
        24: "backfill",
        25: "device_has_no_position",
        26: "no_device",
        29: "not_in_billing",
    }
    assert to_multiset(diagnostics.unplaced_layer_points(spark, town)) == to_multiset(
        (n, sid(n), None, r) for n, r in remedies.items()
    )


def test_change_log_records_old_and_new_values(spark, town):
    assert to_multiset(changes.layer_change_log(spark, town)) == to_multiset(
        [
            (sid(24), "missing_coordinates", "update", 24, None, None),
            (sid(27), "address", "update", 27, "OLD", None),
            (sid(27), "cycle", "update", 27, "9", "2"),
            (sid(27), "install_date", "update", 27, "2020-01-02 03:04:05", None),
            (sid(28), "status", "update", 28, "2", "0"),
            (sid(29), "status", "remove", 29, None, "2"),
        ]
    )


def test_classifies_orphan_devices_by_cause(spark, write):
    meters = [
        make_meter("quarantined_service", 1),
        make_meter("purged", 0, status_code="P"),
        make_meter("spare", 0),
    ]
    meters += [make_meter("not_installed", 0), make_meter("other", None)]
    causes = {
        "quarantined_service": 1,
        "purged": 2,
        "not_installed": 1,
        "other": 1,
        "unknown": 0,
    }
    data_dir = write(
        meter=meters,
        meter_attribute=[
            *((cause, "FX", cause) for cause in causes),
            ("spare", "ER", "PURGED"),
        ],
        device_feed=enumerate(
            make_feed_line(radio=cause, register=cause.upper()) for cause in causes
        ),
    )
    expected = [
        (cause, cause.upper(), cause, n_meters) for cause, n_meters in causes.items()
    ]
    assert to_multiset(
        diagnostics.device_orphan_causes(spark, data_dir)
    ) == to_multiset(expected)


def test_resolves_duplicate_layer_rows_by_priority_rules(spark, write):
    duplicate_pairs = {
        1: ({"status": 2}, {"shape": None}),
        2: ({"shape": None}, {"address": "OLD"}),
        3: ({"address": "OLD"}, {}),
        4: ({}, {}),
    }
    null_fields = {"cycle": None, "radio": None, "register": None}
    rows = [
        make_mapped_meter(n, object_id=10 * n + k, **null_fields | overrides)
        for n in duplicate_pairs
        for k, overrides in enumerate(duplicate_pairs[n])
    ]
    data_dir = write(
        meter=[make_meter(f"M{n}", n) for n in (1, 2, 3)],
        meter_layer=[*rows, make_mapped_meter(5)],
    )
    expected = [
        (10, 0, 11),
        (11, 0, 11),
        (20, 0, 21),
        (21, 1, 21),
        (30, 1, 31),
        (31, 0, 31),
    ]
    expected += [(40, None, 40), (41, None, 40)]
    assert to_multiset(
        diagnostics.layer_duplicate_resolution(spark, data_dir).drop("service_id")
    ) == to_multiset(expected)


def test_classifies_and_repairs_invalid_coordinates(spark, write):
    positions = {
        "fine": ("35.79", "-78.78"),
        "swapped": ("-78.78", "35.79"),
        "longitude_sign": ("35.79", "78.78"),
        "latitude_sign": ("-35.79", "-78.78"),
        "outside_area": ("40.1", "-78.78"),
        "missing": ("0", "nan"),
    }
    lines = [
        make_feed_line(radio=fault, latitude=lat, longitude=lon)
        for fault, (lat, lon) in positions.items()
    ]
    repaired_df = diagnostics.position_repairs(
        spark, write(device_feed=enumerate(lines))
    )
    expected = [
        (fault, fault, -78.78, 35.79)
        for fault in ("swapped", "longitude_sign", "latitude_sign")
    ]
    expected += [(fault, fault, None, None) for fault in ("outside_area", "missing")]
    assert to_multiset(
        repaired_df.select("radio", "fault", "repaired_longitude", "repaired_latitude")
    ) == to_multiset(expected)


def test_finds_meters_without_active_agreement(spark, write):
    agreements = [
        make_agreement(1, 1, start=(2024, 1, 15)),
        make_agreement(1, 2, end=(2024, 1, 15)),
        make_agreement(1, 3, end=(2023, 1, 1)),
        make_agreement(2, 3, end=(2024, 1, 5), status_code="F"),
        make_agreement(3, 3, start=(2024, 2, 1), end=(2024, 3, 1)),
        make_agreement(1, 4, status_code="I"),
    ]
    meters = [make_meter(f"M{n}", n) for n in (1, 2, 3, 4, 5, 5)]
    meters += [make_meter("shelved", 0), make_meter("purged", 6, status_code="P")]
    expected = [
        (2, date(2024, 1, 15), 0),
        (3, date(2024, 1, 5), 10),
        (4, None, None),
        (5, None, None),
    ]
    unbilled_df = audits.unbilled_meters(
        spark, write(meter=meters, agreement=agreements)
    )
    assert to_multiset(unbilled_df) == to_multiset(
        (f"M{n}", sid(n), *unbilled_period) for n, *unbilled_period in expected
    )


def test_classifies_last_event_conflicts(spark, write):
    meter_locations = {
        "tied": 1,
        "removed": 2,
        "installed": 0,
        "silent": 3,
        "sound": 4,
        "stocked": 0,
        "new": 0,
    }
    events = [
        make_event("tied", "S", 75),
        make_event("tied", "O", 75),
        make_event("removed", "S", 1),
        make_event("removed", "O", 2),
    ]
    events += [
        make_event("installed", "S", 3),
        make_event("sound", "S", 4),
        make_event("stocked", "O", 5),
    ]
    data_dir = write(
        meter=[make_meter(*item) for item in meter_locations.items()],
        meter_event=events,
    )
    assert to_multiset(audits.last_event_conflicts(spark, data_dir)) == to_multiset(
        [
            ("tied", 1, "tied_events", "2023-05-01 00:01:15"),
            ("removed", 2, "installed_but_removed", "2023-05-01 00:00:02"),
            ("installed", 0, "shelved_but_installed", "2023-05-01 00:00:03"),
            ("silent", 3, "installed_without_event", None),
        ]
    )


def test_classifies_conflicts_between_agreement_status_and_dates(spark, write):
    today, tomorrow = (2024, 1, 15), (2024, 1, 16)
    valid_agreements = [
        make_agreement(0, 1, end=tomorrow),
        make_agreement(0, 1, None, today, "F"),
        make_agreement(0, 1, tomorrow, None, "I"),
    ]
    invalid_agreements = [
        make_agreement(1, 1, tomorrow, today),
        *[make_agreement(2, 1, None, today, "T ")] * 2,
    ]
    invalid_agreements += [
        make_agreement(customer_id, 1, today, None, status)
        for customer_id, status in [(3, "F"), (4, "a"), (5, None)]
    ]
    conflicts = [
        "ends_before_start",
        "running_but_ended",
        "closed_but_running",
        "unknown_status",
        "unknown_status",
    ]
    conflicts_df = audits.agreement_status_conflicts(
        spark, write(agreement=valid_agreements + invalid_agreements)
    )
    assert to_multiset(conflicts_df.select("customer_id", "conflict")) == to_multiset(
        enumerate(conflicts, start=1)
    )


def test_suggests_repairs_for_misparsed_purchase_dates(spark, write):
    meters = [
        make_meter("M ", 1, **split("made", 2010, 1, 1), **split("install", 2012, 6, 1))
    ]
    purchases = [
        ("M", 1110304),
        ("M", 30411),
        ("M ", 30411),
        ("M", 1130304),
        ("M", 0),
        ("M", 110230),
        ("?", 990315),
    ]
    assert to_multiset(
        audits.purchase_date_repairs(
            spark, write(meter=meters, meter_purchase=purchases)
        )
    ) == to_multiset(
        [
            ("M", 30411, date(2003, 4, 11), "month_first", date(2011, 3, 4)),
            ("M", 1130304, date(2013, 3, 4), "unexplained", None),
            ("M", 110230, None, "unexplained", None),
            ("?", 990315, date(2099, 3, 15), "earlier_century", date(1999, 3, 15)),
        ]
    )


def test_duplicate_customers_must_share_name_and_location(spark, write):
    account_holders = [
        (1, "ONE "),
        (2, "ONE"),
        (2, " ONE"),
        (3, "ONE"),
        (4, "ONE"),
        (5, "TWO"),
        (6, " "),
        (7, ""),
    ]
    agreements = [
        make_agreement(customer_id, 2 if customer_id == 4 else 1)
        for customer_id in (1, 2, 2, 3, 4, 5, 6, 7)
    ]
    duplicates_df = audits.duplicate_customers(
        spark, write(account_holder=account_holders, agreement=agreements)
    )
    assert to_multiset(duplicates_df) == to_multiset(
        [(1, "ONE", 2, 1), (1, "ONE", 3, 1)]
    )


def test_device_is_stale_seven_days_after_latest_message(spark, write):
    messages = [
        ("r1", "20240108235959"),
        ("r1", ""),
        ("r2", "20240109000000"),
        ("r2", "20230101000000"),
        ("r3", ""),
    ]
    data_dir = write(
        meter=[make_meter(f"M{n}", n) for n in (1, 1, 2, 3, 4)],
        meter_attribute=[(f"M{n}", "FX", f"r{n}") for n in (1, 2, 3, 4)],
        device_feed=list(
            enumerate(
                make_feed_line(radio=radio, message_time=timestamp)
                for radio, timestamp in messages
            )
        ),
    )
    assert to_multiset(audits.silent_devices(spark, data_dir)) == to_multiset(
        [(sid(1), "M1", "r1", datetime(2024, 1, 8, 23, 59, 59), 7)]
    )


def test_warehouse_stock_counts_each_valid_meter_once(spark, write):
    def make_stock_meter(meter_number, location, warehouse, year, **overrides):
        defaults = {"make_code": "AC ", "meter_size": "1 ", **split("made", year, 1, 1)}
        return make_meter(
            meter_number, location, warehouse_code=warehouse, **defaults | overrides
        )

    meters = [
        make_stock_meter("a", 0, "OP", 2020),
        make_stock_meter("a", 0, "OP", 2020),
        make_stock_meter("b", 0, "UW", 2010),
        make_stock_meter("c", 5, "", 1999),
    ]
    meters += [
        make_stock_meter("d", 0, "SW", 1995),
        make_stock_meter("e", 0, "OP", 1996, status_code="P"),
    ]
    meters += [make_stock_meter("f", 6, "", 2001, make_code="?")]
    stock_df = audits.warehouse_stock(
        spark, write(meter=meters, code_lookup=[("UT", "MM", "AC", "ACME")])
    )
    assert to_multiset(stock_df) == to_multiset(
        [("ACME", "1", 1, 1, 1, datetime(2010, 1, 1)), (None, "1", 0, 0, 1, None)]
    )


def test_counts_served_and_shared_locations_at_month_start(spark, write):
    agreements = [
        make_agreement(1, 1, end=(2023, 12, 1)),
        make_agreement(1, 1, start=(2023, 10, 2), end=(2023, 11, 2)),
        make_agreement(2, 2, start=(2023, 11, 1)),
        make_agreement(3, 2, start=(2023, 11, 15), end=(2023, 12, 15), status_code="F"),
        make_agreement(4, 3, start=(2023, 10, 2), end=(2023, 10, 30)),
    ]
    monthly_df = audits.services_by_month(
        spark, write(agreement=agreements), since=date(2023, 10, 1)
    )
    counts = {
        (2023, 10): (1, 0),
        (2023, 11): (2, 0),
        (2023, 12): (1, 1),
        (2024, 1): (1, 0),
    }
    assert to_multiset(monthly_df) == to_multiset(
        (date(*month, 1), "WA", *count) for month, count in counts.items()
    )


def test_counts_blank_converted_and_failed_values_per_field(spark, write):
    def make_date_rows(*prefixes):
        return [
            {},
            *(
                {k: v for p in prefixes for k, v in split(p, 2023, 2, day).items()}
                for day in (28, 30)
            ),
        ]

    feed_values = [("", " "), ("2023-02-28", "1.5"), ("2023-02-30", "1d")]
    data_dir = write(
        meter=make_date_rows("install", "made"),
        agreement=make_date_rows("start", "end"),
        meter_event=make_date_rows("event"),
        meter_purchase=[("M", packed_date) for packed_date in (0, 1230228, 1230230)],
        location_account=[{"cycle": cycle} for cycle in (" ", "12", "12.0")],
        meter_attribute=[
            *(("M", "TC", value) for value in (None, "10", "ten")),
            ("M", "FX", "radio"),
        ],
        device_feed=enumerate(
            make_feed_line(device_install_date=day, latitude=n, longitude=n)
            for day, n in feed_values
        ),
    )
    fields = ["cycle", "multiplier", "longitude", "latitude"]
    fields += [
        f"{name}_date"
        for name in "install manufacture purchase start end event device_install".split()
    ]
    assert to_multiset(audits.conversion_losses(spark, data_dir)) == to_multiset(
        (field, 1, 1, 1) for field in fields
    )


def test_counts_violations_for_each_foreign_key(spark, write):
    data_dir = write(
        meter=[
            make_meter("M1", 1),
            make_meter("M2", 2),
            make_meter("M3", 2),
            make_meter("shelved", 0),
            make_meter("lost", None),
        ],
        meter_purchase=[("M1  ", 0), ("gone", 0), ("gone", 0), (None, 0)],
        meter_attribute=[("shelved", "FX", "r"), (" M1", "FX", "r")],
        meter_event=[make_event("m1", "S", 1), make_event("other", "R", 1)],
        location_address=[{"location_id": 1}],
        location_account=[{"location_id": 2}],
        service_point=[(1, "WA", 1, None), (2, "IR", 1, None)],
        agreement=[make_agreement(7, 2), make_agreement(8, 1), make_agreement(None, 2)],
        account_holder=[(7, "ONE")],
    )
    assert to_multiset(audits.broken_references(spark, data_dir)) == to_multiset(
        [
            ("meter_purchase", "meter", 4, 1, 2, 1),
            ("meter_attribute", "meter", 2, 0, 1, 1),
            ("meter_event", "meter", 2, 0, 2, 2),
            ("meter", "location_address", 4, 1, 2, 1),
            ("meter", "location_account", 4, 1, 1, 1),
            ("agreement", "location_account", 3, 0, 1, 1),
            ("meter", "service_point", 4, 1, 2, 1),
            ("agreement", "account_holder", 3, 1, 1, 1),
        ]
    )
