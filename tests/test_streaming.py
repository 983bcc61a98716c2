"""Streaming tests for late data, duplicates and failure recovery. Full-table results are compared with SQL elsewhere."""

import random
import shutil
from dataclasses import replace
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit
from curbstop.plans.changes import merge_in_order
from curbstop.schemas import NUMBERED_CHANGE, SOURCE_TABLES, STORED_LAYER
from curbstop.sources import files
from curbstop.sources.layer import LayerStore, flatten_layer
from curbstop.sources.versions import VersionedFolder
from curbstop.streaming import devices, events, layer
from curbstop.streaming.inbox import Inbox
from curbstop.streaming.keyed_table import KeyedTable
from tests.rows import drawn, make_event, make_feed_line, service
from tests.support import to_multiset, configured, get_final_plan, create_df

DEVICE_FEED_TABLE = SOURCE_TABLES["device_feed"]


def inject_failure_after(func):
    def call_then_fail(*args, **kwargs):
        func(*args, **kwargs)
        raise ConnectionError("cluster lost")

    return call_then_fail


@pytest.fixture
def stream(spark, tmp_path, monkeypatch):
    """Return a function that streams batches through a job. The last batch fails after its first write and is retried."""

    def run_batches(make_job, schema, *batches, fail_after=(VersionedFolder, "commit")):
        inbox = Inbox(spark, str(tmp_path / "inbox"), schema)
        for batch_index, rows in enumerate(batches):
            inbox.stage(create_df(spark, schema, rows), lit(0))
            if batch_index == len(batches) - 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="cluster lost"
                ):
                    patch.setattr(
                        *fail_after, inject_failure_after(getattr(*fail_after))
                    )
                    inbox.feed(
                        make_job(inbox.stream(in_order=True), str(tmp_path / "job"))
                    )
            result_df = inbox.feed(
                make_job(inbox.stream(in_order=True), str(tmp_path / "job"))
            )
        return result_df

    return run_batches


def make_numbered_feed_line(line_no, radio, register="g", message_time="", **position):
    return line_no, make_feed_line(
        radio=radio, register=register, message_time=message_time, **position
    )


def test_older_message_does_not_overwrite_newer_message(stream):
    result_df = stream(
        devices.newest_messages,
        SOURCE_TABLES["device_feed"],
        [
            make_numbered_feed_line(1, "late", "new", "2024-01-14"),
            make_numbered_feed_line(2, "tie", "first", "2024-01-14"),
            make_numbered_feed_line(3, ""),
        ],
        [
            make_numbered_feed_line(4, "late", "old", "2020-01-01"),
            make_numbered_feed_line(5, "late", "undated"),
            make_numbered_feed_line(6, "tie", "", "2024-01-14"),
        ],
    )
    expected = [("late", 1, "new", 3), ("tie", 6, None, 2)]
    assert to_multiset(
        result_df.select("radio", "line_no", "register", "n_lines")
    ) == to_multiset(expected)


def test_detects_duplicate_identifiers_across_batches(stream):
    result_df = stream(
        devices.repeated_identifiers,
        SOURCE_TABLES["device_feed"],
        [
            make_numbered_feed_line(1, "r1", "g1"),
            make_numbered_feed_line(2, "r2", "g2"),
        ],
        [
            make_numbered_feed_line(7, "r1", "g3"),
            make_numbered_feed_line(8, "r2", ""),
            make_numbered_feed_line(9, "g2", "r2"),
        ],
    )
    assert to_multiset(result_df) == to_multiset([("radio", "r1", 2, 1, 7)])


def test_keeps_latest_events_including_ties_across_batches(stream):
    result_df = stream(
        events.latest_events,
        SOURCE_TABLES["meter_event"],
        [
            make_event("ties", "S", 75),
            make_event("outranked", "S", 75),
            make_event("outranked", "O", 75),
            make_event("late", "S", 5),
        ],
        [
            make_event("ties", "O", 75),
            make_event("outranked", "O", 200),
            make_event("late", "O", 5, (1999, 1, 1)),
        ],
    )
    expected = [
        ("ties", "INSTALL"),
        ("ties", "REMOVE"),
        ("outranked", "REMOVE"),
        ("late", "INSTALL"),
    ]
    assert to_multiset(
        result_df.select("meter_number", "last_event_type")
    ) == to_multiset(expected)


def test_daily_counts_include_late_events_and_ignore_duplicates(stream):
    old_date = (1999, 1, 1)
    result_df = stream(
        events.daily_installs,
        SOURCE_TABLES["meter_event"],
        [
            make_event("a", "S", 1, old_date),
            make_event("a", "S", 1, old_date),
            make_event("b", "O", 275),
        ],
        [
            make_event("a  ", "S", 1, old_date),
            make_event("c", "S", 1, old_date),
            make_event("d", "S", 1, (2023, 2, 30)),
        ],
    )
    assert to_multiset(result_df) == to_multiset(
        [(date(1999, 1, 1), 2, 0), (date(2023, 5, 1), 0, 1)]
    )


def test_backfill_keeps_first_valid_position(spark, stream, tmp_path):
    rows = [
        drawn(1),
        drawn(2, shape=None),
        drawn(3, shape=None),
        *(drawn(4, shape=None, object_id=n) for n in (4, 5)),
    ]
    store = LayerStore(
        spark, str(tmp_path / "layer"), lambda: create_df(spark, STORED_LAYER, rows)
    )
    first_position = {"latitude": "35.79", "longitude": "-78.78"}
    second_position = {"latitude": "36.5", "longitude": "-78.8"}
    result_df = stream(
        partial(layer.backfill_points, layer=store),
        SOURCE_TABLES["device_feed"],
        [
            make_numbered_feed_line(1, "r3", "g3"),
            make_numbered_feed_line(2, "r2", "g2", **first_position),
            make_numbered_feed_line(3, "r2", "g2", **second_position),
        ],
        [
            make_numbered_feed_line(10 + n, f"r{n}", f"g{n}", **second_position)
            for n in (1, 2, 3, 4)
        ],
    )
    expected = [
        (1, 2000100.0, None),
        (2, 2065245.3, 2),
        (3, 2058793.1, 13),
        (4, None, None),
        (5, None, None),
    ]
    assert to_multiset(
        result_df.select("object_id", "x", "source_line_no")
    ) == to_multiset(expected)


def test_duplicate_changes_are_merged_or_rejected_exactly_once(spark, stream, tmp_path):
    store = LayerStore(
        spark,
        str(tmp_path / "layer"),
        lambda: create_df(spark, STORED_LAYER, [drawn(1), drawn(2)]),
    )
    changes = [
        service(1, action="update", address=None, status=1),
        {"service_id": "S2", "action": "remove", "status": 2},
        service(3, action="add", status=0),
        service(4, action="add", status=0, cycle=None),
    ]
    result_df = stream(
        partial(layer.merge_change_stream, layer=store),
        NUMBERED_CHANGE,
        changes[1:] * 2,
        changes * 2,
    )
    expected = [("S1", None, 1), ("S2", "12 OAK ST", 2), ("S3", "12 OAK ST", 0)]
    assert to_multiset(
        result_df.select("service_id", "address", "status")
    ) == to_multiset(expected)
    assert to_multiset(
        layer.get_rejected_adds_table(spark, str(tmp_path / "job"))
        .read()
        .select("service_id")
    ) == to_multiset([("S4",)])


def test_merges_changes_in_order_and_ignores_late_duplicates(spark, stream, tmp_path):
    store = LayerStore(
        spark,
        str(tmp_path / "layer"),
        lambda: create_df(spark, STORED_LAYER, [drawn(1)]),
    )
    first_batch = [
        service(1, change_no=2, action="remove", status=2),
        service(1, change_no=1, action="update", address="ELM", status=1),
        service(2, change_no=4, action="update", address="ASH", status=1),
        service(2, change_no=3, action="add", status=0),
    ]
    second_batch = [
        first_batch[1],
        service(3, change_no=5, action="update", address="FIR"),
        service(3, change_no=6, action="add"),
    ]
    make_job = partial(layer.merge_change_stream, layer=store)
    result_df = stream(
        make_job,
        NUMBERED_CHANGE,
        first_batch,
        second_batch,
        fail_after=(LayerStore, "rewrite_services"),
    )
    expected = [("S1", "ELM", 2), ("S2", "ASH", 1), ("S3", "12 OAK ST", None)]
    assert to_multiset(
        result_df.select("service_id", "address", "status")
    ) == to_multiset(expected)


def test_batch_merge_matches_applying_changes_sequentially(spark):
    random_choice = random.Random(5).choice
    changes = []
    for change_no in range(200):
        action = random_choice(["add", "update", "update", "remove"])
        coordinate = random_choice([None, 0.0, change_no + 1.0])
        values = {
            "address": str(change_no),
            "status": change_no,
            "x": coordinate,
            "y": coordinate,
            "cycle": random_choice([1, 1, None]),
        }
        changes.append(
            service(
                random_choice(range(40)), change_no=change_no, action=action, **values
            )
        )
    expected = {f"S{n}": ["12 OAK ST", 1, None] for n in range(20)}
    for change in changes:
        row = expected.get(change["service_id"])
        if row is None and change["action"] == "add" and change["cycle"]:
            expected[change["service_id"]] = [
                change["address"],
                change["status"],
                change["x"],
            ]
        elif row and change["action"] == "update":
            row[:] = (
                change["address"],
                change["status"],
                row[2] or change["x"] or row[2],
            )
        elif row and change["action"] == "remove":
            row[1] = change["status"]
    stored_df = create_df(
        spark, STORED_LAYER, [drawn(n, shape=None) for n in range(20)]
    )
    merged_df = flatten_layer(
        merge_in_order(stored_df, create_df(spark, NUMBERED_CHANGE, changes[::-1]))
    )
    assert to_multiset(
        merged_df.select("service_id", "address", "status", "x")
    ) == to_multiset((k, *v) for k, v in expected.items())


def test_matches_lines_exactly_once_after_failure_without_shuffling_billing(
    spark, stream
):
    billing_df = create_df(
        spark,
        "service_id string, radio string, register string",
        [("S1", "r1", "g1"), (None, "r2", "g2")],
    )
    lookup_df = devices.build_identifier_lookup(billing_df)
    result_df = stream(
        partial(devices.match_with_billing, holders=lookup_df),
        DEVICE_FEED_TABLE,
        [
            make_numbered_feed_line(1, "r1", "g1"),
            make_numbered_feed_line(2, "r1", "g2"),
            make_numbered_feed_line(3, "", "g1"),
        ],
        [
            make_numbered_feed_line(4, "rX", "g1"),
            make_numbered_feed_line(5, "r1", "gX"),
            make_numbered_feed_line(6, "g1", "r1"),
            make_numbered_feed_line(7, "r2", "g2"),
        ],
        fail_after=(devices, "replace_partition"),
    )
    assert to_multiset(result_df.drop("radio", "register")) == to_multiset(
        [
            (1, "exact", "S1", "S1"),
            (2, "crossed", "S1", None),
            (4, "wrong_radio", None, "S1"),
            (5, "wrong_register", "S1", None),
            (6, "unmatched", None, None),
            (7, "exact", None, None),
        ]
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_lines = get_final_plan(
            devices.match_feed_lines(
                result_df.select("line_no", "radio", "register"), lookup_df
            )
        ).splitlines()
    scan_index = next(
        index for index, line in enumerate(plan_lines) if "InMemoryTableScan" in line
    )
    assert not any(
        "Exchange" in line for line in plan_lines[scan_index - 4 : scan_index]
    )
    lookup_df.unpersist()


def test_shared_inbox_ingests_late_and_renumbered_lines_in_bounded_batches(
    spark, tmp_path
):
    inbox = Inbox(spark, str(tmp_path / "inbox"), DEVICE_FEED_TABLE)
    table_path = str(tmp_path / "feed")

    def run_ingest(job_name, lines=None):
        if lines is not None:
            create_df(spark, DEVICE_FEED_TABLE, lines).coalesce(1).write.parquet(
                table_path, mode="overwrite"
            )
        result_df = inbox.load(
            devices.ingest(inbox.stream(), str(tmp_path / job_name)),
            table_path,
            "line_no",
        )
        return to_multiset(result_df.select("line_no", "radio", "destination"))

    assert not run_ingest("first", [])
    lines = [
        make_numbered_feed_line(line_no, f"r{line_no}") for line_no in range(2, 42)
    ]
    inbox.batch_bytes = 300
    run_ingest("first", lines)
    assert len(files.list_subfolders(spark, inbox.path)) > 3
    expected = [
        *((n, f"r{n}", "accepted") for n in range(2, 42)),
        (1, None, "quarantine"),
        (2, "anew", "accepted"),
    ]
    assert run_ingest(
        "first",
        [
            make_numbered_feed_line(1, ""),
            make_numbered_feed_line(2, "anew"),
            *lines[1:],
        ],
    ) == to_multiset(expected)
    assert len(list(tmp_path.glob("first/result/destination=*"))) == 2
    inbox.batch_bytes = 2**20
    assert (
        run_ingest("second") == to_multiset(expected)
        and len(list(tmp_path.glob("second/progress/commits/[0-9]*"))) > 1
    )


def test_keyed_table_compaction_preserves_upserted_rows(spark, tmp_path):
    schema = "key string, n int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], max_deltas=2)
    expected = {}
    for batch_id, batch in enumerate(
        [{"a": 1, None: 1}, {"a": None, "b": 2}, {None: 3, "b": 3}, {"c": 4}, {}]
    ):
        table.upsert(create_df(spark, schema, batch.items()), batch_id)
        expected |= batch
        assert to_multiset(table.read()) == to_multiset(expected.items())
    assert [version.label[0] for version in table.newest_first()] == [
        "d",
        "f",
        "d",
        "d",
        "f",
    ]
