import math
from datetime import datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, raise_error

from curbstop.concurrency import run_concurrently
from curbstop.plans.reports import audit_feed
from curbstop.schemas import STORED_LAYER
from curbstop.sources import feed, files
from curbstop.sources.csv_files import read_csv, write_csv, write_partitioned_csv
from curbstop.sources.layer import LayerStore
from curbstop.sources.records import read_records
from curbstop.sources.scratch import (
    CHECKPOINT_SETTING,
    Scratch,
    get_result_scratch,
    materialize,
    get_shared_root,
    tidy,
)
from curbstop.sources.tables import MissingColumnsError, ParquetTables
from curbstop.sources.versions import (
    ConcurrentWriteError,
    VersionedFolder,
    replace_partition,
)
from tests.rows import make_feed_line
from tests.support import to_multiset, configured, read_csv_records, create_df

COLUMN_TYPES = {
    "name": "string",
    "n": "bigint",
    "value": "double",
    "at": "timestamp_ntz",
    "note": "string",
}

# Synthetic strings that exercise CSV quoting, escaping and encoding.
EDGE_CASE_STRINGS = [
    " ",
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    "\t",
    "\0",
    "#",
    "007",
    "null",
    "\ufeff",
    "\ufffd",
]
EDGE_CASE_STRINGS += ["".join(parts) for parts in product(EDGE_CASE_STRINGS, repeat=3)]
text_strategy = (
    st.none()
    | st.text(min_size=1)
    | st.lists(st.sampled_from(EDGE_CASE_STRINGS), min_size=1).map("".join)
)
timestamp_strategy = st.none() | st.datetimes().map(
    lambda timestamp: timestamp.replace(microsecond=0)
)
integer_strategy = st.none() | st.integers(-(2**63), 2**63 - 1)
row_strategy = st.tuples(
    text_strategy,
    integer_strategy,
    st.none() | st.floats(),
    timestamp_strategy,
    text_strategy,
)


@settings(max_examples=8)
@example(
    [
        (text, 1, math.nan, datetime(2023, 3, 12, 2, 30), text)
        for text in [*EDGE_CASE_STRINGS, "霧" * 100_000]
    ]
)
@example([(None,) * 5])
@example([])
@given(st.lists(row_strategy, min_size=20))
def test_csv_round_trip_preserves_rows(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv") / "table")
    assert write_csv(create_df(spark, COLUMN_TYPES, rows), path) == len(rows)
    assert to_multiset(read_csv(spark, path, COLUMN_TYPES)) == to_multiset(rows)


def test_read_csv_keeps_rows_with_malformed_values_and_invalid_bytes(spark, tmp_path):
    # The corrupt bytes are synthetic test data.
    lines = [
        b"name,n,value,at,note",
        b"caf\xc3\xa9\xff,12.0,1d,2023-02-30,\xe9x",
        b"name,n,value,at,note",
        b"short,+7",
    ]
    (tmp_path / "table.csv").write_bytes(b"\r\n".join(lines))
    df = read_csv(spark, str(tmp_path / "table.csv"), COLUMN_TYPES)
    assert to_multiset(df) == to_multiset(
        [("café", None, None, None, "x"), ("short", 7, None, None, None)]
    )


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "table.csv").write_text("n,name,value,at,note\n1,a,,,\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path / "table.csv"), COLUMN_TYPES).collect()


def test_empty_csv_partitions_include_header(spark, tmp_path):
    df = create_df(spark, "reason string, n int", [("found", 1), ("found", 2)])
    assert write_partitioned_csv(
        df, str(tmp_path / "by"), "reason", ["found", "none"]
    ) == {"found": 2, "none": 0}
    assert len(read_csv_records(tmp_path / "by/reason=found")) == 2
    assert [
        path.read_text() for path in (tmp_path / "by/reason=none").glob("*.csv")
    ] == ["n\n"]


def test_parses_one_row_per_feed_line(spark, tmp_path):
    # The malformed lines are synthetic test data.
    install_fields = {
        "latitude": " 35.7 ",
        "longitude": '"-78.8"',
        "device_install_date": "20240105010203",
    }
    parsed_values = (datetime(2024, 1, 5, 1, 2, 3), -78.8, 35.7)
    cases = {
        make_feed_line(
            radio="007 ", register='"a""b"', comment='"x, y"', **install_fields
        ): ("007 ", 'a"b', *parsed_values),
        make_feed_line(
            45, radio=" ", register='""', comment="gate\\", **install_fields
        ): (" ", None, *parsed_values),
        make_feed_line(5, radio="short"): ("short", None, None, None, None),
        make_feed_line(radio="Radio", latitude="1d", longitude='"35,7"'): (
            "Radio",
            None,
            None,
            None,
            None,
        ),
        "#,,,,hash": ("hash", None, None, None, None),
        "   ": (None,) * 5,
    }
    lines_df = create_df(spark, "line string", [(line,) for line in cases])
    feed.write_feed(lines_df, str(tmp_path / "feed"))
    assert (
        to_multiset(feed.read_feed(spark, str(tmp_path / "feed")))
        == to_multiset(feed.parse_lines(lines_df))
        == to_multiset(cases.values())
    )


def test_quoted_feed_fields_round_trip(spark):
    radios = [text for text in EDGE_CASE_STRINGS if "\n" not in text]
    lines = [
        (make_feed_line(radio='"{}"'.format(radio.replace('"', '""')), register="g"),)
        for radio in radios
    ]
    parsed_df = feed.parse_lines(create_df(spark, "line string", lines))
    assert to_multiset(parsed_df.select("radio", "register")) == to_multiset(
        (radio, "g") for radio in radios
    )


@pytest.mark.parametrize("piece_bytes", ["128m", "301"])
def test_preserves_multiline_records_across_input_splits(spark, tmp_path, piece_bytes):
    # The comments and malformed lines are synthetic test data.
    comments = [
        "plain",
        "gate,\nleft",
        ",\n",
        ",\n",
        "\n,",
        'a "b"\n\n"c"',
        "x\r\ny",
        "long\n" * 200,
        "a,b",
    ] * 3
    quoted_comments = ['"{}"'.format(text.replace('"', '""')) for text in comments]
    lines = [
        make_feed_line(
            38 + n % 4,
            radio=str(n),
            register="g" if n % 5 else '"g\n"',
            comment=text,
            latitude="35.7",
        )
        for n, text in enumerate(quoted_comments)
    ]
    malformed_lines = [',,,,unclosed,"oops', ",,,,after", ',,,,stray,5" pipe']
    (tmp_path / "a.csv").write_bytes(
        "\r\n".join([*lines[:10], *malformed_lines, *lines[10:20]]).encode()
    )
    (tmp_path / "b.csv").write_bytes(
        "".join(f"{line}\n" for line in lines[20:]).encode()
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": piece_bytes}):
        assert to_multiset(read_records(spark, str(tmp_path))) == to_multiset(
            zip([*lines, *malformed_lines])
        )
    audit_df = audit_feed(spark, str(tmp_path / "b.csv"), str(tmp_path / "run"))
    expected = [
        (
            str(n),
            35.7,
            text,
            38 + n % 4,
            lines[n].count("\n") + 1,
            ("short", "short", "ok", "long")[n % 4],
        )
        for n, text in enumerate(comments)
    ][20:]
    assert to_multiset(
        audit_df.select("radio", "latitude", "comment", "n_fields", "n_lines", "layout")
    ) == to_multiset(expected)
    report_rows = read_csv_records(tmp_path / "run/bad_data/irregular_feed_records")
    assert sorted(row["radio"] for row in report_rows) == [
        row[0] for row in expected if row[-1] != "ok"
    ]


def test_missing_columns_error_includes_column_name(spark, tmp_path):
    create_df(spark, STORED_LAYER, []).drop("radio").write.parquet(
        str(tmp_path / "meter_layer.parquet")
    )
    with pytest.raises(MissingColumnsError, match="lacks the columns: radio"):
        ParquetTables(spark, str(tmp_path))["meter_layer"]


def test_failed_write_preserves_previous_layer_version(spark, tmp_path):
    def make_layer_df(*object_ids):
        return create_df(
            spark, STORED_LAYER, [{"object_id": object_id} for object_id in object_ids]
        )

    store = LayerStore(spark, str(tmp_path), lambda: make_layer_df(1))
    assert store.flat().count() == 1
    store.rewrite(lambda _: make_layer_df(1, 2), "second")
    with pytest.raises(PySparkException, match="disk full"):
        store.rewrite(
            lambda df: df.withColumn("radio", raise_error("disk full").cast("string")),
            "broken",
        )
    assert store.flat().count() == 2
    store.rewrite(lambda _: make_layer_df(1, 2, 3), "third")
    assert [version.label for version in store.newest_first()] == ["third", "second"]


def test_commit_does_not_overwrite_concurrent_commit(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))

    def write_after_concurrent_commit(path, mode, **_):
        folder.commit(spark.range(1), "quick", None)
        spark.range(2).write.options(**files.NO_SUCCESS_MARKER_OPTIONS).parquet(
            path, mode
        )

    mock_df = Mock(
        **{"write.options.return_value.parquet": write_after_concurrent_commit}
    )
    with pytest.raises(ConcurrentWriteError):
        folder.commit(mock_df, "slow", None)
    assert [version.label for version in folder.newest_first()] == ["quick"]


def test_writer_prunes_only_its_own_unreferenced_versions(spark, tmp_path):
    VersionedFolder(spark, str(tmp_path)).commit(spark.range(1), "earlier", None)
    folder = VersionedFolder(spark, str(tmp_path), keep=2)
    for label in "abc":
        folder.commit(spark.range(1), label, folder.latest())
    assert [version.label for version in folder.newest_first()] == ["c", "b", "earlier"]
    referenced_paths = [folder.latest().path]
    for label in "def":
        folder.commit(spark.range(1), label, folder.latest(), uses=referenced_paths)
    assert [version.label for version in folder.newest_first()] == [
        "f",
        "e",
        "c",
        "earlier",
    ]


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    df = spark.range(1000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    assert (
        write_csv(df, str(tmp_path / "report"))
        == len(read_csv_records(tmp_path / "report"))
        == 1000
    )
    materialized_df, n_rows = Scratch().materialize_counting(df, "numbers")
    assert n_rows == materialized_df.count() == 1000


def test_replace_partition_preserves_other_partitions(spark, tmp_path):
    for partition, value in [("day=1", 1), ("day=2", 2), ("day=1", 3)]:
        replace_partition(
            create_df(spark, "n int", [(value,)]), str(tmp_path), partition
        )
    assert to_multiset(spark.read.parquet(str(tmp_path))) == to_multiset(
        [(3, 1), (2, 2)]
    )


def test_archives_existing_output(spark, tmp_path):
    (tmp_path / "report").write_text("earlier")
    files.archive_existing_output(spark, str(tmp_path), "report", "absent")
    assert not (tmp_path / "report").exists()
    assert [path.read_text() for path in tmp_path.glob("_superseded/*/report")] == [
        "earlier"
    ]


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.ManagedFolder(spark, str(tmp_path))


def test_scratch_tables_are_stored_under_shared_root_and_deleted_on_exit(spark):
    with Scratch() as scratch:
        materialized_df, n_even = scratch.materialize_counting(
            spark.range(5), "numbers", col("id") % 2 == 0
        )
        path = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert n_even == 3 and path.is_relative_to(
            urlparse(get_shared_root(spark)).path
        )
    assert not path.exists()


def test_scratch_cleanup_keeps_only_result_on_success_and_nothing_on_failure(spark):
    @tidy
    def run_job(column):
        intermediate_dfs = run_concurrently(
            spark, [lambda: materialize(spark.range(3), "step")] * 2
        )
        return (
            Scratch(within=get_result_scratch())
            .materialize(intermediate_dfs[0], "result")
            .select(column)
        )

    existing_dirs = set(files.list_subfolders(spark, get_shared_root(spark)))
    with pytest.raises(AnalysisException):
        run_job("absent")
    assert run_job("id").count() == 3
    assert [
        name.split("-")[1]
        for name in set(files.list_subfolders(spark, get_shared_root(spark)))
        - existing_dirs
    ] == ["result"]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
    assert (
        get_shared_root(
            SimpleNamespace(
                conf={CHECKPOINT_SETTING: "hdfs:///x"}, sparkContext=context
            )
        )
        == "hdfs:///x"
    )
