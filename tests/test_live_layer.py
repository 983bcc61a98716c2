"""Tests for the versioned layer store: new exports, concurrent writers, bucketing, audit log, history and rollback."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when
from curbstop.plans.rollback import roll_back, revert_changes
from curbstop.plans.run import MissingInputError, apply_changes
from curbstop.schemas import CHANGE, STORED_LAYER
from curbstop.settings import DEFAULTS
from curbstop.sources.layer import LayerStore, flatten_layer
from curbstop.sources.versions import ConcurrentWriteError
from tests.rows import SURVEYED_POINT, drawn, service
from tests.support import to_multiset, create_df, collect_records


def make_layer_store(spark, path, rows):
    return LayerStore(spark, str(path), lambda: create_df(spark, STORED_LAYER, rows))


def test_commit_rejects_stale_base_version(spark, tmp_path):
    slow_writer, fast_writer = (
        make_layer_store(spark, tmp_path, [drawn(1)]) for _ in range(2)
    )
    base_version = slow_writer.live()
    fast_writer.rewrite(
        lambda df: df.union(create_df(spark, STORED_LAYER, [drawn(2)])), "quick"
    )
    with pytest.raises(ConcurrentWriteError):
        slow_writer.rewrite(lambda df: df, "slow", base_version)
    assert slow_writer.flat().count() == 2


def test_changes_are_not_applied_if_logging_fails(spark, tmp_path):
    store = make_layer_store(spark, tmp_path, [drawn(1)])
    store.log.record = Mock(side_effect=OSError("disk full"))
    with pytest.raises(OSError, match="disk full"):
        apply_changes(
            store,
            create_df(spark, CHANGE, [service(1, action="remove", status=2)]),
            None,
            DEFAULTS.as_of,
            "run",
        )
    assert store.latest() is None


def test_single_row_update_rewrites_one_bucket_and_versions_remain_complete(
    spark, tmp_path
):
    store = make_layer_store(
        spark, tmp_path, [*map(drawn, range(100)), drawn(100, service_id=None)]
    )
    store.keep = 2
    for number in range(4):
        status = when(col("object_id") == number, 9).otherwise(col("status"))
        affected_ids = create_df(spark, "service_id string", [(f"S{number}",)])
        version = store.rewrite_services(
            affected_ids, lambda df: df.withColumn("status", status), str(number)
        )
    assert len(list(Path(version.path).glob("bucket=*"))) == 1
    latest, previous, *_ = store.newest_first()
    assert (
        to_multiset(store.read(latest).select("status"))
        == to_multiset(store.flat().select("status"))
        == {(9,): 4, (1,): 97}
    )
    assert to_multiset(store.read(previous).select("status")) == {(9,): 3, (1,): 98}


def test_revert_changes_preserves_later_edits_and_is_idempotent(spark):
    original_rows = [
        drawn(1, address=None, shape=None),
        drawn(2, address="OLD", shape=None),
    ]
    original_rows += [drawn(3), drawn(4, object_id=None)]
    plan = [
        service(number, action="update", status=1, x=5.0, y=6.0) for number in (1, 2)
    ]
    plan += [service(number, action="remove", status=2) for number in (3, 4)]
    plan += [
        service(5, action="add", status=0),
        service(6, action="add", status=0, cycle=None),
    ]
    live_rows = [
        drawn(1, shape={"x": 5.0, "y": 6.0}, radio="NEW"),
        drawn(2),
        drawn(3, status=7),
        drawn(4, status=2),
    ]
    live_rows += [drawn(5), drawn(6)]

    def revert(df):
        return revert_changes(
            df,
            flatten_layer(create_df(spark, STORED_LAYER, original_rows)),
            create_df(spark, CHANGE, plan),
        )

    reverted_df = revert(create_df(spark, STORED_LAYER, live_rows))
    assert to_multiset(
        reverted_df.select(
            "object_id",
            "address",
            "radio",
            "shape.x",
            "status",
            "n_restored",
            "n_conflicts",
        )
    ) == to_multiset(
        [
            (1, None, "NEW", None, 1, 2, 0),
            (2, "OLD", "r2", SURVEYED_POINT["x"], 1, 1, 1),
            (3, "12 OAK ST", "r3", SURVEYED_POINT["x"], 7, 0, 1),
            (4, "12 OAK ST", "r4", SURVEYED_POINT["x"], 1, 1, 0),
            (5, "12 OAK ST", "r5", SURVEYED_POINT["x"], 2, 0, 0),
            (6, "12 OAK ST", "r6", SURVEYED_POINT["x"], 1, 0, 0),
        ]
    )
    assert to_multiset(
        flatten_layer(
            revert(create_df(spark, STORED_LAYER, collect_records(reverted_df)))
        )
    ) == to_multiset(flatten_layer(reverted_df))


def test_rollback_with_missing_inputs_fails_without_writing(spark, tmp_path):
    with pytest.raises(MissingInputError, match="inputs/layer, output/adds"):
        roll_back(
            spark,
            make_layer_store(spark, tmp_path / "layer", [drawn(1)]),
            str(tmp_path / "run"),
        )
    assert not list(tmp_path.iterdir())
