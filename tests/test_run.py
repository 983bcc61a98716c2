"""Tests for the daily run: output folder, run modes, failures and reruns."""

import re
import shutil
from dataclasses import replace
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from curbstop import cli
from curbstop.jobs import sql
from curbstop.jobs.workspace import Workspace
from curbstop.plans import run
from curbstop.settings import DEFAULTS
from curbstop.sources.run_folders import RunFolders
from tests.support import read_csv_records

AS_OF_ARGS = ["--as-of", "2024-01-15"]


@pytest.fixture(scope="module")
def dry_output(spark, tiny_dir, tmp_path_factory):
    """Execute a CLI dry run with a CSV feed and return its output directory."""
    output_dir = tmp_path_factory.mktemp("output")
    lines = pq.read_table(f"{tiny_dir}/device_feed.parquet")["line"].to_pylist()
    (output_dir / "feed.csv").write_text("\r\n".join(lines), encoding="utf-8")
    cli.main(
        [
            "sync",
            "--data",
            tiny_dir,
            "--feed",
            f"{output_dir}/feed.csv",
            "--output",
            str(output_dir),
            *AS_OF_ARGS,
            "--dry-run",
        ]
    )
    return output_dir


@pytest.fixture
def output(dry_output, tmp_path):
    return shutil.copytree(dry_output, tmp_path / "output")


def make_workspace(spark, data_dir, output_dir):
    return Workspace(spark, data_dir, replace(DEFAULTS, output_dir=str(output_dir)))


def find_report_folders(group_folder):
    return {path.parent for path in group_folder.rglob("*.csv")}


def test_saved_service_extract_is_sorted_by_id(dry_output):
    ids = [
        row["service_id"]
        for row in read_csv_records(dry_output / "runs/20240115/inputs/services")
    ]
    assert ids and ids == sorted(
        ids, key=lambda service_id: (not service_id, service_id)
    )


def test_dry_run_does_not_write_layer(dry_output):
    assert not (dry_output / "layer").exists()


def test_replay_with_missing_input_fails_before_writing_reports(
    spark, dry_output, tmp_path, capsys
):
    for name in ("services", "device_feed", "layer"):
        shutil.copytree(
            dry_output / "runs/20240115/inputs" / name, tmp_path / "inputs" / name
        )
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            [
                "sync",
                "--output",
                str(tmp_path),
                "--run-folder",
                str(tmp_path),
                "--replay",
                "--dry-run",
            ]
        )
    assert (
        exc_info.value.code == 1
        and "inputs/inventory missing" in capsys.readouterr().err
    )
    assert [path.name for path in tmp_path.iterdir()] == ["inputs"]


def test_retention_keeps_latest_30_run_folders_and_preserves_unrelated_paths(
    spark, tmp_path
):
    runs = RunFolders(spark, str(tmp_path))
    folder_names = [
        runs.make(DEFAULTS.as_of - timedelta(days=age))[-8:] for age in range(32)
    ]
    for name in ("20200101", "20231131", "2023111", "reviewed"):
        (tmp_path / name).mkdir()
    (tmp_path / "20230101").write_text("a file")
    unrelated_statuses = {"20200101": "expired"} | dict.fromkeys(
        ["20231131", "2023111", "reviewed", "20230101"], "ignored"
    )
    retained_statuses = dict.fromkeys(folder_names[:30], "kept") | unrelated_statuses
    assert runs.retain() == retained_statuses | dict.fromkeys(
        folder_names[30:], "removed"
    )
    assert runs.retain() == retained_statuses and {
        path.name for path in tmp_path.iterdir()
    } == set(retained_statuses)


def test_every_job_is_documented(request):
    documented_jobs = re.findall(
        r"^\| `(\w+)`",
        (request.path.parent.parent / "JOBS.md").read_text(),
        re.MULTILINE,
    )
    assert sorted(documented_jobs) == sorted(cli.all_jobs())
