"""Command-line interface: `curbstop sync` runs the daily sync, and `curbstop job NAME` runs a single job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from curbstop.config import Config, ConfigError, load_config
from curbstop.jobs import (
    audits,
    changes,
    cleaning,
    diagnostics,
    estimates,
    extracts,
    streams,
    sync,
)
from curbstop.jobs.workspace import Workspace
from curbstop.plans.reports import audit_feed, replace_csv
from curbstop.plans.rollback import COUNT_COLUMNS, roll_back
from curbstop.plans.run import MissingInputError, synchronize
from curbstop.session import build_session, set_defaults, shuffle_sizing
from curbstop.sources.database import DatabaseTables
from curbstop.sources.run_folders import RunFolders
from curbstop.sources.tables import MissingColumnsError
from curbstop.sources.versions import ConcurrentWriteError

log = logging.getLogger(__name__)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: function
        for module in (
            sync,
            extracts,
            cleaning,
            changes,
            diagnostics,
            audits,
            streams,
            estimates,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        print(
            "\n".join(
                f"{name:28}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in all_jobs().items()
            )
        )
        return
    config = load_config(arguments.config) if arguments.config else Config()
    output_dir = arguments.output or config.settings.output_dir
    if not output_dir:
        parser.error(
            "name an output folder, with --output or as settings.output_dir in the configuration"
        )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("curbstop").setLevel(logging.INFO)
    spark = build_session()
    settings = replace(
        config.settings,
        as_of=arguments.as_of,
        output_dir=output_dir,
        layer_export=arguments.layer or config.settings.layer_export,
        feed_files=arguments.feed or config.settings.feed_files,
        billing=config.database
        and DatabaseTables(spark, config.database, config.fetches),
    )
    workspace = Workspace(spark, arguments.data, settings)
    set_defaults(spark, shuffle_sizing(spark, workspace.tables.size()))
    try:
        arguments.run(workspace, config, arguments)
    except (
        ConfigError,
        MissingInputError,
        MissingColumnsError,
        ConcurrentWriteError,
    ) as error:
        parser.exit(1, f"{error}\n")


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data",
        default=".",
        help="folder that holds the source tables as NAME.parquet",
    )
    common_parser.add_argument(
        "--output", help="folder for run folders and the stored layer"
    )
    common_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="business date (today)",
    )
    common_parser.add_argument(
        "--feed",
        help="the device feed's CSV file or folder, instead of the table device_feed",
    )
    common_parser.add_argument(
        "--layer",
        help="the map's newest export as Parquet, instead of the table meter_layer",
    )
    common_parser.add_argument(
        "--config", help="TOML file with settings and the billing database"
    )

    parser = argparse.ArgumentParser(
        prog="curbstop",
        description="Keep a meter map in line with billing and devices.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    sync_parser = subparsers.add_parser(
        "sync", parents=[common_parser], help="the daily run"
    )
    sync_parser.add_argument(
        "--run-folder", help="use this instead of OUTPUT/runs/YYYYMMDD"
    )
    sync_parser.add_argument(
        "--replay",
        action="store_true",
        help="plan from the inputs saved in the run folder",
    )
    sync_parser.add_argument(
        "--dry-run", action="store_true", help="leave the layer unchanged"
    )
    sync_parser.set_defaults(run=_sync)

    rollback_parser = subparsers.add_parser(
        "rollback",
        parents=[common_parser],
        help="take back an applied run, keeping later edits",
    )
    rollback_parser.add_argument(
        "--run-folder", help="use this instead of OUTPUT/runs/YYYYMMDD"
    )
    rollback_parser.set_defaults(run=_roll_back)

    audit_parser = subparsers.add_parser(
        "audit-feed",
        parents=[common_parser],
        help="find the short and long records in --feed",
    )
    audit_parser.set_defaults(run=_audit_feed)

    job_parser = subparsers.add_parser(
        "job",
        parents=[common_parser],
        help="one job, saved as CSV under OUTPUT/single_runs",
    )
    job_parser.add_argument("name", choices=all_jobs(), metavar="NAME")
    job_parser.set_defaults(run=_job)

    fetch_parser = subparsers.add_parser(
        "fetch",
        parents=[common_parser],
        help="one configured database query, likewise as CSV",
    )
    fetch_parser.add_argument("name", metavar="NAME")
    fetch_parser.set_defaults(run=_fetch)
    return parser


def _sync(workspace: Workspace, config: Config, arguments: argparse.Namespace) -> None:
    run_folder = arguments.run_folder or workspace.daily_run_folder
    synchronize(
        workspace.spark,
        workspace.tables,
        workspace.layer,
        as_of=arguments.as_of,
        run_folder=run_folder,
        replay=arguments.replay,
        dry_run=arguments.dry_run,
        settings=workspace.settings,
    )
    log.info(
        "Reports are in %s. The layer is %s.",
        run_folder,
        "unchanged" if arguments.dry_run else "up to date",
    )
    RunFolders(workspace.spark, workspace.runs_root).retain()


def _roll_back(
    workspace: Workspace, config: Config, arguments: argparse.Namespace
) -> None:
    result = roll_back(
        workspace.spark,
        workspace.layer,
        arguments.run_folder or workspace.daily_run_folder,
    )
    _save_result(
        result.filter(f"{' + '.join(COUNT_COLUMNS)} > 0"), workspace, "rollback"
    )


def _audit_feed(
    workspace: Workspace, config: Config, arguments: argparse.Namespace
) -> None:
    if not workspace.settings.feed_files:
        raise ConfigError("Name the feed's CSV file or folder with --feed.")
    _save_result(
        audit_feed(
            workspace.spark, workspace.settings.feed_files, workspace.run_folder
        ),
        workspace,
        "feed_records",
    )


def _job(workspace: Workspace, config: Config, arguments: argparse.Namespace) -> None:
    result = all_jobs()[arguments.name](
        workspace.spark, arguments.data, workspace.settings
    )
    _save_result(result, workspace, arguments.name)


def _fetch(workspace: Workspace, config: Config, arguments: argparse.Namespace) -> None:
    _save_result(
        config.fetch(workspace.spark, arguments.name), workspace, arguments.name
    )


def _save_result(result: DataFrame, workspace: Workspace, name: str) -> None:
    n_rows = replace_csv(result, workspace.run_folder, f"results/{name}")
    log.info("Wrote %d rows to %s/results/%s", n_rows, workspace.run_folder, name)
