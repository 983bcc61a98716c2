"""The run archive: one folder per day, named YYYYMMDD."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import SparkSession

from curbstop.sources import files

log = logging.getLogger(__name__)

DAY_FORMAT = "%Y%m%d"
MAX_RETAINED_RUNS = 30

KEPT = "kept"
REMOVED = "removed"
EXPIRED = "expired"
IGNORED = "ignored"


class RunFolders:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._own: dict[str, files.ManagedFolder] = {}

    def path(self, run_date: date) -> str:
        return f"{self.root}/{run_date.strftime(DAY_FORMAT)}"

    def make(self, run_date: date) -> str:
        """Create the folder for `run_date` if it does not exist, and return its path."""
        if not files.exists(self.spark, self.path(run_date)):
            self._own[run_date.strftime(DAY_FORMAT)] = files.ManagedFolder(
                self.spark, self.path(run_date)
            )
        return self.path(run_date)

    def retain(self, max_runs: int = MAX_RETAINED_RUNS) -> dict[str, str]:
        """Retain the latest `max_runs` run folders and return the outcome for each entry directly under the root.

        An older folder is removed if this instance created it. One from an earlier run is only reported as expired,
        leaving deletion to its owner. Files, and folders whose names are not valid dates, are ignored.
        """
        entries = files.list_entries(self.spark, self.root)
        outcomes = dict.fromkeys(entries, IGNORED)
        for rank, name in enumerate(
            name
            for name in reversed(entries)
            if entries[name] and is_date_folder_name(name)
        ):
            if rank < max_runs:
                outcomes[name] = KEPT
            elif name in self._own:
                self._own.pop(name).remove()
                outcomes[name] = REMOVED
                log.info("Removed %s/%s.", self.root, name)
            else:
                outcomes[name] = EXPIRED
                log.warning(
                    "%s/%s is not among the newest %d run folders and can be deleted.",
                    self.root,
                    name,
                    max_runs,
                )
        return outcomes


def is_date_folder_name(name: str) -> bool:
    try:
        return datetime.strptime(name, DAY_FORMAT).strftime(DAY_FORMAT) == name
    except ValueError:
        return False
