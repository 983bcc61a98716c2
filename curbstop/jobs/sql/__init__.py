"""Reference implementations of the jobs in DuckDB SQL, used to verify their results independently.

The queries reference the source tables by name and favour obvious correctness over performance.
A file can declare dependencies on other files on a `-- uses:` line.
"""

from __future__ import annotations

import re
from importlib import resources

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of all queries."""
    entries = resources.files(__name__).iterdir()
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in entries
        if entry.name.endswith(".sql")
    )


def build_query(name: str) -> str:
    """Build a self-contained query for NAME.sql, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = (
                resources.files(__name__)
                .joinpath(f"{cte_name}.sql")
                .read_text(encoding="utf-8")
            )
            for line in USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
