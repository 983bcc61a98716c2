"""CLI entry point: `python -m curbstop.llm JOB DATA_FOLDER OUTPUT_FOLDER` writes one job's result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from curbstop.llm.jobs import JOBS, get_sized_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m curbstop.llm",
        epilog="\n".join(f"{name:26}{job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job", help="one of those below")
    parser.add_argument("data", help="folder that holds the tables as NAME.parquet")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    jobs[args.job](get_sized_session(args.data), args.data).write.parquet(args.output)
