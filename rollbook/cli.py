"""Command-line interface: ``python -m rollbook JOB DATABASE [options]``.

Each job's options are derived from its function signature. The audit timestamp and account
default to the current time and user.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from rollbook.defaults import current_account, now
from rollbook.errors import RollbookError
from rollbook.jobs import JOBS, Job
from rollbook.session import build_session

# Option parsers, keyed by the type of the default value. Paths and names stay strings.
_ARGUMENT_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}

_AUDIT_TIMESTAMP_PARAMS = ("loaded_at", "repaired_at", "changed_at")


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run one job, and show or save its result."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name, master, save_path, num_rows = (
        options.pop(name) for name in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result_df = jobs[job_name](build_session(master), **options)
    except RollbookError as error:
        raise SystemExit(f"rollbook {job_name}: {error.args[0]}") from error
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=60)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollbook", description="Run a job on a folder of academic records."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_parameters(subparser, job)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="or print this many rows of it",
        )
    return parser


def _add_job_parameters(parser: argparse.ArgumentParser, job: Job) -> None:
    _session, *parameters = inspect.signature(job).parameters.values()
    current_time = now()
    audit_defaults = {"changed_by": current_account()} | dict.fromkeys(
        _AUDIT_TIMESTAMP_PARAMS, current_time
    )
    for parameter in parameters:
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(parameter.name)
        elif parameter.name in audit_defaults:
            value = audit_defaults[parameter.name]
            parser.add_argument(
                flag,
                type=_ARGUMENT_PARSERS.get(type(value), str),
                default=value,
                help=f"default: {value}",
            )
        elif default is None:
            parser.add_argument(
                flag, metavar="PATH", required=parameter.name in ("output", "archive")
            )
        elif default is False:
            parser.add_argument(flag, action="store_true")
        else:
            converter = _ARGUMENT_PARSERS.get(type(default), str)
            parser.add_argument(
                flag, type=converter, default=default, help=f"default: {default}"
            )
