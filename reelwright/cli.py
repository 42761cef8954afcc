"""Run one job from the command line."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import re
from collections.abc import Callable, Sequence
from datetime import date

from reelwright import jobs, streaming
from reelwright.session import build_session


def discover_jobs() -> dict[str, Callable]:
    """Find the public functions in the job packages whose first two parameters are ``spark`` and ``tables``."""
    jobs_by_name = {}
    for package in (jobs, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if not name.startswith("_") and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "tables"]:
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def parse_option(option: str) -> tuple[str, object]:
    """Parse ``name=value``, reading the value as an ISO date or JSON and falling back to a plain string."""
    name, separator, raw_value = option.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{option!r} is not of the form name=value")
    if re.fullmatch(r"\d{4}-\d\d-\d\d", raw_value):
        return name, date.fromisoformat(raw_value)
    try:
        return name, json.loads(raw_value)
    except json.JSONDecodeError:
        return name, raw_value


def _build_parser(jobs_by_name: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelwright", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs_by_name.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        job_params = ", ".join(list(inspect.signature(job).parameters)[2:-1]) or "none"
        subparser.add_argument(
            "--tables", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--store", required=True, help="shared folder for results"
        )
        subparser.add_argument(
            "--run-day", required=True, type=date.fromisoformat, help="as yyyy-mm-dd"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="N",
            help="print N rows of the result",
        )
        subparser.add_argument(
            "--output", help="also write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "options",
            nargs="*",
            type=parse_option,
            metavar="name=value",
            help=f"settings, or own parameters: {job_params}",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = discover_jobs()
    args = _build_parser(jobs_by_name).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelwright").setLevel(logging.INFO)
    options = {"store": args.store, "run_day": args.run_day, **dict(args.options)}
    result = jobs_by_name[args.job](build_session(), args.tables, **options)
    if result is not None and args.output:
        result.write.parquet(args.output)
    if result is not None and args.show:
        result.show(args.show, truncate=60)
