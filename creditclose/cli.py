"""Command-line interface: ``python -m creditclose JOB --data FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime
from decimal import Decimal
from typing import Any

from creditclose.catalog import JOB_GROUPS, JOBS, Job, summary
from creditclose.functions.text import TextMatch
from creditclose.session import build_session
from creditclose.settings import DEFAULT_SETTINGS, Settings
from creditclose.sources.casting import InputError
from creditclose.sources.inputs import get_input_locations
from creditclose.sources.schemas import SCHEMAS
from creditclose.streaming.runner import StreamOptions

# Parsers for job-specific options, keyed by type annotation.
_TYPE_PARSERS = {
    "int": int,
    "float": float,
    "Decimal": Decimal,
    "datetime": datetime.fromisoformat,
}

_OPTION_GROUPS = {"settings": Settings, "pace": StreamOptions}
_SHARED_PARAMETERS = ("spark", "data", "output", *_OPTION_GROUPS)


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    job = JOBS[args["job"]]
    locations = (get_input_locations(args["data"]) if args["data"] else {}) | dict(
        args["input"]
    )
    if not locations:
        parser.error("give --data or --input")
    try:
        job_kwargs = _build_job_kwargs(job, args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("creditclose").setLevel(logging.INFO)
    try:
        result = job(
            build_session(args["job"], args["master"]), locations, **job_kwargs
        )
    except InputError as error:
        print(f"{args['job']}: {error}", file=sys.stderr)
        return 1
    if args["save"]:
        result.write.parquet(args["save"])
    else:
        result.show(args["show"], truncate=40)
    return 0


def _build_job_kwargs(job: Job, args: dict[str, Any]) -> dict[str, Any]:
    """Build the job's keyword arguments from the CLI args. Omitted options keep their defaults."""
    job_kwargs = {}
    for name in list(inspect.signature(job).parameters)[2:]:
        if options_class := _OPTION_GROUPS.get(name):
            provided_fields = args.keys() & {
                field.name for field in fields(options_class)
            }
            job_kwargs[name] = options_class(
                **{field: args[field] for field in provided_fields}
            )
        elif name in args:
            job_kwargs[name] = args[name]
    return job_kwargs


def _build_parser() -> argparse.ArgumentParser:
    job_listing = "\n\n".join(
        "\n".join(
            [
                f"{title}:",
                *(f"  {name}\n      {summary(job)}" for name, job in jobs.items()),
            ]
        )
        for title, jobs in JOB_GROUPS.items()
    )
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "creditclose", epilog=job_listing, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="JOB", required=True, help="see below"
    )
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name,
            description=inspect.getdoc(job),
            formatter_class=formatter,
            argument_default=argparse.SUPPRESS,
        )
        _add_arguments(subparser, job)
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    add = parser.add_argument
    parameters = inspect.signature(job).parameters
    add(
        "--data",
        default=None,
        metavar="FOLDER",
        help="holds TABLE.parquet for each input",
    )
    add(
        "--input",
        action="append",
        default=[],
        type=_parse_input_location,
        metavar="TABLE=PLACE",
        help="the path or catalog name of one input; may be repeated",
    )
    add("--master", default=None, help="the Spark master, if not set by spark-submit")
    add(
        "--save",
        default=None,
        metavar="PATH",
        help="write the result to a new Parquet folder",
    )
    add(
        "--show",
        default=20,
        type=int,
        metavar="ROWS",
        help="rows to print if it is not saved",
    )
    if "output" in parameters:
        add(
            "--output",
            metavar="FOLDER",
            help="where the job keeps its tables; omit for a trial",
        )
    if "settings" in parameters:
        add(
            "--as-of",
            type=date.fromisoformat,
            help=f"the month-end (default: {DEFAULT_SETTINGS.as_of})",
        )
        add("--sources", nargs="+", metavar="CODE", help="the source systems to report")
        add(
            "--status",
            help=f"the ledger status to report (default: {DEFAULT_SETTINGS.status})",
        )
        add(
            "--categories",
            nargs="+",
            metavar="NAME",
            help="report only these categories",
        )
        add(
            "--commercial-categories",
            nargs="+",
            metavar="NAME",
            help="valued by collateral",
        )
        add(
            "--include-balance",
            action="store_true",
            help="add orig_balance to the snapshot",
        )
        add(
            "--text-match",
            type=TextMatch,
            metavar="{folded,exact}",
            help="how text is compared",
        )
    if "pace" in parameters:
        add(
            "--bytes-per-batch",
            type=int,
            metavar="N",
            help="bytes of one input per batch",
        )
        add(
            "--files-per-batch",
            type=int,
            metavar="N",
            help="or else its files per batch",
        )
        add(
            "--every",
            metavar="INTERVAL",
            help="keep running, such as every '5 minutes'",
        )
    for name, parameter in parameters.items():
        if name in _SHARED_PARAMETERS:
            continue
        flag = "--" + name.replace("_", "-")
        type_name = parameter.annotation.removesuffix(" | None")
        help_text = f"see above (default: {parameter.default})"
        if type_name == "bool":
            add(flag, action=argparse.BooleanOptionalAction, help=help_text)
        else:
            add(flag, type=_TYPE_PARSERS.get(type_name, str), help=help_text)


def _parse_input_location(text: str) -> tuple[str, str]:
    table_name, _, location = text.partition("=")
    if table_name not in SCHEMAS or not location:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PLACE, with one of {', '.join(SCHEMAS)}"
        )
    return table_name, location
