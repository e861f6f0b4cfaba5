"""Command-line interface: ``adloom list`` and ``adloom run JOB --source FOLDER``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from adloom.catalog import jobs
from adloom.session import build_session
from adloom.sources.files import exists


def convert_options(target: Callable, options: Mapping[str, Any]) -> dict[str, Any]:
    """Convert JSON values to the annotated parameter types of ``target``, such as dates and dataclasses."""
    hints = get_type_hints(target)
    unknown = [
        name for name in options if name not in inspect.signature(target).parameters
    ]
    if unknown:
        raise ValueError(f"{target.__name__} has no option {', '.join(unknown)}")
    return {name: _convert_value(value, hints[name]) for name, value in options.items()}


def _convert_value(value: Any, hint: Any) -> Any:
    if value is None:
        return None
    if isinstance(hint, UnionType):
        return _convert_value(
            value, next(member for member in get_args(hint) if member is not NoneType)
        )
    if get_origin(hint) in (Sequence, tuple):
        return tuple(
            _convert_value(item, get_args(hint)[0])
            for item in (value if isinstance(value, list) else [value])
        )
    if dataclasses.is_dataclass(hint):
        return hint(**convert_options(hint, value))
    if hint is date:
        return date.fromisoformat(str(value))
    return hint(value) if hint in (str, int, float) else value


def _option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="adloom", description="Advertising and marketing analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show the jobs and their options")
    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument(
        "--source",
        required=True,
        help="folder that holds TABLE.parquet for each input table",
    )
    run.add_argument(
        "--result",
        help="new Parquet folder for the result; without it, the first rows are printed",
    )
    run.add_argument("--options", type=Path, help="JSON file with the job's options")
    run.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one option",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser, jobs_by_name = _build_parser(), jobs()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(jobs_by_name.items()):
            options = ", ".join(list(inspect.signature(job).parameters)[2:])
            print(f"{name}({options})\n    {inspect.getdoc(job).splitlines()[0]}")
        return

    if args.job not in jobs_by_name:
        parser.error(f"there is no job {args.job!r}; 'adloom list' shows them all")
    job = jobs_by_name[args.job]
    try:
        file_options = (
            json.loads(args.options.read_text(encoding="utf-8")) if args.options else {}
        )
        options = convert_options(job, file_options | dict(args.set))
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("adloom").setLevel(logging.INFO)
    spark = build_session(f"adloom {args.job}")
    if not exists(spark, args.source):
        parser.error(f"there is no folder {args.source}")
    result = job(spark, args.source, **options)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=40)
