"""Command-line interface: ``python -m millrace <command> --option value``."""

import argparse
import inspect
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from millrace.commands import accounts, events, feeds, listings, logins, studies, tables
from millrace.jobs import Outcome
from millrace.queries.catalog import public_functions
from millrace.session import get_session
from millrace.sources.files import write_parquet

Commands = Mapping[str, Callable[..., Outcome]]

COMMANDS: Commands = public_functions(
    [events, logins, accounts, feeds, listings, studies, tables]
)

# Parameters that default to the current UTC date or time.
RUN_TIME_PARAMETERS = ("run_time", "run_date", "as_of")


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Derive ``add_argument`` keyword arguments from a parameter's annotation and default."""
    arg_type = parameter.annotation
    if isinstance(arg_type, types.UnionType):
        arg_type = typing.get_args(arg_type)[0]
    if arg_type is bool:
        return {"action": "store_true"}
    if typing.get_origin(arg_type) is typing.Literal:
        kwargs = {"choices": typing.get_args(arg_type)}
    elif typing.get_origin(arg_type) is list:
        kwargs = {"nargs": "+"}
    else:
        kwargs = {
            "type": {date: date.fromisoformat, datetime: _parse_utc_time}.get(
                arg_type, arg_type
            )
        }
    if parameter.name in RUN_TIME_PARAMETERS:
        now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
        return kwargs | {
            "default": now.date() if arg_type is date else now,
            "help": "default: now",
        }
    if parameter.default is parameter.empty:
        return kwargs | {"required": True}
    return kwargs | {"default": parameter.default, "help": "default: %(default)s"}


def build_parser(offered: Commands = COMMANDS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry point."""
    parser = argparse.ArgumentParser(prog="millrace")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in offered.items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            option = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(option, **_argparse_kwargs(parameter))
        subparser.add_argument(
            "--output", help="also write the result here, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print of each result"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    offered: Commands = COMMANDS,
) -> None:
    """Run a command, then print its run metadata and the first rows of its result and reports."""
    options = vars(build_parser(offered).parse_args(argv))
    name, output, rows_to_show = (
        options.pop(key) for key in ("command", "output", "show")
    )
    outcome = offered[name.replace("-", "_")](
        spark or get_session(f"millrace {name}"), **options
    )
    output_info = {"output": write_parquet(outcome.rows, output)} if output else {}
    for label, value in {**outcome.facts, **output_info}.items():
        print(f"{label}: {value}")
    if rows_to_show:
        for title, df in {"result": outcome.rows, **outcome.reports}.items():
            print(f"\n{title}")
            df.show(rows_to_show, truncate=60)
