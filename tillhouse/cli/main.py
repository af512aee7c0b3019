"""Parse CLI arguments, open the sources and targets, and run the selected command."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, ExitStack

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cli.arguments import ARGUMENTS
from tillhouse.cli.jobs import JOBS
from tillhouse.cli.reports import REPORTS
from tillhouse.runtime.session import get_or_create_session

MAX_DISPLAY_ROWS = 50
MAX_DISPLAY_WIDTH = 60


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command specified in ``argv`` in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    with get_or_create_session(f"tillhouse {args.name}", dict(args.conf)) as spark:
        run_command(spark, args)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, and one per report under ``report``."""
    parser = argparse.ArgumentParser(
        prog="tillhouse",
        description="Build and read a retail sales warehouse with Spark.",
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")
    for job in JOBS:
        _add_command(subparsers, job.__name__.replace("_", "-"), job)
    report_parser = subparsers.add_parser(
        "report", help="Show or save a check, analysis or model."
    )
    report_subparsers = report_parser.add_subparsers(required=True, metavar="REPORT")
    for name, report in REPORTS.items():
        _add_command(report_subparsers, name, report)
    return parser


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command. Write a DataFrame result to ``--output`` if set, or else preview it."""
    with ExitStack() as stack:
        kwargs = {}
        for name in _get_parameter_defaults(args.command):
            value = ARGUMENTS[name].open(spark, getattr(args, name))
            needs_closing = isinstance(value, AbstractContextManager)
            kwargs[name] = stack.enter_context(value) if needs_closing else value
        result = args.command(**kwargs)
        if not isinstance(result, DataFrame):
            return
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(MAX_DISPLAY_ROWS, truncate=MAX_DISPLAY_WIDTH)


def _add_command(subparsers, name: str, command: Callable[..., object]) -> None:
    """Register a subcommand, deriving help from its docstring and arguments from its signature."""
    summary = inspect.getdoc(command).splitlines()[0]
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.set_defaults(command=command)
    for parameter, default in _get_parameter_defaults(command).items():
        flag = "--" + parameter.replace("_", "-")
        help_text = ARGUMENTS[parameter].help
        if default is inspect.Parameter.empty:
            parser.add_argument(parameter, help=help_text)
        elif default is False:
            parser.add_argument(flag, action="store_true", help=help_text)
        else:
            parser.add_argument(flag, default=default, help=help_text)
    parser.add_argument(
        "--output", help="a new folder that gets the resulting rows as Parquet"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, NAME=VALUE",
    )


def _get_parameter_defaults(command: Callable[..., object]) -> dict[str, object]:
    parameters = inspect.signature(command).parameters
    return {
        name: param.default for name, param in parameters.items() if name in ARGUMENTS
    }


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value
