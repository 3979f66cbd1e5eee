"""CLI entry point that exposes the functions in :mod:`lakewright.cli.commands` as subcommands.

Positional parameters after the SparkSession become positional arguments, and keyword-only parameters become options.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any, Literal, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from lakewright import __version__
from lakewright.cli.commands import COMMANDS, discover_queries
from lakewright.operators.expectations import CheckFailed
from lakewright.session import get_job_session
from lakewright.sources.layouts import LayoutError
from lakewright.sources.tables import TableInUse

MAX_DISPLAY_ROWS = 20
MAX_COLUMN_WIDTH = 80
GATE_FAILED, BAD_INPUT = 1, 2

log = logging.getLogger("lakewright")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result, and return the exit code."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    if command is None:
        print(
            "\n".join(
                f"{name:32}{_get_docstring_summary(query)}"
                for name, query in discover_queries().items()
            )
        )
        return 0

    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    spark = get_job_session()
    if (
        "database" in arguments
        and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    ):
        log.warning(
            "This session has no metastore, so its own catalog forgets all tables when the command ends"
        )
    try:
        _print_result(command(spark, **arguments))
    except CheckFailed as failure:
        print(failure, file=sys.stderr)
        return GATE_FAILED
    except (
        AnalysisException,
        FileExistsError,
        FileNotFoundError,
        LayoutError,
        TableInUse,
    ) as error:
        print(str(error).partition("\n")[0], file=sys.stderr)
        return BAD_INPUT
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="lakewright", description="Load, migrate, audit and monitor a lakehouse."
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(command),
            description=inspect.getdoc(command),
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    kwargs = _get_argparse_options(parameter.annotation)
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, **kwargs)
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, required=True, **kwargs)
    else:
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **kwargs
        )


def _get_argparse_options(annotation: Any) -> dict[str, Any]:
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+"}
    if annotation is bool:
        return {"action": "store_true"}
    return {
        "type": {str | None: str, datetime: datetime.fromisoformat}.get(
            annotation, annotation
        )
    }


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _print_result(result: DataFrame | None) -> None:
    if result is None:
        print("Passed")
    else:
        result.show(MAX_DISPLAY_ROWS, MAX_COLUMN_WIDTH)
