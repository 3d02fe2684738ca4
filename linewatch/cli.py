"""Command-line interface: `python -m linewatch <job> --source <folder> [options]`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from linewatch import plans, streaming
from linewatch.session import build_session
from linewatch.sources.jdbc import Connection, append_rows, upsert_rows


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: the public functions in `plans` and `streaming` whose first parameter is `spark`."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="linewatch", description="Spark jobs over broadband network telemetry."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argparse_options(parameter)
            )
        group = subparser.add_argument_group(
            "result", "Without one of these, its first rows are printed."
        )
        sinks = group.add_mutually_exclusive_group()
        sinks.add_argument(
            "--output", metavar="FOLDER", help="write it as Parquet to a new folder"
        )
        sinks.add_argument(
            "--append-to",
            nargs=2,
            metavar=("URL", "TABLE"),
            help="append it to a table over JDBC",
        )
        sinks.add_argument(
            "--replace-in",
            nargs=2,
            metavar=("URL", "TABLE"),
            help="replace a table's rows over JDBC",
        )
        group.add_argument(
            "--keys",
            nargs="+",
            default=[],
            help="replace only the rows that match in these columns",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = jobs()[options.pop("job")]
    output = options.pop("output")
    append_to = options.pop("append_to")
    replace_in = options.pop("replace_in")
    keys = options.pop("keys")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("linewatch").setLevel(logging.INFO)
    result_df = job(spark or build_session(), **options)
    if output:
        result_df.write.parquet(output)
    elif append_to:
        url, table = append_to
        append_rows(result_df, Connection.from_environment(url), table)
    elif replace_in:
        url, table = replace_in
        upsert_rows(result_df, Connection.from_environment(url), table, keys)
    else:
        result_df.show(truncate=60)


def _argparse_options(parameter: inspect.Parameter) -> dict:
    """Return the `add_argument` keyword arguments for a parameter of type `T`, `T | None` or `list[T] | None`."""
    arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    if parameter.default is inspect.Parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if arg_type is bool:
        return {**kwargs, "action": argparse.BooleanOptionalAction}
    if typing.get_origin(arg_type) is list:
        return {**kwargs, "type": typing.get_args(arg_type)[0], "nargs": "+"}
    if (
        type(None) in typing.get_args(parameter.annotation)
        and parameter.default is not None
    ):
        kwargs["help"] += '; "none" turns it off'
        return {
            **kwargs,
            "type": lambda text: None if text == "none" else arg_type(text),
        }
    return {**kwargs, "type": arg_type}
