"""Command-line interface: one subcommand per query, with the query's parameters as options."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from stockaudit.jobs import guard
from stockaudit.jobs.results import read_result
from stockaudit.queries import (
    analysis,
    audit,
    audit_steps,
    estimates,
    load_steps,
    orders,
    stock_jobs,
    streams,
)
from stockaudit.session import build_session
from stockaudit.sources.store import Store

QUERY_MODULES = (
    audit,
    analysis,
    estimates,
    stock_jobs,
    orders,
    streams,
    audit_steps,
    load_steps,
)

Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_log(spark: SparkSession, store_dir: str) -> DataFrame:
    """Show the status of each load into a store, most recent first."""
    return guard.load_log(Store(spark, store_dir)).orderBy(desc("version"))


def build_parser(queries: Sequence[Query] = ()) -> argparse.ArgumentParser:
    """Build the argument parser for ``queries``, defaulting to all audit and load queries."""
    parser = argparse.ArgumentParser(
        prog="stockaudit", description="Run a query on a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in queries or [*all_queries().values(), load_log, read_result]:
        description = inspect.getdoc(query).replace("``", "")
        subparser = subparsers.add_parser(
            query.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(query=query)
        _, dir_parameter, *parameters = inspect.signature(query).parameters.values()
        subparser.add_argument(dir_parameter.name)
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it, 20 rows are shown",
        )
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        for parameter in parameters:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif parameter.name == "store_dir":
                subparser.add_argument(
                    "--store-dir",
                    required=True,
                    help="folder in which the job keeps its tables",
                )
            elif parameter.name != "on_status":
                _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a flag for ``parameter``. A nullable parameter is set to ``None`` if its flag is passed without a value."""
    value_type, *nullable = typing.get_args(parameter.annotation) or [
        parameter.annotation
    ]
    if value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {"type": value_type, "nargs": "?" if nullable else None}
    flag = "--" + parameter.name.replace("_", "-")
    subparser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )


def main(argv: Sequence[str] | None = None, queries: Sequence[Query] = ()) -> int:
    """Run the query selected by ``argv`` and show or write its result. Return 1 if a load was rolled back."""
    options = vars(build_parser(queries).parse_args(argv))
    query = options.pop("query")
    output = options.pop("output")
    spark = build_session(options.pop("master"))
    statuses: list[guard.LoadStatus] = []
    if "on_status" in inspect.signature(query).parameters:
        options["on_status"] = statuses.append
    result_df = query(spark, **options)
    for status in statuses:
        guard.print_status(status)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)
    return int(any(status.outcome == "failed" for status in statuses))
