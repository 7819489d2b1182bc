"""Command-line interface for listing jobs, running them and maintaining published tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from stockwatt import upkeep
from stockwatt.catalog import get_jobs
from stockwatt.loading.star_schema import read_star_tables
from stockwatt.session import build_session
from stockwatt.sources.csv_layouts import compact_csv_tables, csv_tables
from stockwatt.sources.store import Store, Table
from stockwatt.sources.tables import SourceError

INPUT_CONF_KEY = "spark.stockwatt.input"
OUTPUT_CONF_KEY = "spark.stockwatt.output"

LAYOUTS = {
    "parquet": lambda spark, input_dir: input_dir,
    "csv": csv_tables,
    "compact-csv": compact_csv_tables,
    "star": lambda spark, input_dir: read_star_tables(Store(spark, input_dir)),
}
PARSERS = {date: date.fromisoformat, bool: {"true": True, "false": False}.__getitem__}


class UsageError(Exception):
    """Raised when the command-line arguments are invalid."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process arguments."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stockwatt").setLevel(logging.INFO)
    try:
        options.command(options)
    except (UsageError, SourceError) as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stockwatt", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.set_defaults(command=_run_job)
    assignment_kwargs = {
        "action": "append",
        "default": [],
        "type": _assignment,
        "metavar": "NAME=VALUE",
    }
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--input", help=f"folder of the input tables (default: {INPUT_CONF_KEY})"
    )
    run_parser.add_argument(
        "--layout", choices=LAYOUTS, default="parquet", help="form of the input"
    )
    run_parser.add_argument(
        "--output", help=f"folder to publish to (default: {OUTPUT_CONF_KEY})"
    )
    run_parser.add_argument("--set", help="a parameter of the job", **assignment_kwargs)
    run_parser.add_argument("--conf", help="a Spark setting", **assignment_kwargs)
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )

    locate_parser = subparsers.add_parser(
        "locate", help="print the folders of the published tables"
    )
    locate_parser.set_defaults(command=_locate_tables)
    locate_parser.add_argument("output", help="folder that jobs have published to")
    locate_parser.add_argument(
        "--unused", action="store_true", help="print superseded folders instead"
    )

    compact_parser = subparsers.add_parser(
        "compact", help="fold appended changes into their tables"
    )
    compact_parser.set_defaults(
        command=lambda options: upkeep.compact(_open_published_store(options))
    )
    compact_parser.add_argument("output", help="folder that jobs have published to")

    expose_parser = subparsers.add_parser(
        "expose", help="copy the published tables to fixed names"
    )
    expose_parser.set_defaults(
        command=lambda options: upkeep.compact_and_export(
            _open_published_store(options), options.to
        )
    )
    expose_parser.add_argument("output", help="folder that jobs have published to")
    expose_parser.add_argument(
        "to", help="folder in which outside readers find each table by its name"
    )
    return parser


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in get_jobs().items():
        defaults = (
            f" [{param.name}={param.default}]"
            for param in _get_job_parameters(job).values()
        )
        print(f"{name}{''.join(defaults)}\n    {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = get_jobs().get(options.job)
    if job is None:
        raise UsageError(f"there is no job {options.job!r}; see 'stockwatt list'")
    parameters = {
        name: _parse_parameter_value(job, name, text) for name, text in options.set
    }
    spark = build_session(options.job, dict(options.conf))
    input_dir = options.input or spark.conf.get(INPUT_CONF_KEY, None)
    output_dir = options.output or spark.conf.get(OUTPUT_CONF_KEY, None)
    if not input_dir:
        raise UsageError(f"give --input or set {INPUT_CONF_KEY}")
    source = LAYOUTS[options.layout](spark, input_dir)
    if "output" in inspect.signature(job).parameters:
        result = job(spark, source, output_dir, **parameters)
    else:
        result = _publish_result(
            spark, job(spark, source, **parameters), options.job, output_dir
        )
    if options.show:
        result.show(options.show, truncate=False)


def _publish_result(
    spark: SparkSession, df: DataFrame, table_name: str, output_dir: str | None
) -> DataFrame:
    return Store(spark, output_dir).publish(Table(table_name), df) if output_dir else df


def _open_published_store(options: argparse.Namespace) -> Store:
    store = Store(build_session("upkeep"), options.output)
    if not store.version:
        raise UsageError(f"nothing has been published to {options.output}")
    return store


def _locate_tables(options: argparse.Namespace) -> None:
    store = _open_published_store(options)
    published_locations = (
        path for name in store.table_names() for path in store.locations(Table(name))
    )
    for location in store.unused_locations() if options.unused else published_locations:
        print(location)


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: param
        for name, param in parameters.items()
        if param.kind is param.KEYWORD_ONLY
    }


def _parse_parameter_value(job: Callable, name: str, text: str) -> Any:
    """Parse ``text`` according to the job parameter's type annotation."""
    parameters = _get_job_parameters(job)
    if name not in parameters:
        raise UsageError(
            f"the job has no parameter {name!r}; it takes {list(parameters)}"
        )
    param_type, *other_types = get_args(parameters[name].annotation) or [
        parameters[name].annotation
    ]
    if NoneType in other_types and text.lower() == "none":
        return None
    try:
        return PARSERS.get(param_type, param_type)(text)
    except (ValueError, ArithmeticError, KeyError) as error:
        raise UsageError(
            f"{name} takes a value of type {param_type.__name__}, not {text!r}"
        ) from error
