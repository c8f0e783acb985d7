"""Run trip warehouse jobs from a shell or a scheduler.

Each job prints its result as one line of JSON or as a table. The exit code is 1 if a quality gate or
data test fails, and 2 for invalid arguments. Arguments can be stored in a file and passed as @FILE.
"""

from __future__ import annotations

import argparse
import dataclasses
import json
import logging
import shlex
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from terrace.commands import JOBS
from terrace.operators.gate import QualityGateError
from terrace.queries.index import all_queries
from terrace.run import Run
from terrace.session import start_session
from terrace.sources.warehouse import DEFAULT_NAMESPACE, Warehouse

logger = logging.getLogger(__name__)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", maxsplit=1)
    return key, value


def _build_session_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--master",
        help="Spark master; default: that of spark-submit, else all local cores",
    )
    parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=40,
        help="how many rows of a resulting table to print",
    )
    parser.add_argument(
        "--output", help="write a resulting table as Parquet to this new folder instead"
    )
    return parser


def _build_warehouse_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--warehouse", required=True, help="folder or URI that holds the namespaces"
    )
    parser.add_argument("--namespace", default=DEFAULT_NAMESPACE)
    parser.add_argument(
        "--catalog",
        help="keep the tables in this Spark catalog instead of in plain folders",
    )
    parser.add_argument("--run-id", help="default: a new UUID")
    parser.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        metavar="ISO_TIME",
        help="default: now, in UTC",
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="terrace", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.convert_arg_line_to_args = lambda line: shlex.split(line, comments=True)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    parent_parsers = [_build_warehouse_parser(), _build_session_parser()]
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, parents=parent_parsers, help=job.action.__doc__
        )
        for argument, spec in job.arguments.items():
            job_parser.add_argument(argument, **spec)

    subparsers.add_parser(
        "queries", help="List the reports and rehearsals that run on exported tables."
    )
    query_parser = subparsers.add_parser(
        "query", parents=[_build_session_parser()], help="Run one of them."
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument("--data", required=True, help="folder of exported tables")
    return parser


def _execute(spark: SparkSession, args: argparse.Namespace) -> object:
    if args.command == "query":
        return all_queries()[args.name](spark, args.data)
    run_kwargs = {
        name: value
        for name, value in (("run_id", args.run_id), ("clock", args.clock))
        if value
    }
    warehouse = Warehouse(spark, args.warehouse, args.namespace, catalog=args.catalog)
    return JOBS[args.command].action(warehouse, Run(**run_kwargs), args)


def _output_result(result: object, args: argparse.Namespace) -> None:
    if not isinstance(result, DataFrame):
        print(json.dumps(result, default=dataclasses.asdict))
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)-7s %(message)s")
    logging.getLogger("terrace").setLevel(logging.INFO)
    spark = start_session(f"terrace {args.command}", args.master, dict(args.conf))
    try:
        _output_result(_execute(spark, args), args)
    except QualityGateError as error:
        logger.error("%s", error)
        return 1
    return 0
