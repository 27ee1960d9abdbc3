"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from farelake.cli import documents, files, reports, warehouse
from farelake.cli.commands import Command, JobFailed, assignment
from farelake.quality.checks import ChecksFailed
from farelake.session import get_or_create_session
from farelake.tables.warehouse import Warehouse

COMMANDS = [
    value
    for module in (files, documents, warehouse, reports)
    for value in vars(module).values()
    if isinstance(value, Command)
]

# Tables must persist across runs. Without a cluster metastore, Spark creates an embedded one in
# the working directory.
_HIVE_CATALOG_CONF = {"spark.sql.catalogImplementation": "hive"}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="farelake", description="Load and model taxi trips."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        sub = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        for flags, kwargs in command.options:
            sub.add_argument(*flags, **kwargs)
        sub.add_argument(
            "--namespace", default=command.namespace, help="default: %(default)s"
        )
        sub.add_argument(
            "--location", help="folder for the namespace, if it has to be created"
        )
        sub.add_argument(
            "--conf", type=assignment, action="append", default=[], help="Spark setting"
        )
        sub.add_argument(
            "--log-level", default="ERROR", help="for Spark; default: %(default)s"
        )
        sub.set_defaults(command=command)
    return parser


def _start_session(args: argparse.Namespace) -> SparkSession:
    spark = get_or_create_session(settings=_HIVE_CATALOG_CONF | dict(args.conf))
    spark.sparkContext.setLogLevel(args.log_level)
    return spark
