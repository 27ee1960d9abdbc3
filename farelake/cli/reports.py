"""Subcommand that runs the packages' predefined queries on a data directory."""

from __future__ import annotations

import inspect
from argparse import Namespace
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from farelake.cli.commands import MODEL_NAMESPACE, command, option, show
from farelake.tables.warehouse import Warehouse

PACKAGES = (
    "plans",
    "quality",
    "analytics",
    "ingest",
    "api",
    "nested",
    "layout",
    "changes",
    "streaming",
    "tips",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    return {
        name: function
        for module in (
            import_module(f"farelake.{package}.queries") for package in PACKAGES
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@command(
    option("name", nargs="?", choices=list(discover_queries()), metavar="NAME"),
    option("--data", default=".", help="folder with one <table>.parquet per table"),
    option("--into", help="store the result as this table"),
    namespace=MODEL_NAMESPACE,
)
def report(warehouse: Warehouse, args: Namespace) -> None:
    """Run a predefined query on a data directory, or list the queries if no name is given."""
    queries = discover_queries()
    if args.name is None:
        for name, query in queries.items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    result_df = queries[args.name](warehouse.spark, args.data)
    show(warehouse.table(args.into).replace(result_df) if args.into else result_df)
