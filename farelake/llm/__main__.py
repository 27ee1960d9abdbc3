"""Run a built-in corpus query: `python -m farelake.llm NAME DATA OUTPUT`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from farelake.llm import queries
from farelake.session import get_or_create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query on a data directory and write its result to a new Parquet directory."""
    parser = argparse.ArgumentParser(prog="farelake.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument(
                "data", help="folder with one <table>.parquet per table"
            )
            subparser.add_argument(
                "output", help="folder for the result; it must not exist yet"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_or_create_session()
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
