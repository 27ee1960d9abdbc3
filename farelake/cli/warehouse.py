"""Subcommands that build, check, maintain and query the warehouse."""

from __future__ import annotations

import uuid
from argparse import Namespace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.changes.edits import delete_where, rename_columns
from farelake.changes.merge import merge_batch
from farelake.cli.commands import MODEL_NAMESPACE, assignment, command, option, show
from farelake.feeds import FEEDS
from farelake.functions.macros import register_sql_functions
from farelake.functions.money import EXACT_DECIMAL
from farelake.ingest import landing
from farelake.layout import recluster as reclustering
from farelake.layout.days import count_rows_per_partition, write_partitioned_by_day
from farelake.operators.ranking import descending
from farelake.plans import build as models
from farelake.plans.staging import TEST_RUN_ROWS
from farelake.quality import sources
from farelake.quality.checks import MODEL_ROWS, raise_on_errors
from farelake.sources.seeds import read_seed
from farelake.tables.lake import SPARK_FORMATS, LakeFolder
from farelake.tables.layout import Layout
from farelake.tables.warehouse import Warehouse
from farelake.tips import jobs as tips

TABLE = option("table")
ZONES = option("--zones", required=True, help="the zone lookup, as a CSV file")
SOURCES = option(
    "--source-namespace",
    default=models.DEFAULT_SOURCE_NAMESPACE,
    help="default: %(default)s",
)


@command(
    ZONES,
    SOURCES,
    option(
        "--test-run",
        action="store_true",
        help="cap each staging view, for a cheap trial",
    ),
    option("--test-rows", type=int, default=TEST_RUN_ROWS),
    namespace=MODEL_NAMESPACE,
)
def build(warehouse: Warehouse, args: Namespace) -> None:
    """Build all models from the raw tables, then run the data quality checks."""
    results_df = models.build_models(
        warehouse,
        _read_zones(warehouse, args),
        source_namespace=args.source_namespace,
        is_test_run=args.test_run,
        test_rows=args.test_rows,
        count_rows=True,
    )
    show(models.describe_build(warehouse, results_df))
    _report_checks(results_df.drop(MODEL_ROWS))


@command(option("--source", required=True), ZONES, SOURCES, namespace=MODEL_NAMESPACE)
def build_from_files(warehouse: Warehouse, args: Namespace) -> None:
    """Load a directory of monthly files into raw tables, then build and check all models."""
    raw_warehouse = Warehouse.create(warehouse.spark, args.source_namespace)
    _report_checks(
        landing.files_to_warehouse(
            args.source, _read_zones(warehouse, args), raw_warehouse, warehouse
        )
    )


@command(
    option(
        "--since",
        type=datetime.fromisoformat,
        help="also search for trips loaded since then",
    ),
    SOURCES,
    namespace=MODEL_NAMESPACE,
)
def refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally rebuild the fact and mart months affected by loads and corrections."""
    refreshed_months = models.refresh_models(
        warehouse, args.since, source_namespace=args.source_namespace
    )
    print(f"{len(refreshed_months)} months rewritten")


@command(namespace=MODEL_NAMESPACE)
def check(warehouse: Warehouse, args: Namespace) -> None:
    """Run the declared data quality checks on a built warehouse."""
    _report_checks(models.check_models(warehouse))


@command(
    option(
        "--now", type=datetime.fromisoformat, help="default: the present time in UTC"
    ),
    option(
        "--max-age-hours",
        type=float,
        default=sources.MAX_SOURCE_AGE / timedelta(hours=1),
    ),
)
def freshness(warehouse: Warehouse, args: Namespace) -> None:
    """Fail if a raw table has not been loaded within the freshness threshold."""
    now = args.now or datetime.now(UTC).replace(tzinfo=None)
    tables = {feed.table: warehouse.read(feed.table) for feed in FEEDS}
    _report_checks(
        sources.check_freshness(tables, now, timedelta(hours=args.max_age_hours))
    )


@command(
    TABLE,
    option("--into", required=True, help="the table to create or replace"),
    option("--day-of", required=True, help="the time column to partition by"),
    option("--cluster-by", nargs="+", default=[]),
)
def partition(warehouse: Warehouse, args: Namespace) -> None:
    """Write a copy of a table, partitioned by day and optionally clustered."""
    target_table = warehouse.table(args.into)
    write_partitioned_by_day(
        target_table, warehouse.read(args.table), args.day_of, args.cluster_by
    )
    show(count_rows_per_partition(target_table))


@command(TABLE)
def recluster(warehouse: Warehouse, args: Namespace) -> None:
    """Recluster the partitions of a clustered table whose sort order was degraded by appends."""
    show(reclustering.recluster(warehouse.table(args.table)).filter("rewritten"))


@command(
    TABLE,
    option(
        "--batch", required=True, help="Parquet files with the new state of some rows"
    ),
    option("--keys", nargs="+", required=True),
    option(
        "--latest-by",
        nargs="+",
        default=[],
        help="columns that pick among rows of one key",
    ),
    option(
        "--partition-by",
        nargs="+",
        default=[],
        help="for a table that has to be created",
    ),
)
def merge(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert a batch into a table by key."""
    batch_df = warehouse.spark.read.parquet(args.batch)
    order_by = descending(*args.latest_by, *batch_df.columns)
    layout = Layout(tuple(args.partition_by))
    load_id = uuid.uuid5(uuid.NAMESPACE_URL, args.batch).hex
    merge_batch(
        warehouse.table(args.table),
        batch_df,
        load_id,
        args.keys,
        order_by,
        layout=layout,
    )


@command(TABLE, option("--where", required=True, help="a SQL condition"))
def delete(warehouse: Warehouse, args: Namespace) -> None:
    """Delete the rows of a table that match a condition."""
    delete_where(warehouse.table(args.table), F.expr(args.where))


@command(TABLE, option("names", type=assignment, nargs="+", metavar="OLD=NEW"))
def rename(warehouse: Warehouse, args: Namespace) -> None:
    """Rename columns of a table, preserving its layout."""
    rename_columns(warehouse.table(args.table), dict(args.names))


@command(
    TABLE,
    option("--destination", required=True),
    option("--format", choices=list(SPARK_FORMATS), default="parquet"),
)
def export(warehouse: Warehouse, args: Namespace) -> None:
    """Export a table to <destination>/<namespace>/<table>, overwriting any previous export."""
    folder = LakeFolder(args.destination, warehouse.namespace, args.table, args.format)
    folder.write(warehouse.read(args.table))


@command(
    option("--penalties", type=float, nargs="+", default=tips.PENALTIES),
    option("--folds", type=int, default=tips.FOLDS),
    namespace=MODEL_NAMESPACE,
)
def train_tips(warehouse: Warehouse, args: Namespace) -> None:
    """Tune the tip model on the fact table and save the best model."""
    show(
        tips.tune_model(
            warehouse, warehouse.read(models.FACTS), args.penalties, args.folds
        )
    )


@command(namespace=MODEL_NAMESPACE)
def score_tips(warehouse: Warehouse, args: Namespace) -> None:
    """Predict the tip for each trip in the fact table using the saved model."""
    print(f"{tips.score(warehouse, warehouse.read(models.FACTS)).count()} trips scored")


@command(option("statement"), namespace=MODEL_NAMESPACE)
def sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a SQL statement in a namespace, with the decoding functions registered."""
    register_sql_functions(warehouse.spark)
    warehouse.spark.catalog.setCurrentDatabase(warehouse.namespace)
    show(warehouse.spark.sql(args.statement))


def _read_zones(warehouse: Warehouse, args: Namespace) -> DataFrame:
    return read_seed(warehouse.spark, args.zones, {"locationid": EXACT_DECIMAL})


def _report_checks(results_df: DataFrame) -> None:
    show(results_df)
    raise_on_errors(results_df)
