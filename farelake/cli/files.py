"""Subcommands that load files and database tables."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Mapping

from pyspark.sql import functions as F

from farelake.cli.commands import assignment, command, fail_if_any, option, show
from farelake.feeds import FEED_OF_SERVICE, ZONE_LOOKUP
from farelake.ingest import landing, monthly, whole
from farelake.ingest.months import period_range
from farelake.sources import external, seeds
from farelake.sources.csv_files import CsvFiles
from farelake.sources.database import BATCH_SIZE, Database
from farelake.sources.transfer import FAILED
from farelake.streaming.batches import FILES_PER_BATCH, StreamConfig
from farelake.streaming.files import watch_monthly_files
from farelake.tables.loads import get_rejects_table
from farelake.tables.warehouse import Warehouse

FILES = option("files", nargs="+", help="files, folders or patterns")
TABLE = option("--table", required=True)
FEED = option("--service", required=True, choices=list(FEED_OF_SERVICE))
DECLARED = option(
    "--service",
    choices=list(FEED_OF_SERVICE),
    help="whose columns to use; default: inferred",
)
SOURCES = option("files", nargs="+", help="files, folders, patterns or URLs")
QUOTED = option("--quoted", action="store_true", help="fields may be in double quotes")
STRICT = option("--strict", action="store_true", help="fail on a malformed line")
SOURCE = option(
    "--source", required=True, help="where the publisher's monthly files are"
)
MONTH_RANGE = (
    option("--services", nargs="+", default=list(FEED_OF_SERVICE)),
    option("--first", required=True, metavar="YYYY-MM"),
    option("--last", required=True, metavar="YYYY-MM"),
)
CONNECTION = (
    option("--url", required=True, help="JDBC URL"),
    option("--user"),
    option("--password-variable", help="environment variable that holds the password"),
    option("--connections", type=int, default=Database.max_connections),
)


@command(SOURCES, TABLE, DECLARED, QUOTED, STRICT)
def ingest_csv(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite a table with typed, numbered rows from CSV files."""
    table = warehouse.table(args.table)
    df = whole.ingest_to_table(
        table, *_resolve_files_and_columns(warehouse, args), strict=args.strict
    )
    print(
        f"{df.count()} rows loaded, {get_rejects_table(table).read().count()} lines set aside"
    )


@command(
    SOURCES,
    TABLE,
    DECLARED,
    QUOTED,
    STRICT,
    *CONNECTION,
    option("--batch-size", type=int, default=BATCH_SIZE),
)
def ingest_database(warehouse: Warehouse, args: Namespace) -> None:
    """Recreate a database table from CSV files."""
    rejects_table = get_rejects_table(warehouse.table(args.table.replace(".", "_")))
    whole.ingest_to_database(
        _database(args),
        args.table,
        *_resolve_files_and_columns(warehouse, args),
        rejects_table,
        batch_size=args.batch_size,
        strict=args.strict,
    )
    print(f"{args.table} loaded, {rejects_table.read().count()} lines set aside")


@command(
    *CONNECTION,
    option("--source-table", required=True),
    option(
        "--range-columns",
        nargs="+",
        required=True,
        help="integer columns to cut ranges by",
    ),
    TABLE,
)
def extract_database(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite a table with a copy of a database table."""
    target_table = warehouse.table(args.table)
    df = _database(args).extract_table(
        args.source_table, target_table, args.range_columns
    )
    print(f"{df.count()} rows extracted")


@command(
    option("file"),
    option("--table", default=ZONE_LOOKUP),
    option(
        "--type", type=assignment, action="append", default=[], metavar="COLUMN=TYPE"
    ),
)
def load_seed(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite a lookup table from a quoted CSV file."""
    df = seeds.load_seed(warehouse.table(args.table), args.file, dict(args.type))
    print(f"{df.count()} rows loaded")


@command(
    FILES, TABLE, DECLARED, option("--format", choices=external.FORMATS, default="csv")
)
def define_external(warehouse: Warehouse, args: Namespace) -> None:
    """Define an external table over current and future files matching the given patterns."""
    columns = FEED_OF_SERVICE[args.service].columns if args.service else None
    external.define_external_table(
        warehouse, args.table, args.files, args.format, columns
    )


@command(FILES)
def infer_schema(warehouse: Warehouse, args: Namespace) -> None:
    """Infer the schema of each CSV file and print its table definition."""
    whole.infer_schemas(warehouse, args.files)
    show(warehouse.read(whole.CSV_DEFINITIONS).orderBy("filename"))


@command(SOURCE, option("--lake", required=True), *MONTH_RANGE)
def copy_files(warehouse: Warehouse, args: Namespace) -> None:
    """Copy monthly files from a directory or URL to the data lake."""
    months = period_range(args.first, args.last)
    status_df = landing.copy_months(
        warehouse.spark, args.source, args.lake, args.services, months
    )
    show(status_df.orderBy("service", "period"))
    fail_if_any(
        status_df.filter(F.col("copy_status") == FAILED), "files could not be copied"
    )


@command(
    SOURCE,
    option(
        "--lake", required=True, help="folder that gets one Parquet folder per service"
    ),
    option("--service", required=True),
    option("--years", nargs="+", type=int, required=True),
)
def convert(warehouse: Warehouse, args: Namespace) -> None:
    """Convert monthly CSV files for the given years to Parquet and register an external table."""
    lake = Warehouse.create(warehouse.spark, f"{warehouse.namespace}_lake", args.lake)
    report_df = monthly.convert_years(
        lake, warehouse, args.source, args.service, args.years
    )
    show(report_df.orderBy("period"))


@command(
    SOURCE,
    FEED,
    option("--year", type=int, required=True),
    option("--month", type=int, required=True),
)
def load_month(warehouse: Warehouse, args: Namespace) -> None:
    """Load one month of a service's trips through its staging table."""
    feed = FEED_OF_SERVICE[args.service]
    monthly.load_month_via_staging(warehouse, args.source, feed, args.year, args.month)
    show(
        monthly.compute_totals_per_file(
            feed, warehouse.read(feed.table + monthly.STAGING_SUFFIX)
        )
    )


@command(SOURCE, *MONTH_RANGE)
def backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill a range of months for the given services."""
    status_df = monthly.backfill(
        warehouse, args.source, args.services, period_range(args.first, args.last)
    )
    show(status_df.orderBy("service", "period"))


@command(
    option("--landing", required=True, help="folder in which monthly files appear"),
    option(
        "--checkpoint", required=True, help="shared folder for the stream's progress"
    ),
    option("--interval", help="keep running and look this often, as in '5 minutes'"),
    option("--files-per-batch", type=int, default=FILES_PER_BATCH),
)
def watch(warehouse: Warehouse, args: Namespace) -> None:
    """Load each new monthly file from a landing directory exactly once."""
    stream_config = StreamConfig(args.checkpoint, args.interval)
    watch_monthly_files(
        args.landing, warehouse, stream_config, args.files_per_batch
    ).awaitTermination()


def _resolve_files_and_columns(
    warehouse: Warehouse, args: Namespace
) -> tuple[CsvFiles, Mapping[str, str]]:
    files = whole.open_csv(warehouse.spark, args.files, is_quoted=args.quoted)
    return files, (
        FEED_OF_SERVICE[args.service].columns if args.service else files.infer_columns()
    )


def _database(args: Namespace) -> Database:
    return Database(args.url, args.user, args.password_variable, args.connections)
