"""Load monthly files into tables partitioned by file period.

Each job overwrites only the months it loads, so jobs are idempotent and can run over
overlapping ranges without losing or duplicating rows.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.changes.merge import upsert
from farelake.feeds import FEED_OF_SERVICE, Feed, raw_table_name
from farelake.functions.money import EXACT_DECIMAL, exact_sum
from farelake.ingest.months import (
    MonthlyFile,
    find_monthly_files,
    period,
    extract_period,
    periods_for_years,
)
from farelake.operators.frames import union_with_tag
from farelake.plans.raw import raw_layout, replace_files
from farelake.session import literal_frame, materialized, run_concurrently
from farelake.sources.csv_files import CsvFiles, ParsedFiles
from farelake.sources.files import base_name
from farelake.tables.files import FileTable
from farelake.tables.layout import Layout
from farelake.tables.loads import get_rejects_table
from farelake.tables.table import Table
from farelake.tables.warehouse import Warehouse

PERIOD_LAYOUT = Layout(partition_by=("period",), grouped_input=True)
STAGING_SUFFIX = "_staging"
BACKFILL_STATUS = "backfill_status"


def create_raw_table(warehouse: Warehouse, feed: Feed) -> None:
    """Create an empty raw table for a feed's monthly files if it does not exist."""
    schema = StructType.fromDDL(f"filename string, {feed.schema}, period string")
    warehouse.table(feed.table).create(schema, _period_and_month_layout(feed))


def load_months(
    table: Table, service: str, files: Sequence[MonthlyFile], *, strict: bool = False
) -> None:
    """Overwrite the months covered by `files`, routing malformed lines to the rejects table.

    For a service with no declared schema, the narrowest types that fit all lines are inferred;
    columns already in the table keep their type.
    """
    feed = FEED_OF_SERVICE.get(service)
    with _parse_files(table, service, files, strict) as parsed:
        run_concurrently(
            table.spark,
            [
                lambda: _replace_months(table, parsed.records(), files, feed),
                lambda: _replace_months(
                    get_rejects_table(table), parsed.rejects(), files
                ),
            ],
        )


def describe_months(
    table: Table | FileTable, files: Sequence[MonthlyFile], months: Sequence[str]
) -> DataFrame:
    """Return each month's file (if any), load status, row and reject counts, and total amount."""
    file_names = {file.period: base_name(file.path) for file in files}
    manifest = literal_frame(
        table.spark,
        [
            (
                month,
                file_names.get(month),
                "loaded" if month in file_names else "missing",
            )
            for month in months
        ],
        "period string, file_name string, load_status string",
    )
    is_loaded = F.col("period").isin(list(file_names))
    loaded_df = table.read().filter(is_loaded)
    amount = (
        exact_sum("total_amount")
        if "total_amount" in loaded_df.columns
        else F.lit(None)
    )
    period_totals = loaded_df.groupBy("period").agg(
        F.count("*").alias("row_count"),
        amount.cast(EXACT_DECIMAL).alias("total_amount"),
    )
    rejects_df = get_rejects_table(table).read().filter(is_loaded)
    reject_counts = rejects_df.groupBy("period").agg(
        F.count("*").alias("malformed_lines")
    )
    return (
        manifest.join(period_totals, "period", "left")
        .join(reject_counts, "period", "left")
        .select(*manifest.columns, "row_count", "malformed_lines", "total_amount")
        .fillna(0, ["row_count", "malformed_lines"])
    )


def backfill(
    warehouse: Warehouse, source: str, services: Sequence[str], months: Sequence[str]
) -> DataFrame:
    """Load a range of months for several services. Months with no file are reported and skipped.

    Returns one status row per service and month, which is also upserted into `backfill_status`.
    """

    def load_service(service: str) -> DataFrame:
        table = warehouse.table(raw_table_name(service))
        files = find_monthly_files(warehouse.spark, source, service, months)
        load_months(table, service, files)
        return describe_months(table, files, months)

    reports = run_concurrently(
        warehouse.spark, [partial(load_service, service) for service in services]
    )
    status = materialized(
        union_with_tag(dict(zip(services, reports, strict=True)), "service")
    )
    upsert(warehouse.table(BACKFILL_STATUS), status, ["service", "period"])
    return status


def convert_years(
    lake: Warehouse,
    catalog: Warehouse,
    source: str,
    service: str,
    years: Collection[int],
) -> DataFrame:
    """Convert whole years of a service's files to Parquet under `<lake>/<service>/period=...`.

    The directory is registered in `catalog` as an external table. Returns one row per file.
    """
    table = lake.file_table(service)
    files = find_monthly_files(lake.spark, source, service, periods_for_years(years))

    def write(target: FileTable, df: DataFrame) -> None:
        df = df.withColumn("period", extract_period())
        empty_partitions = {
            (file.period,) for file in files
        } - PERIOD_LAYOUT.partitions_of(df)
        target.overwrite_partitions(df, PERIOD_LAYOUT, emptied=empty_partitions)

    with _parse_files(table, service, files) as parsed:
        outputs = {table: parsed.records(), get_rejects_table(table): parsed.rejects()}
        run_concurrently(
            lake.spark, [partial(write, *output) for output in outputs.items()]
        )
    catalog.register_external(
        raw_table_name(service),
        table.location(),
        table.read().schema,
        PERIOD_LAYOUT.partition_by,
    )
    report = describe_months(table, files, [file.period for file in files])
    return report.select(F.lit(service).alias("service"), "*").drop(
        "file_name", "load_status"
    )


def load_month_via_staging(
    warehouse: Warehouse, source: str, feed: Feed, year: int, month: int
) -> None:
    """Truncate and load the staging table from one file, then overwrite that month in the target.

    The staging table keeps its rows until the next run, so the load can be inspected. If the file
    is missing, staging stays empty and the target is unchanged.
    """
    target = warehouse.table(feed.table)
    staging = warehouse.table(feed.table + STAGING_SUFFIX)
    files = find_monthly_files(
        warehouse.spark, source, feed.service, [period(year, month)]
    )
    with _parse_files(target, feed.service, files) as parsed:
        staging.create(parsed.records().schema)
        staging.truncate()
        staging.append(parsed.records())
        _replace_months(get_rejects_table(target), parsed.rejects(), files)
    _replace_months(target, staging.read(), files, feed)


def compute_totals_per_file(feed: Feed, trips: DataFrame) -> DataFrame:
    """Return the row count, first and last pickup time, and total amount per source file."""
    return trips.groupBy("filename").agg(
        F.lit(feed.service).alias("service"),
        extract_period().alias("period"),
        F.count("*").alias("row_count"),
        F.min(feed.pickup_time).alias("first_pickup"),
        F.max(feed.pickup_time).alias("last_pickup"),
        exact_sum("total_amount").alias("total_amount"),
    )


def _period_and_month_layout(feed: Feed) -> Layout:
    return raw_layout(feed, "period", grouped_input=True)


def _parse_files(
    table: Table | FileTable,
    service: str,
    files: Sequence[MonthlyFile],
    strict: bool = False,
) -> AbstractContextManager[ParsedFiles]:
    if len({file.period for file in files}) < len(files):
        raise ValueError(f"{service} has more than one file for some period")
    csv = CsvFiles.at(table.spark, [file.path for file in files])
    if feed := FEED_OF_SERVICE.get(service):
        return csv.parse(feed.columns, strict=strict)
    existing_types = dict(table.read().dtypes) if table.exists() else {}
    columns = {
        name: existing_types.get(name, inferred)
        for name, inferred in csv.infer_columns().items()
    }
    return csv.parse(columns, strict=strict)


def _replace_months(
    table: Table, df: DataFrame, files: Sequence[MonthlyFile], feed: Feed | None = None
) -> None:
    """Overwrite the periods covered by `files` with `df`. Pass `feed` if `df` holds its trips."""
    df = df.withColumn("period", extract_period())
    months = [file.period for file in files]
    if feed:
        replace_files(table, feed, df, months, _period_and_month_layout(feed))
    else:
        table.replace_where(df, PERIOD_LAYOUT, months)
