"""Ingestion jobs that read their input from tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.changes.edits import rename_columns
from farelake.feeds import FEEDS, GREEN, Feed
from farelake.functions.times import period_id
from farelake.ingest.archives import (
    get_column_renames,
    conform_archive,
    cast_codes_to_integers,
)
from farelake.ingest.captured import (
    build_publication_calendar,
    quarantine_malformed_lines,
)
from farelake.layout.days import monthly_layout, month_column
from farelake.operators.frames import union_by_name
from farelake.session import run_concurrently
from farelake.sources.datasets import read_table
from farelake.tables.warehouse import Warehouse

_TIMES = [name for feed in FEEDS for name in (feed.pickup_time, feed.dropoff_time)]
_TRIP_COLUMNS = list(dict.fromkeys(["vendorid", *_TIMES, *GREEN.columns]))


def conform_archive_feeds(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2019, 2020)
) -> DataFrame:
    """Build both raw tables from the yearly archives and return their union by column name."""
    archive = read_table(spark, data_dir, "archive_trips")
    conform = partial(
        conform_archive, Warehouse.scratch(spark), archive=archive, years=years
    )
    feed_dfs = run_concurrently(spark, [partial(conform, feed) for feed in FEEDS])
    return union_by_name(feed_dfs).select("service", "data_file_year", *_TRIP_COLUMNS)


def rename_stored_columns(
    spark: SparkSession, data_dir: str, cutoff_year: int = 2021
) -> DataFrame:
    """Write each service's archive partitioned by month, rename its columns, and append to it.

    Columns are renamed to match the feed, then rows with a file year of `cutoff_year` or later
    are appended. Returns the union of both tables by column name, with each row's partition ID.
    """
    archive = read_table(spark, data_dir, "archive_trips")
    warehouse = Warehouse.scratch(spark)
    should_append = F.col("data_file_year") >= cutoff_year

    def write_rename_and_append(feed: Feed) -> DataFrame:
        trips = archive.filter(F.col("service") == feed.service)
        table = warehouse.table(feed.table)
        table.replace(
            trips.filter(~should_append),
            monthly_layout("pickup_datetime", ["vendor_id"]),
        )
        rename_columns(table, get_column_renames(feed))
        table.append(
            trips.filter(should_append).withColumnsRenamed(get_column_renames(feed))
        )
        partition_id = period_id(month_column(feed.pickup_time), "month")
        return table.read().withColumn("partition_id", partition_id)

    feed_dfs = run_concurrently(
        spark, [partial(write_rename_and_append, feed) for feed in FEEDS]
    )
    return union_by_name(feed_dfs).select(
        "service", "data_file_year", "partition_id", *_TRIP_COLUMNS
    )


def safe_cast_archive_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the archive's string codes to integers, defaulting and decoding the payment type."""
    return cast_codes_to_integers(read_table(spark, data_dir, "archive_trips"))


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine the malformed lines of all captured files, each with its rejection reason."""
    return quarantine_malformed_lines(
        Warehouse.scratch(spark).table("quarantined_lines"),
        read_table(spark, data_dir, "trip_files"),
        read_table(spark, data_dir, "trip_file_lines"),
        strict=strict,
    )


def find_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly calendar per service that flags missing, empty and late files."""
    files, lines = (
        read_table(spark, data_dir, t) for t in ("trip_files", "trip_file_lines")
    )
    return build_publication_calendar(files, lines)
