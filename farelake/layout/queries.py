"""Queries that compare table layouts, reading a data directory into a scratch namespace."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import GREEN, LOADED_AT, YELLOW
from farelake.functions.money import exact_sum
from farelake.functions.times import day_of, period_id, format_period
from farelake.layout.advice import advise_layout
from farelake.layout.days import (
    day_column,
    filter_date_range,
    count_rows_per_partition,
    write_partitioned_by_day,
)
from farelake.layout.footprint import VALUE_BYTES, measure_scan_footprint
from farelake.layout.measure import matching_blocks
from farelake.layout.recluster import recluster
from farelake.layout.schemes import range_partition_id, write_partitioned_by_schemes
from farelake.operators.frames import union_with_tag
from farelake.session import run_concurrently
from farelake.sources.datasets import read_table, split_into_loads
from farelake.tables.layout import DEFAULT_LAYOUT, Layout
from farelake.tables.warehouse import Warehouse

PICKUP = YELLOW.pickup_time
DROPOFF = YELLOW.dropoff_time

JUNE_2019 = (date(2019, 6, 1), date(2019, 6, 30))
JUNE_2020 = (date(2020, 6, 1), date(2020, 6, 30))
JUNE_2019_TO_2020 = (date(2019, 6, 1), date(2020, 12, 31))
JANUARY_2024 = (date(2024, 1, 1), date(2024, 1, 31))
EARLY_MARCH_2024 = (date(2024, 3, 1), date(2024, 3, 15))


def partition_by_pickup_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition yellow trips by pickup day and return row counts per partition, largest first."""
    table = Warehouse.scratch(spark).table(f"{YELLOW.table}_partitioned")
    write_partitioned_by_day(table, _read_yellow(spark, data_dir), PICKUP)
    return count_rows_per_partition(table)


def vendors_in_pickup_range(
    spark: SparkSession, data_dir: str, date_range: tuple[date, date] = JUNE_2019
) -> DataFrame:
    """Count trips per vendor in a pickup date range, on unpartitioned and partitioned tables."""
    layouts = {"plain": DEFAULT_LAYOUT, "partitioned": Layout((day_column(PICKUP),))}
    copies = _write_layout_copies(_read_yellow(spark, data_dir), PICKUP, layouts)
    vendor_counts = {
        name: _count_by_vendor(filter_date_range(df, PICKUP, *date_range))
        for name, df in copies.items()
    }
    return union_with_tag(vendor_counts, "layout")


def cluster_by_vendor(
    spark: SparkSession,
    data_dir: str,
    vendor_id: int = 1,
    date_range: tuple[date, date] = JUNE_2019_TO_2020,
) -> DataFrame:
    """Partition by pickup day, cluster by vendor, and count one vendor's trips in a date range."""
    table = Warehouse.scratch(spark).table(f"{YELLOW.table}_clustered")
    clustered_df = write_partitioned_by_day(
        table, _read_yellow(spark, data_dir), PICKUP, ["vendorid"]
    )
    vendor_trips = filter_date_range(clustered_df, PICKUP, *date_range).filter(
        F.col("vendorid") == vendor_id
    )
    table_rows = clustered_df.select(F.count("*")).scalar()
    return vendor_trips.select(F.count("*").alias("trips")).withColumn(
        "table_rows", table_rows
    )


def vendors_in_dropoff_range(
    spark: SparkSession, data_dir: str, date_range: tuple[date, date] = EARLY_MARCH_2024
) -> DataFrame:
    """Count 2024 trips per vendor in a dropoff date range.

    The trips are first written partitioned by dropoff day and clustered by vendor.
    """
    table = Warehouse.scratch(spark).table(f"{YELLOW.table}_2024")
    clustered_df = write_partitioned_by_day(
        table, _read_yellow_2024(spark, data_dir), DROPOFF, ["vendorid"]
    )
    return _count_by_vendor(
        filter_date_range(clustered_df, DROPOFF, *date_range)
    ).orderBy(F.asc_nulls_last("vendorid"))


def cluster_without_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips by route, vendor and time, and summarize trips and files by pickup location."""
    layout = Layout(cluster_by=("pulocationid", "dolocationid", "vendorid", PICKUP))
    table = Warehouse.scratch(spark).table("trips_by_route")
    clustered_df = table.replace(_read_yellow(spark, data_dir), layout)
    return clustered_df.groupBy("pulocationid").agg(
        F.count("*").alias("trips"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
        F.count_distinct("_metadata.file_name").alias("file_count"),
    )


def partition_by_scheme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition green trips by five schemes, skipping any that exceeds the partition limit."""
    schemes = {
        **{
            unit: period_id(GREEN.pickup_time, unit)
            for unit in ("hour", "month", "year")
        },
        "range": range_partition_id("pulocationid", start=0, end=270, step=30),
        "ingestion": period_id(LOADED_AT, "day"),
    }
    green_trips = read_table(spark, data_dir, GREEN.table)
    return write_partitioned_by_schemes(
        Warehouse.scratch(spark), GREEN.table, green_trips, schemes
    )


def recluster_after_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append yearly batches to a clustered table, then recluster months with multiple writes."""
    trips = _read_yellow(spark, data_dir).withColumn(
        "partition_id", period_id(PICKUP, "month")
    )
    table = Warehouse.scratch(spark).table(YELLOW.table)
    table.create(trips.schema, Layout(("partition_id",), ("vendorid",)))
    for _, batch_df in split_into_loads(trips, F.year(LOADED_AT)):
        table.append(batch_df)
    report = recluster(table)

    totals = table.read().groupBy(F.col("partition_id").alias("month"))
    totals = totals.agg(
        F.count("*").alias("total_rows"),
        exact_sum("total_amount").alias("total_amount"),
    )
    return report.join(totals, F.col("partition_id").eqNullSafe(F.col("month"))).drop(
        "month"
    )


def scan_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the scan footprint of four queries on unpartitioned and partitioned tables."""
    queries = {
        "one_column": (["pulocationid"], None),
        "two_columns": (["pulocationid", "dolocationid"], None),
        "january": ([DROPOFF, "vendorid"], JANUARY_2024),
        "early_march": ([DROPOFF, "vendorid"], EARLY_MARCH_2024),
    }
    layouts = {"plain": DEFAULT_LAYOUT, "partitioned": Layout((day_column(DROPOFF),))}
    reports = {}
    for name, df in _write_layout_copies(
        _read_yellow_2024(spark, data_dir), DROPOFF, layouts
    ).items():
        can_prune = bool(layouts[name].partition_by)
        footprints = {}
        for query_name, (columns, date_range) in queries.items():
            scan_df = (
                filter_date_range(df, DROPOFF, *date_range)
                if date_range and can_prune
                else df
            )
            footprints[query_name] = measure_scan_footprint(scan_df, len(columns))
        reports[name] = union_with_tag(footprints, "request")
    return union_with_tag(reports, "layout")


def layout_advice(
    spark: SparkSession, data_dir: str, growth_factor: int = 10_000
) -> DataFrame:
    """Recommend layouts for five candidate keys of yellow trips, at current and projected size."""
    candidates = {
        **{
            f"pickup_{unit}": format_period(PICKUP, unit)
            for unit in ("hour", "day", "month")
        },
        "vendorid": F.col("vendorid"),
        "pulocationid": F.col("pulocationid"),
    }
    row_bytes = VALUE_BYTES * len(YELLOW.columns)
    return advise_layout(
        _read_yellow(spark, data_dir), candidates, row_bytes, (1, growth_factor)
    )


def compare_layout_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two date queries and a vendor query on four layouts, and report the matching blocks.

    `logical_bytes` is the size of the two queried columns over all rows in the matching blocks.
    """
    partition_column = day_column(PICKUP)
    layouts = {
        "plain": DEFAULT_LAYOUT,
        "partitioned": Layout((partition_column,)),
        "partitioned_clustered": Layout((partition_column,), ("vendorid",)),
        "clustered": Layout(cluster_by=("vendorid", PICKUP)),
    }
    queries = {
        "vendors_in_month": (JUNE_2019, {}),
        "vendors_in_quiet_month": (JUNE_2020, {}),
        "one_vendor_in_range": (JUNE_2019_TO_2020, {"vendorid": 1}),
    }

    def measure_query(
        df: DataFrame, date_range: tuple[date, date], equality_filters: dict[str, int]
    ) -> DataFrame:
        trips = filter_date_range(df, PICKUP, *date_range)
        scan_df = trips if partition_column in df.columns else df
        condition = day_of(PICKUP).between(*date_range)
        for column, value in equality_filters.items():
            condition &= F.col(column) == value
        trips = trips.filter(condition)
        result = trips.selectExpr(
            "struct(count(*) AS trips, count(DISTINCT vendorid) AS vendors)"
        )
        blocks = matching_blocks(scan_df, condition)
        return blocks.withColumn("answer", result.scalar()).select(
            "answer.*", *blocks.columns
        )

    reports = {
        name: union_with_tag(
            {
                query_name: measure_query(df, *args)
                for query_name, args in queries.items()
            },
            "request",
        )
        for name, df in _write_layout_copies(
            _read_yellow(spark, data_dir), PICKUP, layouts
        ).items()
    }
    logical_bytes = F.col("block_rows") * 2 * VALUE_BYTES
    return union_with_tag(reports, "layout").withColumn("logical_bytes", logical_bytes)


def _read_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, YELLOW.table)


def _read_yellow_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_yellow(spark, data_dir).filter(
        F.col("filename").startswith(f"{YELLOW.table}_2024-")
    )


def _count_by_vendor(trips: DataFrame) -> DataFrame:
    return trips.groupBy("vendorid").agg(F.count("*").alias("trips"))


def _write_layout_copies(
    trips: DataFrame, time_column: str, layouts: Mapping[str, Layout]
) -> dict[str, DataFrame]:
    """Write one copy of `trips` per layout. Partitioned layouts use the day of `time_column`."""
    warehouse = Warehouse.scratch(trips.sparkSession)
    trips_with_day = trips.withColumn(day_column(time_column), day_of(time_column))
    write_tasks = [
        partial(
            warehouse.table(name).replace,
            trips_with_day if layout.partition_by else trips,
            layout,
        )
        for name, layout in layouts.items()
    ]
    return dict(
        zip(layouts, run_concurrently(trips.sparkSession, write_tasks), strict=True)
    )
