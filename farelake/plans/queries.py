"""Queries that build the warehouse models from a data directory in a scratch namespace."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import FEEDS, GREEN, LOADED_AT, YELLOW, ZONE_LOOKUP, Feed
from farelake.functions.times import timestamp_ntz_literal
from farelake.operators.frames import union_by_name
from farelake.plans import build, star
from farelake.plans.raw import append_trips, reload_files
from farelake.plans.staging import create_staging_view, stage_trips
from farelake.session import run_concurrently
from farelake.sources.datasets import read_feeds, read_table, table_path
from farelake.tables.table import Table
from farelake.tables.warehouse import Warehouse


def stage_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the green feed's staging view: deduplicated, keyed, cast and decoded."""
    warehouse = _register_sources(spark, data_dir, GREEN)
    return create_staging_view(GREEN, warehouse, warehouse)


def stage_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the yellow feed's staging view, with the same schema as the green one."""
    warehouse = _register_sources(spark, data_dir, YELLOW)
    return create_staging_view(YELLOW, warehouse, warehouse)


def staging_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct trips of each staging view in a test run and a full run."""
    sources = _register_sources(spark, data_dir, *FEEDS)
    targets = {True: Warehouse.scratch(spark), False: sources}
    return union_by_name(
        create_staging_view(feed, sources, target, is_test_run=is_test_run).select(
            F.lit(feed.staging_model).alias("model"),
            F.lit(is_test_run).alias("is_test_run"),
            F.count("*").alias("row_count"),
            F.count_distinct("tripid").alias("distinct_trips"),
        )
        for feed in FEEDS
        for is_test_run, target in targets.items()
    )


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the zone dimension."""
    zones_df = star.build_zone_dimension(read_table(spark, data_dir, ZONE_LOOKUP))
    return Warehouse.scratch(spark).table(build.ZONES).replace(zones_df)


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the fact table of both services' trips between known zones."""
    return (
        Warehouse.scratch(spark)
        .table(build.FACTS)
        .replace(star.read_facts(spark, data_dir))
    )


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the revenue mart, computed from the raw feeds in one query plan."""
    mart_df = star.build_revenue_mart(star.read_facts(spark, data_dir))
    return Warehouse.scratch(spark).table(build.MART).replace(mart_df)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the whole warehouse, run its checks and return a summary of each model."""
    warehouse = _register_sources(spark, data_dir, *FEEDS)
    lookup_df = read_table(spark, data_dir, ZONE_LOOKUP)
    results_df = build.build_models(
        warehouse, lookup_df, source_namespace=warehouse.namespace, count_rows=True
    )
    return build.describe_build(warehouse, results_df)


def refresh_mart_after_load(
    spark: SparkSession, data_dir: str, load_cutoff: datetime = datetime(2021, 1, 1)
) -> DataFrame:
    """Build from the trips loaded before `load_cutoff`, append the rest and refresh.

    Returns the mart, with `refreshed` flagging the rows in rewritten partitions.
    """
    raw_dfs = read_feeds(spark, data_dir)
    is_initial_load = F.col(LOADED_AT) < timestamp_ntz_literal(load_cutoff)
    return _build_change_and_refresh(
        read_table(spark, data_dir, ZONE_LOOKUP),
        lambda table, feed: append_trips(
            table, feed, raw_dfs[feed].filter(is_initial_load)
        ),
        lambda table, feed: append_trips(
            table, feed, raw_dfs[feed].filter(~is_initial_load)
        ),
    )


def refresh_mart_after_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from all trips, reload the files that the publisher has corrected, and refresh.

    Returns the mart, with `refreshed` flagging the rows in rewritten partitions.
    """
    raw_dfs = read_feeds(spark, data_dir)
    filenames = [
        row.filename for row in read_table(spark, data_dir, "corrected_files").collect()
    ]

    def apply_corrections(table: Table, feed: Feed) -> None:
        corrected_df = read_table(spark, data_dir, f"corrected_{feed.service}_trips")
        reload_files(table, feed, corrected_df, filenames)

    return _build_change_and_refresh(
        read_table(spark, data_dir, ZONE_LOOKUP),
        lambda table, feed: append_trips(table, feed, raw_dfs[feed]),
        apply_corrections,
    )


def reconcile_raw_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and totals from the raw feeds through to the mart."""
    raw_dfs = read_feeds(spark, data_dir)
    staged_dfs = {feed: stage_trips(feed, df) for feed, df in raw_dfs.items()}
    facts_df = star.build_trip_facts(
        staged_dfs, star.build_zone_dimension(read_table(spark, data_dir, ZONE_LOOKUP))
    )
    return star.reconcile(
        raw_dfs, staged_dfs, facts_df, star.build_revenue_mart(facts_df)
    )


def _build_change_and_refresh(
    lookup_df: DataFrame,
    load_initial: Callable[[Table, Feed], None],
    apply_changes: Callable[[Table, Feed], None],
) -> DataFrame:
    """Load each raw table, build the models, apply the raw table changes and refresh the models."""
    warehouse = Warehouse.scratch(lookup_df.sparkSession)

    def run_for_each_feed(job: Callable[[Table, Feed], None]) -> None:
        run_concurrently(
            warehouse.spark, [partial(job, warehouse.table(f.table), f) for f in FEEDS]
        )

    run_for_each_feed(load_initial)
    build.build_models(
        warehouse, lookup_df, source_namespace=warehouse.namespace, checks=()
    )
    run_for_each_feed(apply_changes)
    changed_partitions = build.refresh_models(
        warehouse, source_namespace=warehouse.namespace
    )
    is_refreshed = build.SERVICE_MONTH_LAYOUT.selects(changed_partitions).alias(
        "refreshed"
    )
    return warehouse.read(build.MART).select(*star.MART_COLUMNS, is_refreshed)


def _register_sources(spark: SparkSession, data_dir: str, *feeds: Feed) -> Warehouse:
    """Return a scratch warehouse with the raw tables of `feeds` registered as external tables."""
    warehouse = Warehouse.scratch(spark)
    for feed in feeds:
        warehouse.register_external(feed.table, table_path(data_dir, feed.table))
    return warehouse
