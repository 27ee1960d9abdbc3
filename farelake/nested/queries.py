"""Queries that load nested ride documents from a data directory into a scratch namespace."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.changes.merge import insert_unique
from farelake.feeds import GREEN, ZONE_LOOKUP
from farelake.nested import denormalize
from farelake.nested.loader import (
    DELIVERY_ID,
    summarize_schema_evolution,
    load_documents,
    filter_valid_documents,
)
from farelake.nested.names import ARRAY_WILDCARD, flat_name, parse_path
from farelake.operators.frames import union_with_tag
from farelake.session import cached, literal_frame, run_concurrently, create_scratch_dir
from farelake.sources.database import Database
from farelake.sources.datasets import read_table, split_into_loads
from farelake.tables.loads import APPEND, LOAD_ID, MERGE, ROW_ID
from farelake.tables.warehouse import Warehouse

LOAD_REPORTS = "load_reports"

_DELIVERY_ID_EXPR = f"{DELIVERY_ID} AS delivery_id"


def nest_trips_by_zone_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the green trips as one nested row per pickup location and day, and read them back."""
    trips, zones = (
        read_table(spark, data_dir, name) for name in (GREEN.table, ZONE_LOOKUP)
    )
    table = Warehouse.scratch(spark).table("trips_by_zone_day")
    return table.replace(denormalize.trips_by_zone_and_day(GREEN, trips, zones))


def nest_trips_by_zone_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the green trips nested by pickup location and minute, which keeps the arrays small."""
    trips, zones = (
        read_table(spark, data_dir, name) for name in (GREEN.table, ZONE_LOOKUP)
    )
    table = Warehouse.scratch(spark).table("trips_by_zone_minute")
    return table.replace(denormalize.trips_by_zone_and_minute(GREEN, trips, zones))


def takings_from_nested_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per borough and month from the nested table, without a join."""
    return denormalize.monthly_borough_revenue(
        nest_trips_by_zone_minute(spark, data_dir)
    )


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_documents")
