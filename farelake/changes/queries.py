"""Table modification queries that read a data directory and write to a scratch namespace."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.changes.edits import delete_where
from farelake.changes.history import SnapshotHistory
from farelake.changes.payments import PAYMENT_SCHEMA, merge_payments, read_payments
from farelake.changes.resources import START_WATERMARK, load_resource
from farelake.feeds import GREEN, LOADED_AT, YELLOW
from farelake.functions.times import month_of, timestamp_ntz_literal
from farelake.operators.frames import union_by_name
from farelake.session import materialized
from farelake.sources.datasets import read_table, split_into_loads
from farelake.sources.resources import CHECKPOINT_MARKER, Record, resource
from farelake.tables.layout import Layout
from farelake.tables.warehouse import Warehouse

VEHICLE_ATTRIBUTES = ("plate", "garage", "licence_status", "seats")

INVALID_TRIP_CONDITION = (
    "fare_amount <= 0 OR lpep_pickup_datetime < TIMESTAMP_NTZ '2019-01-01 00:00:00'"
)


def merge_payment_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each batch of payment updates in order and return every ride's final state."""
    warehouse = Warehouse.scratch(spark)
    updates = read_table(spark, data_dir, "payment_updates")
    for batch_no, batch in split_into_loads(updates, F.col("batch_no")):
        merge_payments(warehouse, batch, batch_no)
    return read_payments(warehouse)


@resource(PAYMENT_SCHEMA, cursor="updated_at", initial_value=datetime(2021, 6, 3))
def payment_log(update: Record) -> Iterator[Record]:
    """Yield the payment update if it is at or after the current watermark."""
    if update["updated_at"] and update["updated_at"] >= update[CHECKPOINT_MARKER]:
        yield update


def load_resource_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment log incrementally per batch. Each input includes all earlier batches."""
    warehouse = Warehouse.scratch(spark)
    updates = read_table(spark, data_dir, "payment_updates")
    for batch_no in dict(split_into_loads(updates, F.col("batch_no"))) or [None]:
        load_resource(
            warehouse, payment_log, updates.filter(F.col("batch_no") <= batch_no)
        )
    loaded_df = warehouse.read(payment_log.name)
    return loaded_df.select(
        *updates.columns, F.col(START_WATERMARK).alias("start_mark")
    )


def vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each snapshot of licensed vehicles in order and return the full version history."""
    snapshots = read_table(spark, data_dir, "vehicle_snapshots")
    table = Warehouse.scratch(spark).table("vehicle_history")
    history = SnapshotHistory(
        table, "vehicle_id", VEHICLE_ATTRIBUTES, as_of="listed_at"
    )
    history.create(snapshots.schema)
    for _, snapshot in split_into_loads(snapshots, F.col("listed_at")):
        history.append(snapshot)
    return history.read()


def delete_trips_where(
    spark: SparkSession, data_dir: str, condition: str = INVALID_TRIP_CONDITION
) -> DataFrame:
    """Partition green trips by month, delete those matching `condition` and return the rest."""
    green_trips = read_table(spark, data_dir, GREEN.table)
    table = Warehouse.scratch(spark).table(GREEN.table)
    table.replace(
        green_trips.withColumn("pickup_month", month_of(GREEN.pickup_time)),
        Layout(partition_by=("pickup_month",)),
    )
    delete_where(table, F.expr(condition))
    return table.read().select(*GREEN.columns, "filename")


def refresh_materialized_view(
    spark: SparkSession,
    data_dir: str,
    second_load_start: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Compare pickups per location in a view and in a materialized view before/after refresh."""
    yellow_trips = read_table(spark, data_dir, YELLOW.table)
    is_first_load = F.col(LOADED_AT) < timestamp_ntz_literal(second_load_start)
    warehouse = Warehouse.scratch(spark)
    base_table = warehouse.table(YELLOW.table)
    base_table.replace(yellow_trips.filter(is_first_load))
    query = f"SELECT pulocationid, count(*) AS trips FROM {base_table.sql_name} GROUP BY pulocationid"
    warehouse.create_view("pickups", query)
    warehouse.create_materialized_view("stored_pickups", query)

    base_table.append(yellow_trips.filter(~is_first_load))
    results = {
        "view_trips": warehouse.read("pickups"),
        "stale_trips": materialized(
            warehouse.create_materialized_view("stored_pickups", query)
        ),
        "refreshed_trips": warehouse.refresh_materialized_view("stored_pickups"),
    }
    return (
        union_by_name(
            df.withColumnRenamed("trips", name) for name, df in results.items()
        )
        .groupBy("pulocationid")
        .agg(*[F.max(name).alias(name) for name in results])
    )
