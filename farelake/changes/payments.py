"""Maintain the current payment state of each ride from batches of updates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farelake.changes.merge import merge_batch
from farelake.functions.macros import format_schema_ddl
from farelake.operators.ranking import descending
from farelake.session import literal_frame
from farelake.tables.layout import Layout
from farelake.tables.warehouse import Warehouse

PAYMENTS = "ride_payments"

PAYMENT_COLUMNS = {
    "ride_id": "bigint",
    "ride_day": "date",
    "payment_status": "string",
    "amount": "double",
    "updated_at": "timestamp_ntz",
    "update_id": "bigint",
    "batch_no": "int",
}
PAYMENT_SCHEMA = format_schema_ddl(PAYMENT_COLUMNS)


def merge_payments(
    warehouse: Warehouse, updates: DataFrame, load_id: str, *, batch_wins: bool = True
) -> None:
    """Merge one load of updates into the payment table, which is partitioned by ride day.

    Each update holds a ride's full state, and only the load's latest update per ride is used.
    Set `batch_wins=False` if loads may arrive out of order.
    """
    merge_batch(
        warehouse.table(PAYMENTS),
        updates.select(*PAYMENT_COLUMNS),
        load_id,
        keys=["ride_id"],
        order=descending("updated_at", "update_id", "batch_no"),
        layout=Layout(partition_by=("ride_day",)),
        batch_wins=batch_wins,
    )


def read_payments(warehouse: Warehouse) -> DataFrame:
    """Return the current payment state, one row per ride."""
    if PAYMENTS not in warehouse.names():
        return literal_frame(warehouse.spark, [], PAYMENT_SCHEMA)
    return warehouse.read(PAYMENTS).select(*PAYMENT_COLUMNS)
