"""Tables partitioned by load id.

Rewriting a load overwrites its partition, so retries never duplicate rows.
"""

from __future__ import annotations

import uuid
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.feeds import LOADED_AT
from farelake.functions.times import timestamp_ntz_literal
from farelake.tables.layout import Layout
from farelake.tables.table import Table

REPLACE, APPEND, MERGE = DISPOSITIONS = ("replace", "append", "merge")

LOAD_ID = "_load_id"
ROW_ID = "_row_id"
REJECTS_SUFFIX = "_rejects"

# A merge rewrites entire key buckets, so large tables should use many more buckets.
KEY_BUCKETS = 16

# The Hive metastore cannot filter on a column name that starts with an underscore, so the
# partition column has a separate name. It cannot collide with any normalized field name.
LOAD_PARTITION = "load___id"
LOAD_LAYOUT = Layout(partition_by=(LOAD_PARTITION,), grouped_input=True)


def new_load_id() -> str:
    """Generate a unique load id that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def get_load_time(df: DataFrame) -> Column:
    """Return the load timestamp column, falling back to the file modification time in UTC."""
    if LOADED_AT in df.columns:
        return F.col(LOADED_AT)
    modified_micros = F.unix_micros("_metadata.file_modification_time")
    return F.timestamp_add(
        "MICROSECOND", modified_micros, timestamp_ntz_literal(date(1970, 1, 1))
    )


def with_load_partition(df: DataFrame, load_id: str) -> DataFrame:
    """Add the load partition column, set to `load_id`."""
    return df.withColumn(LOAD_PARTITION, F.lit(load_id))


def write_load(table: Table, df: DataFrame, load_id: str) -> None:
    """Write `df` to the partition for `load_id`, overwriting any previous attempt."""
    table.replace_where(with_load_partition(df, load_id), LOAD_LAYOUT, [load_id])


def read_load(table: Table, load_id: str) -> DataFrame:
    """Read the rows written to `table` by the given load."""
    return table.read().filter(F.col(LOAD_PARTITION) == load_id).drop(LOAD_PARTITION)


def list_load_ids(table: Table) -> set[str]:
    """Return the ids of the loads that have rows in `table`."""
    return {partition[0] for partition in table.partitions()}


def get_rejects_table(table: Table) -> Table:
    """Return the table that holds rows rejected while loading `table`."""
    return table.beside(REJECTS_SUFFIX)


def write_rejects(table: Table, rejected_df: DataFrame, load_id: str) -> None:
    """Write a load's rejected rows to the rejects table of `table` for review."""
    write_load(get_rejects_table(table), rejected_df, load_id)
