"""Raw trip tables and the change log that tracks which pickup months need refreshing.

Raw tables are partitioned by source file and pickup month, so replacing a file is a partition
swap and a refresh reads only the months that it rebuilds.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from farelake.feeds import Feed
from farelake.functions.times import month_of
from farelake.layout.days import monthly_layout
from farelake.operators.frames import union_by_name
from farelake.session import literal_frame
from farelake.tables.layout import Layout, Partition
from farelake.tables.loads import (
    LOAD_LAYOUT,
    LOAD_PARTITION,
    with_load_partition,
    new_load_id,
)
from farelake.tables.table import Table

CHANGES_SUFFIX = "_changes"


def raw_layout(feed: Feed, file_column: str, grouped_input: bool = False) -> Layout:
    """Return a layout partitioned by the source file column, then by pickup month."""
    base_layout = monthly_layout(feed.pickup_time)
    partition_by = (file_column, *base_layout.partition_by)
    return replace(
        base_layout,
        partition_by=partition_by,
        grouped_input=grouped_input,
        single_pass=True,
    )


def replace_files(
    table: Table,
    feed: Feed,
    trips_df: DataFrame,
    files: Collection[str],
    layout: Layout,
) -> None:
    """Replace the stored trips from `files` with `trips_df`, which may leave a file with no rows.

    The months of both old and new trips are logged before the change becomes visible, so an
    interruption cannot cause a refresh to miss it. New months are observed during the write, so
    the input is read only once. Trips with a null vendor reach no model and are not logged.
    """
    month = month_of(feed.pickup_time)
    has_vendor = F.col("vendorid").isNotNull()
    observation = Observation()
    observed_df = trips_df.observe(
        observation,
        F.collect_set(F.when(has_vendor, month)).cast("array<string>").alias("months"),
        F.bool_or(has_vendor & month.isNull()).alias("any_undated"),
    )

    def log_changed_months(written_partitions: set[Partition]) -> None:
        new_months = []
        # Spark optimizes away an empty write, along with its observation.
        if written_partitions:
            metrics = observation.get
            new_months = metrics["months"] + ([None] if metrics["any_undated"] else [])
        new_months_df = literal_frame(
            table.spark, [(value,) for value in new_months], "month string"
        )
        month_dfs = [new_months_df.select(F.to_date("month").alias("pickup_month"))]
        if files and table.exists():
            existing_df = table.read().filter(
                F.col(layout.partition_by[0]).isin(list(files))
            )
            month_dfs.append(
                existing_df.filter(has_vendor).select(month.alias("pickup_month"))
            )
        changes_df = union_by_name(month_dfs).distinct()
        table.beside(CHANGES_SUFFIX).append(
            with_load_partition(changes_df, new_load_id()), LOAD_LAYOUT
        )

    table.replace_where(observed_df, layout, files, on_written=log_changed_months)


def append_trips(table: Table, feed: Feed, trips_df: DataFrame) -> None:
    """Append a batch of trips, which must have a `filename` column, to a raw table."""
    replace_files(table, feed, trips_df, (), raw_layout(feed, "filename"))


def reload_files(
    table: Table, feed: Feed, trips_df: DataFrame, filenames: Collection[str]
) -> None:
    """Overwrite each of `filenames` with its rows in `trips_df`, clearing it if there are none."""
    matching_df = trips_df.filter(F.col("filename").isin(list(filenames)))
    replace_files(table, feed, matching_df, filenames, raw_layout(feed, "filename"))


def read_change_log(table: Table) -> dict[str, int]:
    """Map each change ID of a raw table to its monotonically increasing sequence number."""
    writes = table.beside(CHANGES_SUFFIX).writes_by_partition()
    return {change_id: max(seq_nos) for (change_id,), seq_nos in writes.items()}


def get_changed_months(table: Table, change_ids: Collection[str]) -> set[str | None]:
    """Return the first day of each month affected by `change_ids`, with None for null pickups."""
    if not change_ids:
        return set()
    log_df = table.beside(CHANGES_SUFFIX).refresh().read()
    months_df = log_df.filter(F.col(LOAD_PARTITION).isin(list(change_ids))).select(
        "pickup_month"
    )
    return {month for (month,) in Layout(("pickup_month",)).partitions_of(months_df)}
