"""Helpers for tables partitioned by the calendar day or month of a timestamp column."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.times import period_id, within_days
from farelake.tables.layout import DerivedColumn, Layout
from farelake.tables.table import Table


def day_column(time_column: str) -> str:
    """Return the name of the partition column holding the date of `time_column`."""
    return f"{time_column}_day"


def month_column(time_column: str) -> str:
    """Return the name of the partition column holding the month start date of `time_column`."""
    return f"{time_column}_month"


def daily_layout(time_column: str, cluster_by: Sequence[str] = ()) -> Layout:
    """Return a layout with one partition per day, plus one for null timestamps."""
    day = DerivedColumn(day_column(time_column), "date({})", (time_column,))
    return Layout((day.name,), tuple(cluster_by), derived=(day,))


def monthly_layout(time_column: str, cluster_by: Sequence[str] = ()) -> Layout:
    """Return a layout with one partition per month, plus one for null timestamps."""
    month = DerivedColumn(
        month_column(time_column), "trunc(date({}), 'month')", (time_column,)
    )
    return Layout((month.name,), tuple(cluster_by), derived=(month,))


def write_partitioned_by_day(
    table: Table, df: DataFrame, time_column: str, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite `table` with `df` using `daily_layout` and return its contents."""
    return table.replace(df, daily_layout(time_column, cluster_by))


def filter_date_range(
    df: DataFrame, time_column: str, start: date, end: date | None = None
) -> DataFrame:
    """Filter to dates from `start` to an optional `end`, inclusive, for any table layout.

    Spark cannot skip data using a filter on a timezone-naive timestamp, so the day or month
    column, if present, is filtered to enable partition pruning. With a day column, the timestamp
    does not need to be read at all.
    """

    def in_range(column: str, lower_bound: date) -> Column:
        return (
            F.col(column).between(lower_bound, end)
            if end
            else F.col(column) >= lower_bound
        )

    if day_column(time_column) in df.columns:
        return df.filter(in_range(day_column(time_column), start))
    if month_column(time_column) in df.columns:
        df = df.filter(in_range(month_column(time_column), start.replace(day=1)))
    return df.filter(within_days(time_column, start, end))


def count_rows_per_partition(table: Table) -> DataFrame:
    """Return the row count of each partition of a day-partitioned table, largest first."""
    (partition_column,) = table.layout().partition_by
    row_counts = (
        table.read().groupBy(partition_column).agg(F.count("*").alias("total_rows"))
    )
    return row_counts.select(
        F.lit(table.name).alias("table_name"),
        period_id(partition_column, "day").alias("partition_id"),
        "total_rows",
    ).orderBy(F.desc("total_rows"), F.asc_nulls_last("partition_id"))
