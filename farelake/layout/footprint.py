"""Measure how much of a table is scanned for a given column projection and date range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Logical size counts eight bytes per numeric or timestamp value, including nulls.
VALUE_BYTES = 8


def measure_scan_footprint(scan_df: DataFrame, column_count: int) -> DataFrame:
    """Return one row with a table scan's row count, logical bytes, file count and stored bytes."""
    rows_per_file = scan_df.groupBy(
        "_metadata.file_path", "_metadata.file_size"
    ).count()
    row_count = F.coalesce(F.sum("count"), F.lit(0))
    return rows_per_file.agg(
        row_count.alias("rows_touched"),
        (row_count * VALUE_BYTES * column_count).alias("logical_bytes"),
        F.count("*").alias("files_touched"),
        F.coalesce(F.sum("file_size"), F.lit(0)).alias("stored_bytes"),
    )
