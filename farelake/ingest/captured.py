"""Validation and auditing of monthly files captured as raw lines in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.feeds import FEED_OF_SERVICE, FEEDS
from farelake.functions.times import day_of, format_period
from farelake.ingest.months import extract_period, extract_service
from farelake.operators.frames import union_by_name
from farelake.operators.ranking import number_rows
from farelake.sources.csv_lines import (
    REJECT_COLUMNS,
    bind_headers,
    check_lines,
    require_clean,
)
from farelake.tables.table import Table

ALLOWED_DELAY_DAYS = 62


def malformed_lines(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the lines that do not match their file's header or their service's schema.

    `files_df` has `file_name` and `header_line`; `lines_df` has `line_id`, `file_name` and
    `line_text`. All services are validated in one scan. Line numbers are computed from the
    IDs alone, so the text of valid lines is never shuffled.
    """
    headers_df = files_df.select(F.col("file_name").alias("filename"), "header_line")
    lines_df = lines_df.select(
        "line_id", F.col("file_name").alias("filename"), "line_text"
    )
    service = extract_service()
    bound_headers_df = union_by_name(
        [
            *[
                bind_headers(headers_df.filter(service == feed.service), feed.columns)
                for feed in FEEDS
            ],
            bind_headers(headers_df.filter(~service.isin(*FEED_OF_SERVICE)), {}),
        ]
    )
    column_types = {
        name: data_type for feed in FEEDS for name, data_type in feed.columns.items()
    }
    malformed_df = check_lines(lines_df, bound_headers_df, column_types).filter(
        "reason IS NOT NULL"
    )

    line_ids_df = lines_df.drop("line_text")
    positions_df = number_rows(
        line_ids_df, "position", groups=["filename"], order=[F.col("line_id")]
    )
    line_numbers_df = positions_df.select(
        "line_id", (F.col("position") + 1).alias("line_no")
    )
    return malformed_df.join(line_numbers_df, "line_id").select(
        "line_id", F.col("filename").alias("file_name"), *REJECT_COLUMNS
    )


def quarantine_malformed_lines(
    table: Table, files_df: DataFrame, lines_df: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Overwrite `table` with the malformed lines and return it. If `strict`, raise if any exist."""
    quarantined_df = table.replace(malformed_lines(files_df, lines_df))
    if strict:
        require_clean(quarantined_df)
    return quarantined_df


def build_publication_calendar(
    files_df: DataFrame, lines_df: DataFrame, allowed_days: int = ALLOWED_DELAY_DAYS
) -> DataFrame:
    """Return the publication status for each month from a service's first file to its last.

    `days_after_month` is the delay from month end to publication. `file_status` is 'missing',
    'empty', 'late' if the delay exceeds `allowed_days`, or otherwise 'published'.
    """
    line_counts_df = lines_df.groupBy("file_name").agg(
        F.count_if(F.col("line_text") != "").alias("line_count")
    )
    month = F.concat(extract_period("file_name"), F.lit("-01")).try_cast("date")
    published_df = files_df.join(line_counts_df, "file_name", "left").withColumns(
        {"service": extract_service("file_name"), "month": month}
    )
    month_range = F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))
    calendar_df = published_df.groupBy("service").agg(
        F.explode(month_range).alias("month")
    )
    delay_days = F.datediff(day_of("published_at"), F.last_day("month"))
    status = (
        F.when(F.isnull("file_name"), "missing")
        .when(F.coalesce("line_count", F.lit(0)) == 0, "empty")
        .when(delay_days > allowed_days, "late")
        .otherwise("published")
    )
    return calendar_df.join(published_df, ["service", "month"], "left").select(
        "service",
        format_period("month", "month").alias("period"),
        "file_name",
        status.alias("file_status"),
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        delay_days.alias("days_after_month"),
    )
