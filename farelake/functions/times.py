"""Date and time expressions for timestamps without a time zone.

Spark's `date_trunc` and `date_format` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of the 'yyyy-MM-dd HH:mm:ss' prefix for each calendar unit.
UNIT_WIDTHS = {"year": 4, "month": 7, "day": 10, "hour": 13}


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Convert a date or datetime to a `timestamp_ntz` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def day_of(column: str) -> Column:
    """Return the date part of a timestamp."""
    return F.col(column).cast("date")


def month_of(column: str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(column), "month")


def format_period(column: str, unit: str) -> Column:
    """Format a timestamp truncated to `unit` as a string such as '2021' or '2021-03'."""
    return F.substring(F.col(column).cast("string"), 1, UNIT_WIDTHS[unit])


def period_id(column: str, unit: str) -> Column:
    """Format a timestamp truncated to `unit` as digits only, such as '202103' or '2021030914'."""
    return F.translate(format_period(column, unit), "- ", "")


def within_days(column: str, start: date, end: date | None = None) -> Column:
    """Check whether a timestamp is in an inclusive date range, open-ended if `end` is None."""
    if end is None:
        return F.col(column) >= timestamp_ntz_literal(start)
    return F.col(column).between(
        timestamp_ntz_literal(start),
        timestamp_ntz_literal(datetime.combine(end, time.max)),
    )
