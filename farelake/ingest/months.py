"""Helpers for monthly source files named `<service>_tripdata_<yyyy>-<mm>.<extension>`."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import raw_table_name
from farelake.sources.files import escape_glob, base_name, list_files

CSV_EXTENSIONS = (".csv.gz", ".csv")

_CSV_NAME_PATTERN = re.compile(r"([a-z]+)_tripdata_([0-9]{4}-[0-9]{2})\.csv(?:\.gz)?")


class MonthlyFile(NamedTuple):
    """A service's CSV file for one period (a month formatted as 'yyyy-mm')."""

    service: str
    period: str
    path: str


def period(year: int, month: int) -> str:
    """Format a year and month as a 'yyyy-mm' period."""
    return f"{datetime(year, month, 1):%Y-%m}"


def period_range(start_period: str, end_period: str) -> list[str]:
    """Return all periods from `start_period` to `end_period`, inclusive."""
    start, end = (
        datetime.strptime(text, "%Y-%m") for text in (start_period, end_period)
    )
    month_indexes = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [period(index // 12, index % 12 + 1) for index in month_indexes]


def periods_for_years(years: Iterable[int]) -> list[str]:
    """Return all twelve periods of each year."""
    return [period(year, month) for year in years for month in range(1, 13)]


def file_stem(service: str, month: str) -> str:
    """Return a monthly file's name without its extension."""
    return f"{raw_table_name(service)}_{month}"


def extract_service(column: str = "filename") -> Column:
    """Extract the service from a column of monthly file names."""
    return F.substring_index(column, "_", 1)


def extract_period(column: str = "filename") -> Column:
    """Extract the period from a column of monthly file names."""
    return F.left(F.substring_index(column, "_", -1), F.lit(len("yyyy-mm")))


def parse_monthly_paths(paths: Iterable[str]) -> list[MonthlyFile]:
    """Parse the paths that match the monthly CSV naming pattern, skipping the rest."""
    matches = {path: _CSV_NAME_PATTERN.fullmatch(base_name(path)) for path in paths}
    return [
        MonthlyFile(*match.groups(), path) for path, match in matches.items() if match
    ]


def find_monthly_files(
    spark: SparkSession,
    directory: str,
    service: str,
    months: Collection[str] | None = None,
) -> list[MonthlyFile]:
    """List a service's monthly CSV files in a directory, optionally filtered to `months`."""
    files = parse_monthly_paths(list_files(spark, [escape_glob(directory)]))
    return [
        f
        for f in files
        if f.service == service and (months is None or f.period in months)
    ]
