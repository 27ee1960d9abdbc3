"""Ingestion of yearly trip archives, which have their own column names and string-typed codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.feeds import Feed
from farelake.functions.macros import PAYMENT_LABELS, decode, safe_int
from farelake.tables.warehouse import Warehouse


def get_column_renames(feed: Feed) -> dict[str, str]:
    """Map archive column names to the feed's column names where they differ."""
    return {
        "vendor_id": "vendorid",
        "pickup_datetime": feed.pickup_time,
        "dropoff_datetime": feed.dropoff_time,
        "rate_code": "ratecodeid",
        "imp_surcharge": "improvement_surcharge",
        "pickup_location_id": "pulocationid",
        "dropoff_location_id": "dolocationid",
    }


def conform_archive(
    sources: Warehouse, feed: Feed, archive: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Overwrite a feed's raw table with the first archive year, append the rest, and return it.

    Columns are renamed before writing, so stored rows never need to be rewritten for the rename.
    """
    renamed_df = archive.withColumnsRenamed(get_column_renames(feed))
    trips_df = renamed_df.filter(F.col("service") == feed.service)
    first_year, *remaining_years = years
    table = sources.table(feed.table)
    table.replace(trips_df.filter(F.col("data_file_year") == first_year))
    for year in remaining_years:
        table.append(trips_df.filter(F.col("data_file_year") == year))
    return table.read()


def cast_codes_to_integers(archive: DataFrame) -> DataFrame:
    """Cast code columns to integers for archive trips with a non-null vendor ID.

    Invalid codes become null, except `payment_type`, which defaults to 0.
    """
    payment_expr = safe_int("payment_type")
    return archive.filter("vendor_id IS NOT NULL").selectExpr(
        "service",
        "pickup_datetime",
        f"{safe_int('vendor_id')} AS vendorid",
        f"{safe_int('rate_code')} AS ratecodeid",
        f"{safe_int('pickup_location_id')} AS pickup_locationid",
        f"{safe_int('dropoff_location_id')} AS dropoff_locationid",
        f"{safe_int('trip_type')} AS trip_type",
        f"coalesce({payment_expr}, 0) AS payment_type",
        f"{decode(payment_expr, PAYMENT_LABELS)} AS payment_type_description",
    )
