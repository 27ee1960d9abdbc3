"""The ride records of the API, as typed rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import variants
from farelake.functions.money import exact_sum
from farelake.nested.names import snake_case
from farelake.operators.ranking import descending, first_per_key
from farelake.sources.paging import PaginationResult

LISTING_KEYS = ("feed_id", "poll_no")
POSITION_COLUMNS = {
    "feed_id": "bigint",
    "poll_no": "int",
    "page_no": "int",
    "item_no": "int",
}

# The fields of a ride record as the API spells them, with their types.
RIDE_FIELDS = {
    "vendor_name": "string",
    "Trip_Pickup_DateTime": "timestamp",
    "Trip_Dropoff_DateTime": "timestamp",
    "Passenger_Count": "bigint",
    "Trip_Distance": "double",
    "Start_Lon": "double",
    "Start_Lat": "double",
    "End_Lon": "double",
    "End_Lat": "double",
    "Rate_Code": "bigint",
    "store_and_forward": "string",
    "Payment_Type": "string",
    "Fare_Amt": "double",
    "surcharge": "double",
    "mta_tax": "double",
    "Tip_Amt": "double",
    "Tolls_Amt": "double",
    "Total_Amt": "double",
}
RIDE_COLUMNS = {snake_case(name): data_type for name, data_type in RIDE_FIELDS.items()}


def parse_rides(listings: PaginationResult) -> DataFrame:
    """One row per record, under normalized names. A value of the wrong kind is null."""
    return parse_records(listings.records()).drop("record")


def parse_records(
    records: DataFrame, columns: Collection[str] = tuple(RIDE_COLUMNS)
) -> DataFrame:
    """Each `record` with its place, and beside it those of its fields that make `columns`."""
    fields = {
        snake_case(field): (variants.get_at_path(F.col("record"), [field]), data_type)
        for field, data_type in RIDE_FIELDS.items()
        if snake_case(field) in columns
    }
    return variants.select_typed(records, [*POSITION_COLUMNS, "record"], fields)


def get_latest_complete_listings(listings: PaginationResult) -> PaginationResult:
    """Each feed's last complete listing."""
    stops = first_per_key(listings.complete().stops, ["feed_id"], descending("poll_no"))
    return listings.only(stops)


def sum_revenue_by_payment_type(rides: DataFrame) -> DataFrame:
    """Rides, takings and the span of dropoff times per vendor and payment type."""
    return rides.groupBy("vendor_name", "payment_type").agg(
        F.count("*").alias("rides"),
        exact_sum("total_amt").alias("total_amt"),
        F.min("trip_dropoff_date_time").alias("first_dropoff"),
        F.max("trip_dropoff_date_time").alias("last_dropoff"),
    )


def sum_revenue_by_page(rides: DataFrame) -> DataFrame:
    """Records, takings and the last dropoff time of each page that was stored."""
    return rides.groupBy(*LISTING_KEYS, "page_no").agg(
        F.count("*").alias("record_count"),
        exact_sum("total_amt").alias("total_amt"),
        F.max("trip_dropoff_date_time").alias("last_dropoff"),
    )
