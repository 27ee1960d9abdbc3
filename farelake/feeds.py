"""Trip feed definitions and schemas for each taxi service."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from farelake.functions.macros import format_schema_ddl


@dataclass(frozen=True)
class Feed:
    """Definition of a taxi service's trip feed.

    `columns` maps each trip column to its type, in source order. `constants` provides a
    value for each staging column that is missing from the feed.
    """

    service: str
    pickup_time: str
    dropoff_time: str
    columns: Mapping[str, str] = field(compare=False)
    constants: Mapping[str, int] = field(compare=False, default_factory=dict)

    @property
    def label(self) -> str:
        """The service name used in the fact table."""
        return self.service.capitalize()

    @property
    def schema(self) -> str:
        """The trip schema as a DDL string for Spark readers."""
        return format_schema_ddl(self.columns)

    @property
    def table(self) -> str:
        """The name of the raw table."""
        return raw_table_name(self.service)

    @property
    def staging_model(self) -> str:
        """The name of the staging view."""
        return f"stage_{self.service}_trips"


def raw_table_name(service: str) -> str:
    """Return the name of the raw table for a service's monthly files."""
    return f"{service}_tripdata"


GREEN = Feed(
    service="green",
    pickup_time="lpep_pickup_datetime",
    dropoff_time="lpep_dropoff_datetime",
    columns={
        "vendorid": "bigint",
        "lpep_pickup_datetime": "timestamp_ntz",
        "lpep_dropoff_datetime": "timestamp_ntz",
        "store_and_fwd_flag": "string",
        "ratecodeid": "bigint",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "passenger_count": "bigint",
        "trip_distance": "double",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "ehail_fee": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "payment_type": "bigint",
        "trip_type": "bigint",
    },
)

YELLOW = Feed(
    service="yellow",
    pickup_time="tpep_pickup_datetime",
    dropoff_time="tpep_dropoff_datetime",
    columns={
        "vendorid": "bigint",
        "tpep_pickup_datetime": "timestamp_ntz",
        "tpep_dropoff_datetime": "timestamp_ntz",
        "passenger_count": "bigint",
        "trip_distance": "double",
        "ratecodeid": "bigint",
        "store_and_fwd_flag": "string",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "payment_type": "bigint",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
    },
    # Yellow cab trips are always street hails, so they have no e-hail fee.
    constants={"trip_type": 1, "ehail_fee": 0},
)

FEEDS = (GREEN, YELLOW)
FEED_OF_SERVICE = {feed.service: feed for feed in FEEDS}

ZONE_LOOKUP = "zone_lookup"
LOADED_AT = "record_loaded_at"
