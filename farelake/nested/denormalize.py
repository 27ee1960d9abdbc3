"""Denormalize trips into array-of-struct columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.feeds import Feed
from farelake.functions.money import exact_sum
from farelake.functions.times import day_of, month_of
from farelake.operators.joins import broadcast_if_small
from farelake.operators.nesting import nest


def trips_by_zone_and_day(feed: Feed, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per pickup location and day, with its zone and a sorted array of trips."""
    return _nest_trips(feed, trips, zones)


def trips_by_zone_and_minute(
    feed: Feed, trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Nest trips by pickup location, day and minute of day, for days too large for one row."""
    minute_of_day = F.hour(feed.pickup_time) * 60 + F.minute(feed.pickup_time)
    return _nest_trips(feed, trips, zones, pickup_minute=minute_of_day)


def monthly_borough_revenue(nested_trips: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by pickup borough and month.

    Only `total_amount` is read from the nested arrays.
    """
    amounts = nested_trips.select(
        "borough",
        month_of("pickup_day").alias("pickup_month"),
        F.explode("trips.total_amount").alias("total_amount"),
    )
    return amounts.groupBy("borough", "pickup_month").agg(
        F.count("*").alias("trips"), exact_sum("total_amount").alias("takings")
    )


def _nest_trips(
    feed: Feed, trips: DataFrame, zones: DataFrame, **extra_keys: Column
) -> DataFrame:
    keys = {
        "pulocationid": F.col("pulocationid"),
        "pickup_day": day_of(feed.pickup_time),
        **extra_keys,
    }
    flat_trips = trips.select(
        *[expr.alias(name) for name, expr in keys.items()],
        F.col(feed.pickup_time).alias("pickup_datetime"),
        "dolocationid",
        "total_amount",
    )
    zone_lookup = zones.select(
        F.col("locationid").alias("pulocationid"), "borough", "zone"
    )
    enriched = nest(flat_trips, list(keys), "trips").join(
        broadcast_if_small(zone_lookup), "pulocationid", "left"
    )
    trip_count = F.size("trips").cast("bigint").alias("trip_count")
    return enriched.select(*keys, "borough", "zone", trip_count, "trips")
