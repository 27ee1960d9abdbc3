"""Reports on raw trips from a single feed."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.feeds import Feed
from farelake.functions import macros
from farelake.functions.money import exact_sum
from farelake.functions.times import day_of
from farelake.layout.days import filter_date_range
from farelake.operators.ranking import (
    ascending,
    descending,
    first_per_key,
    number_in_blocks,
    top_k,
)
from farelake.session import materialized

DISTANCE_EDGES = (1, 3, 7, 10)


def filter_completed_between(
    feed: Feed, trips: DataFrame, start: date, end: date
) -> DataFrame:
    """Return trips picked up on or after `start` and dropped off before `end`.

    If the table is partitioned by the day or month of either timestamp, the filter on that
    timestamp enables partition pruning.
    """
    started_trips = filter_date_range(trips, feed.pickup_time, start)
    return filter_date_range(
        started_trips, feed.dropoff_time, date.min, end - timedelta(days=1)
    )


def count_by_distance_band(
    trips: DataFrame, edges: Sequence[float] = DISTANCE_EDGES
) -> DataFrame:
    """Count trips per distance band, including empty bands. Upper bounds are inclusive."""
    miles = F.col("trip_distance")
    bands = {
        f"up_to_{edges[0]}": miles <= edges[0],
        **{
            f"{low}_to_{high}": (miles > low) & (miles <= high)
            for low, high in pairwise(edges)
        },
        f"over_{edges[-1]}": miles > edges[-1],
    }
    counts = trips.agg(
        *[F.count_if(condition).alias(band) for band, condition in bands.items()]
    )
    return counts.unpivot([], None, "band", "trips")


def get_longest_trip(feed: Feed, trips: DataFrame) -> DataFrame:
    """Return the pickup day and distance of the longest trip, breaking ties by earliest pickup."""
    return (
        _filter_has_distance_and_pickup(feed, trips)
        .orderBy(F.desc("trip_distance"), feed.pickup_time)
        .limit(1)
        .select(
            day_of(feed.pickup_time).alias("pickup_day"),
            F.col("trip_distance").alias("distance"),
        )
    )


def get_longest_trip_per_day(feed: Feed, trips: DataFrame) -> DataFrame:
    """Return the single longest trip for each pickup day."""
    detail_cols = (feed.pickup_time, "pulocationid", "dolocationid", "total_amount")
    trips_with_day = _filter_has_distance_and_pickup(feed, trips).select(
        day_of(feed.pickup_time).alias("pickup_day"), "trip_distance", *detail_cols
    )
    return first_per_key(
        trips_with_day,
        ["pickup_day"],
        descending("trip_distance") + ascending(*detail_cols),
    )


def count_zero_fares(trips: DataFrame) -> DataFrame:
    """Count all trips and those with a fare of exactly zero."""
    return trips.agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("fare_amount") == 0).alias("zero_fare_rows"),
    )


def sum_fares_by_pickup_location(trips: DataFrame) -> DataFrame:
    """Compute trip count and total fare per pickup location."""
    return trips.groupBy("pulocationid").agg(
        F.count("*").alias("trips"), exact_sum("fare_amount").alias("fare_amount")
    )


def count_pickups_with_group_total(trips: DataFrame, group_col: str) -> DataFrame:
    """Count trips per `group_col` and pickup location, adding the group total as `table_rows`."""
    pickup_counts = trips.groupBy(group_col, "pulocationid").agg(
        F.count("*").alias("trips")
    )
    return pickup_counts.join(
        pickup_counts.groupBy(group_col).agg(F.sum("trips").alias("table_rows")),
        group_col,
    )


def compute_daily_maxima(feed: Feed, trips: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute trip count, max amount and max passenger count per dropoff day and `extra_keys`."""
    return trips.groupBy(_dropoff_day(feed), *extra_keys).agg(
        F.count("*").alias("trips"),
        F.max("total_amount").alias("max_total_amount"),
        F.max("passenger_count").alias("max_passenger_count"),
    )


def compute_daily_zone_maxima(feed: Feed, trips: DataFrame) -> DataFrame:
    """Compute daily maxima per dropoff location, numbered and sorted by day and location."""
    maxima = materialized(compute_daily_maxima(feed, trips, "dolocationid"))
    numbered_maxima = number_in_blocks(
        maxima, "row_no", blocks=[F.col("dropoff_day")], order=ascending("dolocationid")
    )
    return numbered_maxima.select("row_no", *maxima.columns).orderBy("row_no")


def get_busiest_dropoff_days(feed: Feed, trips: DataFrame, k: int = 100) -> DataFrame:
    """Return the top `k` dropoff days by trip count."""
    daily_counts = trips.groupBy(_dropoff_day(feed)).agg(F.count("*").alias("trips"))
    return top_k(daily_counts, descending("trips") + ascending("dropoff_day"), k)


def count_rows_by_file_period(feed: Feed, trips: DataFrame) -> DataFrame:
    """Count rows per year and per month parsed from the source filename, ignoring trip dates."""
    pattern = rf"\A{re.escape(feed.table)}_([0-9]{{4}}-[0-9]{{2}})"
    counts_by_file = trips.groupBy("filename").count()
    return (
        counts_by_file.withColumn("month", F.regexp_extract("filename", pattern, 1))
        .selectExpr(
            "count",
            "stack(2, 'year', left(month, 4), 'month', month) AS (grain, period)",
        )
        .filter("period != ''")
        .groupBy("grain", "period")
        .agg(F.sum("count").alias("row_count"))
    )


def count_code_combinations(trips: DataFrame) -> DataFrame:
    """Count trips per combination of payment, rate and flag code, with decoded labels."""
    code_cols = ("payment_type", "ratecodeid", "store_and_fwd_flag")
    return (
        trips.groupBy(*code_cols)
        .count()
        .selectExpr(
            *code_cols,
            f"{macros.decode('payment_type', macros.PAYMENT_LABELS)} AS payment_label",
            f"{macros.decode('ratecodeid', macros.RATE_LABELS)} AS rate_label",
            f"{macros.decode('store_and_fwd_flag', macros.FLAG_LABELS)} AS flag_label",
            "count AS trips",
        )
    )


def _filter_has_distance_and_pickup(feed: Feed, trips: DataFrame) -> DataFrame:
    return trips.filter(
        F.col("trip_distance").isNotNull() & F.col(feed.pickup_time).isNotNull()
    )


def _dropoff_day(feed: Feed) -> Column:
    return day_of(feed.dropoff_time).alias("dropoff_day")
