"""Exact and approximate (bounded-memory) distinct counts of locations, routes and trips."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.feeds import Feed
from farelake.functions.times import month_of, format_period
from farelake.operators.frames import union_by_name

DEFAULT_ERROR = 0.05

# Sketches are sized so that the error tolerance covers this many standard errors.
_NUM_STANDARD_ERRORS = 5
_MAX_LG_NOM_ENTRIES = 21


def count_distinct_locations(trips: DataFrame) -> DataFrame:
    """Count distinct pickup locations, dropoff locations and routes.

    Trips are deduplicated by route first, so all three counts share a single scan.
    """
    return (
        trips.select("pulocationid", "dolocationid")
        .distinct()
        .agg(
            F.count_distinct("pulocationid").alias("pickup_locations"),
            F.count_distinct("dolocationid").alias("dropoff_locations"),
            F.count_if(_both_not_null("pulocationid", "dolocationid")).alias("routes"),
        )
    )


def estimate_distinct_per_file(
    feed: Feed, trips: DataFrame, error: float = DEFAULT_ERROR
) -> DataFrame:
    """Count rows and estimate distinct pickup locations and trips per source file.

    A theta sketch retains the smallest hashes, so it is exact at low cardinality and its
    estimate does not depend on row order, partitioning or duplicates.
    """

    def approx_distinct(column: Column) -> Column:
        return F.theta_sketch_estimate(
            F.theta_sketch_agg(column, _lg_nom_entries(error))
        )

    return trips.groupBy("filename").agg(
        F.count("*").alias("row_count"),
        approx_distinct(F.col("pulocationid")).alias("approx_locations"),
        approx_distinct(_hash_pair("vendorid", feed.pickup_time)).alias("approx_trips"),
    )


def monthly_route_sketches(
    trips_by_feed: Mapping[Feed, DataFrame], error: float = DEFAULT_ERROR
) -> DataFrame:
    """Compute the trip count and a HyperLogLog route sketch per pickup month across all feeds."""
    routes = union_by_name(
        trips.select(
            month_of(feed.pickup_time).alias("month"),
            _hash_pair("pulocationid", "dolocationid").alias("route"),
        )
        for feed, trips in trips_by_feed.items()
    )
    return (
        routes.dropna()
        .groupBy("month")
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg("route", _lg_nom_entries(error)).alias("routes"),
        )
    )


def roll_up_route_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into monthly, yearly and overall trip counts and route estimates."""
    periods = F.create_map(
        *(F.lit("month"), format_period("month", "month")),
        *(F.lit("year"), format_period("month", "year")),
        *(F.lit("all"), F.lit("all")),
    )
    return (
        sketches.select(F.explode(periods).alias("grain", "period"), "trips", "routes")
        .groupBy("grain", "period")
        .agg(
            F.sum("trips").alias("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("approx_routes"),
        )
    )


def _lg_nom_entries(error: float) -> int:
    """Return log2 of the required sketch size, given a standard error of 1 / sqrt(entries)."""
    min_error = _NUM_STANDARD_ERRORS / math.sqrt(2**_MAX_LG_NOM_ENTRIES)
    if not min_error <= error < 1:
        raise ValueError(
            f"the allowed error must be from {min_error:.4f} to below 1, not {error}"
        )
    return math.ceil(2 * math.log2(_NUM_STANDARD_ERRORS / error))


def _both_not_null(first_col: str, second_col: str) -> Column:
    return F.col(first_col).isNotNull() & F.col(second_col).isNotNull()


def _hash_pair(first_col: str, second_col: str) -> Column:
    return F.when(
        _both_not_null(first_col, second_col), F.xxhash64(first_col, second_col)
    )
