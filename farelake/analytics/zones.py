"""Reports that join raw trips to the zone lookup."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.feeds import Feed
from farelake.functions.money import exact_sum
from farelake.layout.days import filter_date_range
from farelake.operators.joins import (
    filter_any_not_in,
    broadcast_if_small,
    join_dimension,
)
from farelake.operators.ranking import ascending, descending, top_k

PIPE_SEPARATOR = " | "
SLASH_SEPARATOR = " / "


def build_zone_labels(
    zones: DataFrame, label_col: str, separator: str = PIPE_SEPARATOR
) -> DataFrame:
    """Concatenate borough and zone into a label per `locationid`, treating nulls as empty."""
    label = F.concat_ws("", "borough", F.lit(separator), "zone")
    return zones.select("locationid", label.alias(label_col))


def join_zone_labels(
    feed: Feed,
    trips: DataFrame,
    zones: DataFrame,
    *,
    separator: str = PIPE_SEPARATOR,
    keep_unplaced_pickups: bool = False,
) -> DataFrame:
    """Return each trip's timestamps and total amount with `pickup_loc` and `dropoff_loc` labels.

    Trips whose dropoff location is not in the lookup are dropped. Unmatched pickups are also
    dropped unless `keep_unplaced_pickups` is set, in which case their label is just the separator.
    """
    labels = build_zone_labels(zones, "loc", separator)
    join_type = "left" if keep_unplaced_pickups else "inner"
    trips = join_dimension(
        trips, labels, "pickup", on="pulocationid", key="locationid", how=join_type
    )
    trips = join_dimension(
        trips, labels, "dropoff", on="dolocationid", key="locationid"
    )
    return trips.fillna(separator, "pickup_loc").select(
        *_base_columns(feed), "pickup_loc", "dropoff_loc"
    )


def get_top_zones_by_revenue(
    feed: Feed, trips: DataFrame, zones: DataFrame, day: date, above: float, k: int = 10
) -> DataFrame:
    """Return the top `k` pickup zone labels whose revenue on `day` exceeds `above`."""
    revenue_by_location = _aggregate_by_pickup_location(
        filter_date_range(trips, feed.pickup_time, day, day)
    )
    revenue_by_label = (
        revenue_by_location.join(build_zone_labels(zones, "pickup_loc"), "locationid")
        .groupBy("pickup_loc")
        .agg(F.sum("sum_total_amount").alias("sum_total_amount"))
        .filter(F.col("sum_total_amount") > above)
    )
    return top_k(
        revenue_by_label, descending("sum_total_amount") + ascending("pickup_loc"), k
    )


def get_largest_tips(
    trips: DataFrame, zones: DataFrame, pickup_zone: str, k: int = 10
) -> DataFrame:
    """Return the top `k` distinct (tip, dropoff zone) pairs by tip for trips from `pickup_zone`."""
    zone_names = zones.select("locationid", F.col("zone").alias("loc"))
    pickup_locations = zone_names.filter(F.col("loc") == pickup_zone)
    trips_with_tip = trips.filter(F.col("tip_amount").isNotNull())
    trips_with_tip = join_dimension(
        trips_with_tip, pickup_locations, "pickup", on="pulocationid", key="locationid"
    )
    trips_with_tip = join_dimension(
        trips_with_tip, zone_names, "dropoff", on="dolocationid", key="locationid"
    )
    distinct_tips = trips_with_tip.select(
        "tip_amount", "pickup_loc", "dropoff_loc"
    ).distinct()
    return top_k(distinct_tips, descending("tip_amount") + ascending("dropoff_loc"), k)


def left_join_zones_to_trips(
    feed: Feed, trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Left join zones to trips on pickup location, with null trip columns for unmatched zones.

    An outer join cannot broadcast its preserved side, and the shuffle would be skewed, with all
    of a busy zone's trips in one task. Instead, union an inner join with a left anti join.
    """
    labels = build_zone_labels(zones, "pickup_loc")
    pickups = trips.select(
        F.col("pulocationid").alias("locationid"), *_base_columns(feed), "dolocationid"
    )
    flagged_labels = broadcast_if_small(labels.withColumn("has_trip", F.lit(True)))
    matched_trips = flagged_labels.join(pickups, "locationid")
    unmatched_zones = labels.join(
        pickups.select("locationid").distinct(), "locationid", "left_anti"
    )
    return matched_trips.unionByName(
        unmatched_zones.withColumn("has_trip", F.lit(False)), allowMissingColumns=True
    )


def compute_pickup_coverage(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Full outer join zones to pickup totals, reporting which side each location ID appears on."""
    joined = build_zone_labels(zones, "pickup_loc").join(
        _aggregate_by_pickup_location(trips), "locationid", "full"
    )
    found_in = (
        F.when(F.col("pickup_loc").isNull(), "trips_only")
        .when(F.col("trips").isNull(), "zones_only")
        .otherwise("both")
    )
    return joined.select(
        "locationid",
        found_in.alias("found_in"),
        "pickup_loc",
        "trips",
        "sum_total_amount",
    ).fillna({"pickup_loc": PIPE_SEPARATOR, "trips": 0})


def find_trips_missing_location(feed: Feed, trips: DataFrame) -> DataFrame:
    """Return trips with a null pickup or dropoff location ID."""
    return _select_route_columns(feed, trips).filter(
        "pulocationid IS NULL OR dolocationid IS NULL"
    )


def find_trips_with_unmatched_location(
    feed: Feed, trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return trips whose pickup or dropoff location ID is not in the zone lookup."""
    return filter_any_not_in(
        _select_route_columns(feed, trips),
        ["pulocationid", "dolocationid"],
        zones,
        "locationid",
    )


def _base_columns(feed: Feed) -> list[str]:
    return [feed.pickup_time, feed.dropoff_time, "total_amount"]


def _select_route_columns(feed: Feed, trips: DataFrame) -> DataFrame:
    return trips.select(*_base_columns(feed), "pulocationid", "dolocationid")


def _aggregate_by_pickup_location(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.col("pulocationid").alias("locationid")).agg(
        F.count("*").alias("trips"), exact_sum("total_amount").alias("sum_total_amount")
    )
