"""Entry points that run the trip reports against a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.analytics import distinct, trips, zones
from farelake.changes.edits import delete_where
from farelake.feeds import GREEN, YELLOW, ZONE_LOOKUP, Feed
from farelake.functions.macros import register_sql_functions
from farelake.operators.frames import union_with_tag
from farelake.operators.joins import with_child_aggregates
from farelake.sources.datasets import read_feeds, read_table
from farelake.tables.warehouse import Warehouse


def trip_distance_bands(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2019, 10, 1),
    end: date = date(2019, 11, 1),
) -> DataFrame:
    """Count green trips in each of five distance bands for a date range."""
    green_trips = read_table(spark, data_dir, GREEN.table)
    return trips.count_by_distance_band(
        trips.filter_completed_between(GREEN, green_trips, start, end)
    )


def longest_trip_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup day and distance of the longest green trip."""
    return trips.get_longest_trip(GREEN, read_table(spark, data_dir, GREEN.table))


def longest_trip_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest green trip for each pickup day."""
    return trips.get_longest_trip_per_day(
        GREEN, read_table(spark, data_dir, GREEN.table)
    )


def top_pickup_zones(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2019, 10, 18),
    threshold: int = 13_000,
) -> DataFrame:
    """Return the top ten pickup zones whose green trip revenue on `day` exceeds `threshold`."""
    return zones.get_top_zones_by_revenue(
        GREEN, *_read_trips_and_zones(spark, data_dir, GREEN), day, threshold
    )


def largest_tips_from_zone(
    spark: SparkSession, data_dir: str, zone: str = "Larkspur Quay North"
) -> DataFrame:
    """Return the ten largest tips on green trips from `zone`, with their dropoff zones."""
    return zones.get_largest_tips(*_read_trips_and_zones(spark, data_dir, GREEN), zone)


def rows_by_file_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded rows per service by source file year and month."""
    counts = {
        feed.service: trips.count_rows_by_file_period(feed, df)
        for feed, df in read_feeds(spark, data_dir).items()
    }
    return union_with_tag(counts, "service")


def zero_fare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and zero-fare yellow trips."""
    return trips.count_zero_fares(read_table(spark, data_dir, YELLOW.table))


def daily_trip_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yellow trip count, max total amount and max passenger count per dropoff day."""
    return trips.compute_daily_maxima(YELLOW, read_table(spark, data_dir, YELLOW.table))


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 dropoff days by yellow trip count."""
    return trips.get_busiest_dropoff_days(
        YELLOW, read_table(spark, data_dir, YELLOW.table)
    )


def daily_zone_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily yellow trip maxima per dropoff location, with a global row number."""
    return trips.compute_daily_zone_maxima(
        YELLOW, read_table(spark, data_dir, YELLOW.table)
    )


def trips_with_zone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add pickup and dropoff zone labels to yellow trips, dropping unmatched trips."""
    labelled_trips = zones.join_zone_labels(
        YELLOW,
        *_read_trips_and_zones(spark, data_dir, YELLOW),
        separator=zones.SLASH_SEPARATOR,
    )
    return labelled_trips.withColumnsRenamed(
        {"pickup_loc": "pickup_location", "dropoff_loc": "dropoff_location"}
    )


def labels_after_zone_delete(
    spark: SparkSession, data_dir: str, zone_id: int = 142
) -> DataFrame:
    """Delete a zone from a copy of the lookup, then label trips, keeping unmatched pickups."""
    yellow_trips, zone_lookup = _read_trips_and_zones(spark, data_dir, YELLOW)
    lookup_table = Warehouse.scratch(spark).table(ZONE_LOOKUP)
    lookup_table.replace(zone_lookup)
    delete_where(lookup_table, F.col("locationid") == zone_id)
    return zones.join_zone_labels(
        YELLOW, yellow_trips, lookup_table.read(), keep_unplaced_pickups=True
    )


def zones_with_their_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join zones to yellow trips on pickup location, keeping zones with no trips."""
    return zones.left_join_zones_to_trips(
        YELLOW, *_read_trips_and_zones(spark, data_dir, YELLOW)
    )


def zone_trip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each location ID appears in the zone lookup, yellow pickups or both."""
    return zones.compute_pickup_coverage(
        *_read_trips_and_zones(spark, data_dir, YELLOW)
    )


def trips_missing_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow trips with a null pickup or dropoff location ID."""
    return zones.find_trips_missing_location(
        YELLOW, read_table(spark, data_dir, YELLOW.table)
    )


def trips_unlisted_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow trips with a location ID that is not in the zone lookup."""
    return zones.find_trips_with_unmatched_location(
        YELLOW, *_read_trips_and_zones(spark, data_dir, YELLOW)
    )


def order_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line item count and total price per order, including orders with no line items."""
    orders = read_table(spark, data_dir, "orders").select("o_orderkey")
    aggregates = {"line_count": F.count("*"), "total_price": F.sum("l_extendedprice")}
    line_items = read_table(spark, data_dir, "lineitem")
    return with_child_aggregates(
        orders, line_items, key="o_orderkey", on="l_orderkey", totals=aggregates
    ).fillna(0, "line_count")


def decode_trip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow trips per combination of payment, rate and flag code, with decoded labels."""
    return trips.count_code_combinations(read_table(spark, data_dir, YELLOW.table))


def payments_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yellow trip count and revenue per pickup borough and payment type in Spark SQL."""
    register_sql_functions(spark)
    yellow_trips, zone_lookup = _read_trips_and_zones(spark, data_dir, YELLOW)
    query = """
        WITH pickups AS (
            SELECT pulocationid, payment_type, count(*) AS trips,
                   sum(CAST(total_amount AS DECIMAL(38, 9))) AS takings
            FROM {trips} GROUP BY ALL
        ), labelled AS (
            SELECT borough, payment_label(payment_type) AS payment, trips, takings
            FROM pickups JOIN {zones} ON locationid = pulocationid
        )
        SELECT borough, payment, sum(trips) AS trips, sum(takings) AS takings
        FROM labelled GROUP BY ALL"""
    return spark.sql(query, trips=yellow_trips, zones=zone_lookup)


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct pickup locations, dropoff locations and routes exactly for each service."""
    trips_by_feed = read_feeds(spark, data_dir)
    counts = {
        feed.label: distinct.count_distinct_locations(df)
        for feed, df in trips_by_feed.items()
    }
    return union_with_tag(counts, "service_type")


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, error: float = distinct.DEFAULT_ERROR
) -> DataFrame:
    """Estimate distinct pickup locations and trips per source file."""
    estimates = {
        feed.label: distinct.estimate_distinct_per_file(feed, df, error)
        for feed, df in read_feeds(spark, data_dir).items()
    }
    return union_with_tag(estimates, "service_type")


def approx_routes_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly route sketches to a table, then roll them up by month, year and overall."""
    sketches = distinct.monthly_route_sketches(read_feeds(spark, data_dir))
    stored_sketches = (
        Warehouse.scratch(spark).table("monthly_route_sketches").replace(sketches)
    )
    return distinct.roll_up_route_sketches(stored_sketches)


def _read_trips_and_zones(
    spark: SparkSession, data_dir: str, feed: Feed
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, feed.table), read_table(
        spark, data_dir, ZONE_LOOKUP
    )
