"""DataFrame transformations for the star schema: zone dimension, trip facts and revenue mart."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import ZONE_LOOKUP, Feed
from farelake.functions.money import EXACT_DECIMAL, exact_mean
from farelake.functions.times import month_of
from farelake.operators.frames import union_by_name, union_with_tag
from farelake.operators.joins import join_dimension
from farelake.plans.staging import MONEY_COLUMNS, stage_trips
from farelake.sources.datasets import read_feeds, read_table

UNKNOWN_BOROUGH = "Unknown"

FACT_COLUMNS = {
    "tripid": "string",
    "vendorid": "bigint",
    "service_type": "string",
    "ratecodeid": "bigint",
    "pickup_locationid": "bigint",
    "pickup_borough": "string",
    "pickup_zone": "string",
    "dropoff_locationid": "bigint",
    "dropoff_borough": "string",
    "dropoff_zone": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "passenger_count": "bigint",
    "trip_distance": EXACT_DECIMAL,
    "trip_type": "bigint",
    **dict.fromkeys(MONEY_COLUMNS, EXACT_DECIMAL),
    "payment_type": "bigint",
    "payment_type_description": "string",
}

REVENUE_COLUMNS = {
    name: "revenue_monthly_" + ("fare" if name == "fare_amount" else name)
    for name in MONEY_COLUMNS
}

MART_COLUMNS = (
    "revenue_zone",
    "revenue_month",
    "service_type",
    *REVENUE_COLUMNS.values(),
    "total_monthly_trips",
    "avg_monthly_passenger_count",
    "avg_monthly_trip_distance",
)


def build_zone_dimension(lookup_df: DataFrame) -> DataFrame:
    """Build the zone dimension, relabeling 'Boro' service zones 'Green' after the cabs there."""
    return lookup_df.select(
        F.col("locationid").cast("bigint"),
        "borough",
        "zone",
        F.replace("service_zone", F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


def build_trip_facts(
    staged_dfs: Mapping[Feed, DataFrame], zones_df: DataFrame
) -> DataFrame:
    """Union staged feeds and join pickup and dropoff zones, keeping trips where both are known."""
    known_zones_df = zones_df.filter(F.col("borough") != UNKNOWN_BOROUGH).select(
        "locationid", "borough", "zone"
    )
    trips_df = union_with_tag(
        {feed.label: df for feed, df in staged_dfs.items()}, "service_type"
    )
    for role in ("pickup", "dropoff"):
        trips_df = join_dimension(
            trips_df, known_zones_df, role, on=f"{role}_locationid", key="locationid"
        )
    return trips_df.select(*FACT_COLUMNS)


def build_facts_from_raw(
    raw_dfs: Mapping[Feed, DataFrame], lookup_df: DataFrame
) -> DataFrame:
    """Stage the raw feeds and build the trip facts in a single query plan."""
    staged_dfs = {feed: stage_trips(feed, df) for feed, df in raw_dfs.items()}
    return build_trip_facts(staged_dfs, build_zone_dimension(lookup_df))


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip facts from a data directory without materializing them."""
    return build_facts_from_raw(
        read_feeds(spark, data_dir), read_table(spark, data_dir, ZONE_LOOKUP)
    )


def build_revenue_mart(facts_df: DataFrame) -> DataFrame:
    """Aggregate revenue, trip counts and averages by pickup zone name, month and service."""
    return facts_df.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        month_of("pickup_datetime").cast("timestamp_ntz").alias("revenue_month"),
        "service_type",
    ).agg(
        *[F.sum(column).alias(alias) for column, alias in REVENUE_COLUMNS.items()],
        F.count("*").alias("total_monthly_trips"),
        exact_mean("passenger_count").alias("avg_monthly_passenger_count"),
        exact_mean("trip_distance").alias("avg_monthly_trip_distance"),
    )


def reconcile(
    raw_dfs: Mapping[Feed, DataFrame],
    staged_dfs: Mapping[Feed, DataFrame],
    facts_df: DataFrame,
    mart_df: DataFrame,
) -> DataFrame:
    """Report retained and dropped row counts by layer, plus fact and mart totals, per service.

    Each layer is aggregated independently, so a stale or corrupt table shows up as a mismatch.
    """
    row_count = F.count("*")
    no_vendor_count = F.count_if(F.col("vendorid").isNull()).alias("no_vendor_rows")
    raw_counts = {
        feed.label: raw_dfs[feed].agg(row_count.alias("raw_rows"), no_vendor_count)
        for feed in raw_dfs
    }
    staged_counts = {
        feed.label: staged_dfs[feed].agg(row_count.alias("staged_rows"))
        for feed in staged_dfs
    }
    metrics_df = union_by_name(
        [
            union_with_tag(raw_counts, "service_type"),
            union_with_tag(staged_counts, "service_type"),
            facts_df.groupBy("service_type").agg(
                row_count.alias("fact_rows"), F.sum("total_amount").alias("fact_total")
            ),
            mart_df.groupBy("service_type").agg(
                F.sum("total_monthly_trips").alias("mart_trips"),
                F.sum("revenue_monthly_total_amount").alias("mart_total"),
            ),
        ]
    )
    return (
        metrics_df.groupBy("service_type")
        .agg(*[F.max(name).alias(name) for name in metrics_df.columns[1:]])
        .selectExpr(
            "service_type",
            "raw_rows",
            "no_vendor_rows",
            "raw_rows - no_vendor_rows - staged_rows AS duplicate_rows",
            "staged_rows",
            "staged_rows - coalesce(fact_rows, 0) AS no_zone_rows",
            "coalesce(fact_rows, 0) AS fact_rows",
            "coalesce(mart_trips, 0) AS mart_trips",
            "fact_total",
            "mart_total",
        )
    )
