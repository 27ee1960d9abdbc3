"""Data quality checks that run against a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import FEEDS, GREEN, ZONE_LOOKUP
from farelake.operators.frames import union_with_tag
from farelake.plans import star
from farelake.plans.build import ACCEPTED_PAYMENT_TYPES, MART, WAREHOUSE_CHECKS
from farelake.plans.staging import stage_trips
from farelake.quality.checks import (
    AcceptedValues,
    Relationship,
    list_failures,
    run_checks,
)
from farelake.quality.sources import detect_schema_drift, check_freshness, repeated_keys
from farelake.sources.datasets import read_feeds, read_table


def warehouse_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared warehouse checks and return the failure count and status of each."""
    models = _staging_models(spark, data_dir)
    lookup_df = read_table(spark, data_dir, ZONE_LOOKUP)
    staged_by_feed = {feed: models[feed.staging_model] for feed in FEEDS}
    mart_df = star.build_revenue_mart(
        star.build_trip_facts(staged_by_feed, star.build_zone_dimension(lookup_df))
    )
    return run_checks(
        {**models, ZONE_LOOKUP: lookup_df, MART: mart_df}, WAREHOUSE_CHECKS
    )


def check_unique_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (vendor, pickup time) keys in each raw feed."""
    duplicates_by_feed = {
        feed.label: repeated_keys(
            trips_df.withColumnRenamed(feed.pickup_time, "pickup_datetime"),
            ["vendorid", "pickup_datetime"],
        )
        for feed, trips_df in read_feeds(spark, data_dir).items()
    }
    return union_with_tag(duplicates_by_feed, "service_type")


def check_location_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged trips whose pickup or dropoff location is missing from the zone lookup."""
    staging_models = _staging_models(spark, data_dir)
    models = {**staging_models, ZONE_LOOKUP: read_table(spark, data_dir, ZONE_LOOKUP)}
    relationship_checks = [
        check for check in WAREHOUSE_CHECKS if isinstance(check, Relationship)
    ]
    orphans_by_model = {
        model: list_failures(
            models,
            [check for check in relationship_checks if check.model == model],
            keys=["vendorid", "pickup_datetime"],
        )
        for model in staging_models
    }
    return union_with_tag(orphans_by_model, "model").withColumnRenamed(
        "value", "locationid"
    )


def check_accepted_payment_types(
    spark: SparkSession,
    data_dir: str,
    accepted_values: Sequence[int] = ACCEPTED_PAYMENT_TYPES,
) -> DataFrame:
    """Count the staged records for each payment type that is not in `accepted_values`."""
    models = _staging_models(spark, data_dir)
    invalid_counts_by_model = {
        model: AcceptedValues(model, "payment_type", values=tuple(accepted_values))
        .failing_rows(models)
        .groupBy("payment_type")
        .agg(F.count("*").alias("n_records"))
        for model in models
    }
    return union_with_tag(invalid_counts_by_model, "model")


def check_source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2024, 7, 1, 16)
) -> DataFrame:
    """Check that each raw table's latest load is at most six hours old as of `now`."""
    return check_freshness(
        {feed.table: df for feed, df in read_feeds(spark, data_dir).items()}, now
    )


def profile_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between the archived trips and the green feed's declared schema."""
    return detect_schema_drift(
        read_table(spark, data_dir, "archive_trips"), GREEN.columns
    )


def profile_fact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift and null counts for each column of the fact model."""
    return detect_schema_drift(star.read_facts(spark, data_dir), star.FACT_COLUMNS)


def _staging_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    raw_by_feed = read_feeds(spark, data_dir)
    return {
        feed.staging_model: stage_trips(feed, trips_df)
        for feed, trips_df in raw_by_feed.items()
    }
