from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farelake.feeds import GREEN, YELLOW
from farelake.plans import build, star
from farelake.plans.raw import append_trips, reload_files
from farelake.plans.staging import HOT_KEY_THRESHOLD, stage_trips, stage_trips_by_time
from farelake.session import materialized
from farelake.tables.layout import Layout
from farelake.tables.table import Table
from tests.support import (
    get_physical_plan,
    make_raw_trips,
    collect_sorted_rows,
    count_input_rows,
)


@pytest.fixture
def build_from(spark, warehouse, zones):
    """Return a helper that appends raw green and yellow trips and builds models if `rebuild` is true."""

    def load_and_build(green=(), yellow=(), rebuild=True, **options):
        for feed, trips in ((GREEN, green), (YELLOW, yellow)):
            append_trips(
                warehouse.table(feed.table), feed, make_raw_trips(spark, feed, *trips)
            )
        if rebuild:
            return build.build_models(
                warehouse, zones, source_namespace=warehouse.namespace, **options
            )
        return None

    return load_and_build


@pytest.mark.parametrize("partitions", [1, 4])
def test_deduplication_is_independent_of_row_order(spark, partitions):
    duplicates = [
        {"pulocationid": None, "fare_amount": 1.0},
        {"fare_amount": 5.0, "tip_amount": 2.0},
        {"fare_amount": 5.0, "tip_amount": 1.0},
        {"fare_amount": 6.0, "tip_amount": 0.0},
    ]
    for trips in (duplicates, duplicates[::-1]):
        staged_df = stage_trips(
            GREEN, make_raw_trips(spark, GREEN, *trips).repartition(partitions)
        )
        assert collect_sorted_rows(staged_df, "fare_amount", "tip_amount") == [(5, 1)]


def test_staging_drops_null_vendors_and_deduplicates_null_timestamps(spark):
    raw_df = make_raw_trips(
        spark, YELLOW, {"vendorid": None}, {"pickup": None}, {"pickup": None}
    )
    (trip,) = stage_trips(YELLOW, raw_df).collect()
    assert trip.tripid is not None
    assert (trip.trip_type, trip.ehail_fee) == (1, 0)
    assert (trip.payment_type, trip.payment_type_description) == (0, "EMPTY")


def test_staging_parses_codes_stored_as_strings(spark):
    raw_df = make_raw_trips(spark, GREEN, {}).selectExpr(
        "* EXCEPT (vendorid, payment_type)", "'x' AS VendorID", "' 02' AS payment_type"
    )
    assert collect_sorted_rows(
        stage_trips(GREEN, raw_df), "vendorid", "payment_type_description"
    ) == [(None, "Cash")]


def test_facts_keep_only_trips_between_known_zones(spark, zones):
    location_pairs = [(1, 2), (1, 4), (5, 2), (99, 2), (1, None)]
    trips = [
        {"vendorid": n, "pulocationid": pickup, "dolocationid": dropoff}
        for n, (pickup, dropoff) in enumerate(location_pairs)
    ]
    facts_df = star.build_facts_from_raw(
        {feed: make_raw_trips(spark, feed, *trips) for feed in (GREEN, YELLOW)}, zones
    )
    assert collect_sorted_rows(
        facts_df, "service_type", "pickup_zone", "dropoff_zone"
    ) == [
        ("Green", "Harbour", "Hill"),
        ("Yellow", "Harbour", "Hill"),
    ]
    assert facts_df.select("tripid").distinct().count() == 1
    assert dict(facts_df.dtypes) == star.FACT_COLUMNS


def test_mart_groups_locations_by_zone_name(spark, zones):
    trips = [
        {"passenger_count": 3},
        {"vendorid": 2, "pulocationid": 3, "total_amount": -0.5},
    ]
    mart_df = star.build_revenue_mart(
        star.build_facts_from_raw({GREEN: make_raw_trips(spark, GREEN, *trips)}, zones)
    )
    (row,) = mart_df.collect()
    assert (row.revenue_month, row.total_monthly_trips) == (datetime(2020, 1, 1), 2)
    assert (row.revenue_monthly_total_amount, row.revenue_monthly_ehail_fee) == (
        Decimal("9.5"),
        None,
    )
    assert (row.avg_monthly_passenger_count, row.avg_monthly_trip_distance) == (
        3.0,
        None,
    )


def test_mart_shuffles_once_per_feed_and_once_for_aggregation(spark, data_dir):
    plan = get_physical_plan(star.build_revenue_mart(star.read_facts(spark, data_dir)))
    assert plan.count("Arguments: hashpartitioning") == 3
    assert plan.count("row_number(), 1, Partial") == 2
    assert "SortMergeJoin" not in plan and "Python" not in plan
    assert (
        "PushedFilters: [IsNotNull(vendorid)]" in plan
        and "record_loaded_at" not in plan
    )


def test_fact_build_and_refresh_shuffle_each_feed_once(
    build_from, warehouse, monkeypatch
):
    plans, original_arrange = [], Layout.arrange

    def spy_arrange(layout, df):
        arranged_df = original_arrange(layout, df)
        if "tripid" in df.columns:
            plans.append(get_physical_plan(arranged_df))
        return arranged_df

    monkeypatch.setattr(Layout, "arrange", spy_arrange)
    build_from(green=[{}], yellow=[{}], checks=())
    build_from(green=[{"vendorid": 2}], yellow=[{}], rebuild=False)
    build.refresh_models(warehouse, source_namespace=warehouse.namespace)
    assert [plan.count(") Exchange") for plan in plans] == [2, 2]
    assert warehouse.read(build.FACTS).count() == 3


def test_hot_key_is_deduplicated_before_shuffle(spark):
    hot_key_df = make_raw_trips(spark, GREEN, {"pickup": None, "fare_amount": 2.0})
    other_trips_df = make_raw_trips(
        spark, GREEN, {"pickup": None, "fare_amount": 1.0}, {}, {}, {"vendorid": 2}
    )
    raw_df = (
        spark.range(3 * HOT_KEY_THRESHOLD)
        .crossJoin(hot_key_df)
        .drop("id")
        .union(other_trips_df)
    )
    staged_df = stage_trips_by_time(GREEN, raw_df)
    assert "hashpartitioning" in get_physical_plan(staged_df)
    assert collect_sorted_rows(staged_df) == collect_sorted_rows(
        stage_trips(GREEN, other_trips_df)
    )


def test_stage_trips_by_time_scans_input_only_twice(spark):
    raw_df = materialized(
        make_raw_trips(spark, GREEN, *[{"vendorid": n} for n in range(1000)])
    )
    assert (
        count_input_rows(spark, lambda: stage_trips_by_time(GREEN, raw_df).collect())
        == 2000
    )


def test_stage_trips_by_time_matches_stage_trips(spark):
    pickup_times = [
        None,
        "0001-02-03 00:00:00",
        "1969-12-31 23:59:59",
        "2020-01-31 23:59:59",
    ]
    edge_cases = [
        {"pickup": pickup, "vendorid": vendor, "fare_amount": fare}
        for pickup in pickup_times
        for vendor in (None, 1, 2)
        for fare in (None, 2.0, 1.0, 1.0)
    ]
    for trips in (edge_cases, [{"vendorid": None}], []):
        raw_df = make_raw_trips(spark, GREEN, *trips)
        assert collect_sorted_rows(
            stage_trips_by_time(GREEN, raw_df)
        ) == collect_sorted_rows(stage_trips(GREEN, raw_df))


def test_range_partitioning_balances_skewed_month_and_colocates_duplicates(
    spark, setting
):
    setting("spark.sql.shuffle.partitions", 3)
    keys_df = spark.range(240_000).selectExpr(
        "id % 120000 AS vendorid",
        f"make_timestamp_ntz(2020, greatest(id % 10, 7), 1, 0, 0, 0) AS {GREEN.pickup_time}",
    )
    staged_df = stage_trips_by_time(
        GREEN,
        keys_df.crossJoin(make_raw_trips(spark, GREEN, {}).drop(*keys_df.columns)),
    )
    partition_stats_df = staged_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("trips"),
        F.size(F.collect_set("pickup_datetime")).alias("months"),
    )
    trip_counts, month_counts = zip(
        *collect_sorted_rows(partition_stats_df, "trips", "months"), strict=True
    )
    assert sum(trip_counts) == 120_000 and max(trip_counts) < 42_000
    assert sorted(month_counts) == [1, 1, 3]


def test_build_reports_failed_checks_without_raising(build_from, warehouse):
    unknown_zone_trip = {"vendorid": 2, "dolocationid": 99, "payment_type": 1}
    results_df = build_from(
        green=[{"payment_type": 1}, unknown_zone_trip], yellow=[unknown_zone_trip]
    )
    assert collect_sorted_rows(
        results_df.filter("failures > 0"), "model", "check_status"
    ) == [
        ("stage_green_trips", "error"),
        ("stage_yellow_trips", "warn"),
    ]
    assert build.read_mart(warehouse).count() == 1


def test_describe_build_reuses_check_results_without_restaging(build_from, warehouse):
    null_pickup_trip = {"pickup": None, "pulocationid": None}
    results_df = build_from(
        green=[{}, {}, null_pickup_trip, null_pickup_trip, {"vendorid": None}],
        count_rows=True,
    )
    summary_df = build.describe_build(warehouse, results_df)
    assert "_tripdata" not in get_physical_plan(summary_df)
    assert collect_sorted_rows(summary_df) == [
        ("dim_zones", "table", 5, 0, 0, 0),
        ("fact_trips", "table", 1, 0, 0, 0),
        ("monthly_zone_revenue", "table", 1, 1, 0, 0),
        ("stage_green_trips", "view", 2, 4, 1, 0),
        ("stage_yellow_trips", "view", 0, 5, 0, 0),
        ("zone_lookup", "table", 5, 0, 0, 0),
    ]
    assert collect_sorted_rows(summary_df) == collect_sorted_rows(
        build.describe_build(warehouse)
    )
    assert collect_sorted_rows(
        warehouse.read(build.CHECK_RESULTS)
    ) == collect_sorted_rows(results_df.drop("model_rows"))


def test_staging_views_are_row_limited_in_test_runs(build_from, warehouse):
    build_from(
        green=[{"vendorid": n // 2} for n in range(10)], is_test_run=True, test_rows=3
    )
    assert warehouse.read(build.FACTS).select("vendorid").distinct().count() == 3


def test_refresh_rewrites_only_affected_months_and_can_be_retried(
    build_from, warehouse, stopped_at
):
    march = {"pickup": "2020-03-01 00:00:00"}
    april = {"pickup": "2020-04-01 00:00:00"}
    build_from(green=[{}, march, april], yellow=[march])
    files_before = set(warehouse.read(build.FACTS).inputFiles())

    late_arrival = {"record_loaded_at": "2021-01-01 00:00:00"}
    superseding_trip = march | late_arrival | {"pulocationid": 0}
    build_from(
        green=[
            superseding_trip,
            april | late_arrival | {"vendorid": 2},
            late_arrival | {"pickup": None},
        ],
        rebuild=False,
    )

    def refresh():
        return build.refresh_models(warehouse, source_namespace=warehouse.namespace)

    with stopped_at(Table, "rewrite", when=lambda table, *_: table.name == build.MART):
        refresh()
    assert refresh() == {
        ("Green", "2020-03-01"),
        ("Green", "2020-04-01"),
        ("Green", None),
    }
    mart_df = build.read_mart(warehouse)
    assert collect_sorted_rows(
        mart_df, "service_type", "revenue_month", "total_monthly_trips"
    ) == [
        ("Green", None, 1),
        ("Green", datetime(2020, 1, 1), 1),
        ("Green", datetime(2020, 4, 1), 2),
        ("Yellow", datetime(2020, 3, 1), 1),
    ]
    assert len(files_before & set(warehouse.read(build.FACTS).inputFiles())) == 2


def test_refresh_after_reload_drops_empty_months_and_promotes_duplicate(
    spark, build_from, warehouse, stopped_at
):
    march = {"pickup": "2020-03-01 00:00:00", "filename": "a.csv"}
    april = {"pickup": "2020-04-01 00:00:00", "filename": "a.csv", "vendorid": None}
    duplicate = {"filename": "b.csv", "pulocationid": 2}
    build_from(
        green=[{"filename": "a.csv"}, duplicate, march, april],
        yellow=[march],
        checks=(),
    )

    def reload_corrected_file():
        reload_files(
            warehouse.table(GREEN.table),
            GREEN,
            make_raw_trips(spark, GREEN, {}),
            ["a.csv"],
        )

    with stopped_at(Table, "_drop_hidden"):
        reload_corrected_file()
    reload_corrected_file()
    for expected in ({("Green", "2020-01-01"), ("Green", "2020-03-01")}, set()):
        assert (
            build.refresh_models(warehouse, source_namespace=warehouse.namespace)
            == expected
        )
    assert collect_sorted_rows(
        build.read_mart(warehouse), "service_type", "revenue_zone"
    ) == [
        ("Green", "Hill"),
        ("Yellow", "Harbour"),
    ]
    assert len(warehouse.table(build.FACTS).partitions()) == 2


def test_refresh_falls_back_to_load_time_without_change_log(spark, warehouse, zones):
    for feed in (GREEN, YELLOW):
        warehouse.table(feed.table).replace(make_raw_trips(spark, feed, {}))
    build.build_models(
        warehouse, zones, source_namespace=warehouse.namespace, checks=()
    )
    late_arrival = {
        "pickup": "2020-05-01 00:00:00",
        "record_loaded_at": "2021-01-01 00:00:00",
    }
    warehouse.table(GREEN.table).append(make_raw_trips(spark, GREEN, late_arrival))
    since = datetime(2021, 1, 1)
    namespace = warehouse.namespace
    refreshed_partitions = build.refresh_models(
        warehouse, since, source_namespace=namespace
    )
    assert (
        refreshed_partitions == {("Green", "2020-05-01")}
        and build.read_mart(warehouse).count() == 3
    )


def test_reconcile_reports_zero_counts_for_service_without_trips(spark, zones):
    trips = [{}, {}, {"vendorid": None}, {"vendorid": 2, "pulocationid": 4}]
    raw_by_feed = {
        GREEN: make_raw_trips(spark, GREEN, *trips),
        YELLOW: make_raw_trips(spark, YELLOW),
    }
    staged_by_feed = {feed: stage_trips(feed, df) for feed, df in raw_by_feed.items()}
    facts_df = star.build_trip_facts(staged_by_feed, zones)
    assert collect_sorted_rows(
        star.reconcile(
            raw_by_feed, staged_by_feed, facts_df, star.build_revenue_mart(facts_df)
        )
    ) == [
        ("Green", 4, 1, 1, 2, 1, 1, 1, 10, 10),
        ("Yellow", 0, 0, 0, 0, 0, 0, 0, None, None),
    ]
