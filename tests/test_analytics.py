from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from farelake.analytics import distinct, queries, trips
from farelake.analytics import zones as zone_reports
from farelake.feeds import GREEN, YELLOW
from farelake.layout.days import write_partitioned_by_day
from tests.support import (
    get_physical_plan,
    make_raw_trips,
    collect_sorted_rows,
    count_scanned_rows,
    run_sql,
)


def is_near(estimate, exact):
    return abs(estimate - exact) <= max(3, 0.05 * exact)


def test_distance_band_upper_bounds_are_inclusive(spark):
    trips_df = make_raw_trips(
        spark, GREEN, *[{"trip_distance": d} for d in (-1.0, 1.0, 3.0, 10.0, None)]
    )
    assert dict(trips.count_by_distance_band(trips_df).collect()) == {
        "up_to_1": 2,
        "1_to_3": 1,
        "3_to_7": 0,
        "7_to_10": 1,
        "over_10": 0,
    }


def test_excludes_trips_ending_after_period(spark):
    dropoff_times = ["2019-10-31 23:59:59", "2019-11-01 00:00:00", None]
    trips_df = make_raw_trips(
        spark,
        GREEN,
        *[{"pickup": "2019-10-31 23:50:00", "dropoff": t} for t in dropoff_times],
    )
    assert (
        trips.filter_completed_between(
            GREEN, trips_df, date(2019, 10, 1), date(2019, 11, 1)
        ).count()
        == 1
    )


def test_negative_zero_counts_as_zero_fare(spark):
    trips_df = make_raw_trips(
        spark, YELLOW, *[{"fare_amount": fare} for fare in (0.0, -0.0, 1e-12, None)]
    )
    assert collect_sorted_rows(trips.count_zero_fares(trips_df)) == [(4, 2)]


def test_file_periods_require_exact_filename_prefix(spark):
    filenames = [
        "green_tripdata_2020-13x",
        "greenXtripdata_2020-01",
        "Green_tripdata_2020-01",
        "",
    ]
    trips_df = make_raw_trips(spark, GREEN, *[{"filename": name} for name in filenames])
    assert collect_sorted_rows(trips.count_rows_by_file_period(GREEN, trips_df)) == [
        ("month", "2020-13", 1),
        ("year", "2020", 1),
    ]


def test_label_is_only_separator_when_borough_and_zone_are_missing(spark, zones):
    trips_df = make_raw_trips(
        spark, YELLOW, {"pulocationid": 99, "dolocationid": 5}, {"dolocationid": 99}
    )
    labelled_df = zone_reports.join_zone_labels(
        YELLOW, trips_df, zones, keep_unplaced_pickups=True
    )
    assert collect_sorted_rows(labelled_df, "pickup_loc", "dropoff_loc") == [
        (" | ", " | ")
    ]


def test_revenue_threshold_is_exclusive(spark, zones):
    trips_df = make_raw_trips(
        spark, GREEN, {}, {"pulocationid": 3}, {"pulocationid": 2}
    )
    top_zones_df = zone_reports.get_top_zones_by_revenue(
        GREEN, trips_df, zones, date(2020, 1, 5), above=10
    )
    assert collect_sorted_rows(top_zones_df) == [(1, "East | Harbour", 20)]


def test_zone_join_does_not_shuffle_trips(spark, data_dir):
    plan = get_physical_plan(queries.zones_with_their_trips(spark, data_dir))
    exchanges = [node for node in plan.split("\n\n") if "hashpartitioning" in node]
    assert all("total_amount" not in node for node in exchanges)


@pytest.mark.parametrize(
    ("tables", "keep_unplaced_pickups"),
    [
        ("{t}, {z} p, {z} d WHERE pulocationid = p.locationid AND", False),
        ("{t} RIGHT JOIN {z} p ON pulocationid = p.locationid JOIN {z} d ON", False),
        ("{t} LEFT JOIN {z} p ON pulocationid = p.locationid JOIN {z} d ON", True),
        ("{t} FULL JOIN {z} p ON pulocationid = p.locationid JOIN {z} d ON", True),
    ],
)
def test_zone_labels_match_sql_for_each_join_type(
    spark, zones, tables, keep_unplaced_pickups
):
    routes = [(1, 2), (99, 2), (None, 5), (1, 99)]
    trips_df = make_raw_trips(
        spark,
        YELLOW,
        *[{"pulocationid": pu_id, "dolocationid": do_id} for pu_id, do_id in routes],
    )
    label_exprs = ", ".join(
        f"concat_ws('', {alias}.borough, ' | ', {alias}.zone)" for alias in "pd"
    )
    expected_df = spark.sql(
        f"SELECT {label_exprs} FROM {tables} dolocationid = d.locationid",
        t=trips_df,
        z=zones,
    )
    labelled_df = zone_reports.join_zone_labels(
        YELLOW, trips_df, zones, keep_unplaced_pickups=keep_unplaced_pickups
    )
    assert collect_sorted_rows(
        labelled_df, "pickup_loc", "dropoff_loc"
    ) == collect_sorted_rows(expected_df)


def test_date_filtered_reports_prune_partitions(spark, warehouse, zones):
    timestamps = [f"2020-01-0{day} 10:00:00" for day in range(1, 6)]
    raw_df = make_raw_trips(
        spark, GREEN, *[{"pickup": ts, "dropoff": ts} for ts in timestamps]
    )
    partitioned_df = write_partitioned_by_day(
        warehouse.table("t"), raw_df, GREEN.pickup_time
    )
    filtered_df = trips.filter_completed_between(
        GREEN, partitioned_df, date(2020, 1, 4), date(2020, 2, 1)
    )
    assert count_scanned_rows(filtered_df) == 2

    # Truncate the files in the other partitions so the report fails if it reads them.
    for uri in partitioned_df.inputFiles():
        if "2020-01-02" not in uri:
            Path(urlparse(uri).path).write_bytes(b"")
    assert (
        zone_reports.get_top_zones_by_revenue(
            GREEN, partitioned_df, zones, date(2020, 1, 2), 0
        ).count()
        == 1
    )


def test_estimates_are_within_tolerance_and_ignore_order_and_duplicates(spark):
    trips_df = spark.range(300_000).selectExpr(
        "'a' AS filename",
        "if(id % 3 = 0, NULL, id % 2) AS vendorid",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2020-01-01') AS tpep_pickup_datetime",
        "CAST(NULL AS BIGINT) AS pulocationid",
    )
    baseline = distinct.estimate_distinct_per_file(YELLOW, trips_df).first()
    with_duplicates = distinct.estimate_distinct_per_file(
        YELLOW, trips_df.union(trips_df).repartition(3)
    ).first()
    assert baseline.approx_locations == 0 and is_near(baseline.approx_trips, 200_000)
    assert with_duplicates.approx_trips == baseline.approx_trips


def test_per_file_estimates_approximate_exact_counts(spark, data_dir):
    exact_counts = run_sql(
        """SELECT filename, count(*), count(DISTINCT pulocationid),
                  count(DISTINCT vendorid || '/' || tpep_pickup_datetime)
           FROM yellow_tripdata GROUP BY ALL""",
        data_dir,
    )
    estimates_df = queries.approx_distinct_counts(spark, data_dir).filter(
        "service_type = 'Yellow'"
    )
    estimates = {row.filename: row for row in estimates_df.collect()}
    assert len(estimates) == exact_counts.num_rows
    for filename, n_rows, n_locations, n_trips in (
        row.values() for row in exact_counts.to_pylist()
    ):
        assert estimates[filename].row_count == n_rows
        assert is_near(estimates[filename].approx_locations, n_locations) and is_near(
            estimates[filename].approx_trips, n_trips
        )


def test_merged_sketches_approximate_exact_route_counts(spark, data_dir):
    exact_counts = run_sql(
        """SELECT period, count(*), count(DISTINCT route) FROM (
               SELECT unnest(['all', strftime(pickup, '%Y'), strftime(pickup, '%Y-%m')]) AS period,
                      pulocationid || '>' || dolocationid AS route
               FROM (SELECT tpep_pickup_datetime AS pickup, * FROM yellow_tripdata UNION ALL BY NAME
                     SELECT lpep_pickup_datetime AS pickup, * FROM green_tripdata)
               WHERE pickup IS NOT NULL AND route IS NOT NULL
           ) GROUP BY ALL""",
        data_dir,
    )
    estimates = {
        row.period: row
        for row in queries.approx_routes_by_period(spark, data_dir).collect()
    }
    assert len(estimates) == exact_counts.num_rows
    for period, n_rows, n_routes in (row.values() for row in exact_counts.to_pylist()):
        assert estimates[period].trips == n_rows and is_near(
            estimates[period].approx_routes, n_routes
        )


def test_rejects_unachievable_error_bound(spark):
    with pytest.raises(ValueError, match="allowed error"):
        distinct.estimate_distinct_per_file(
            YELLOW, make_raw_trips(spark, YELLOW), error=0.0001
        )
