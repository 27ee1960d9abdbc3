"""Reference DuckDB SQL for the warehouse models, used by the tests to verify Spark's results."""

from farelake.functions.duckdb_sql import to_exact_decimal, payment_label


def _staging_sql(
    source: str, prefix: str, tie_breakers: str, trip_type: str, ehail_fee: str
) -> str:
    pickup_column = f"{prefix}_pickup_datetime"
    return f"""
SELECT md5(concat(vendorid, '-', coalesce(CAST({pickup_column} AS VARCHAR), '<null>'))) AS tripid,
       vendorid, ratecodeid, pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid,
       {pickup_column} AS pickup_datetime, {prefix}_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, passenger_count, {to_exact_decimal("trip_distance")} AS trip_distance,
       CAST({trip_type} AS BIGINT) AS trip_type, {to_exact_decimal("fare_amount")} AS fare_amount,
       {to_exact_decimal("extra")} AS extra, {to_exact_decimal("mta_tax")} AS mta_tax,
       {to_exact_decimal("tip_amount")} AS tip_amount, {to_exact_decimal("tolls_amount")} AS tolls_amount,
       {to_exact_decimal(ehail_fee)} AS ehail_fee, {to_exact_decimal("improvement_surcharge")} AS improvement_surcharge,
       {to_exact_decimal("total_amount")} AS total_amount, coalesce(payment_type, 0) AS payment_type,
       {payment_label("payment_type")} AS payment_type_description
FROM (
    SELECT * FROM {source} WHERE vendorid IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY vendorid, {pickup_column}
        ORDER BY pulocationid, dolocationid, trip_distance, fare_amount,
                 {prefix}_dropoff_datetime, {tie_breakers})
)"""


def _green_staging_sql(source: str) -> str:
    tie_breakers = (
        "store_and_fwd_flag, ratecodeid, passenger_count, extra, mta_tax, tip_amount, "
        "tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type"
    )
    return _staging_sql(source, "lpep", tie_breakers, "trip_type", "ehail_fee")


def _yellow_staging_sql(source: str) -> str:
    tie_breakers = (
        "passenger_count, ratecodeid, store_and_fwd_flag, payment_type, extra, mta_tax, "
        "tip_amount, tolls_amount, improvement_surcharge, total_amount"
    )
    return _staging_sql(source, "tpep", tie_breakers, "1", "0")


def models(
    green_table: str = "green_tripdata", yellow_table: str = "yellow_tripdata"
) -> str:
    """Return the `staged`, `facts` and `mart` CTEs over the two raw tables."""
    return f"""
staged AS (
    SELECT 'Green' AS service_type, 'stage_green_trips' AS model, * FROM ({_green_staging_sql(green_table)})
    UNION ALL
    SELECT 'Yellow', 'stage_yellow_trips', * FROM ({_yellow_staging_sql(yellow_table)})
), facts AS (
    SELECT tripid, vendorid, service_type, ratecodeid,
           pickup_locationid, p.borough AS pickup_borough, p.zone AS pickup_zone,
           dropoff_locationid, d.borough AS dropoff_borough, d.zone AS dropoff_zone,
           staged.* EXCLUDE (service_type, model, tripid, vendorid, ratecodeid,
                             pickup_locationid, dropoff_locationid)
    FROM staged
    JOIN zone_lookup p ON p.locationid = pickup_locationid AND p.borough <> 'Unknown'
    JOIN zone_lookup d ON d.locationid = dropoff_locationid AND d.borough <> 'Unknown'
), mart AS (
    SELECT pickup_zone AS revenue_zone,
           CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month, service_type,
           sum(fare_amount) AS revenue_monthly_fare,
           sum(COLUMNS('^(extra|mta_tax|(tip|tolls|total)_amount|ehail_fee|.*_surcharge)$'))
               AS "revenue_monthly_\\1",
           count(*) AS total_monthly_trips, avg(passenger_count) AS avg_monthly_passenger_count,
           CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_monthly_trip_distance
    FROM facts GROUP BY ALL
)"""


STAGE_GREEN_TRIPS_SQL = _green_staging_sql("green_tripdata")

STAGE_YELLOW_TRIPS_SQL = _yellow_staging_sql("yellow_tripdata")

STAGING_TEST_RUN_SQL = f"""
WITH {models()}, sizes AS (SELECT model, count(*) AS n FROM staged GROUP BY model)
SELECT model, true AS is_test_run, least(n, 100) AS row_count, least(n, 100) AS distinct_trips
FROM sizes
UNION ALL SELECT model, false, n, n FROM sizes"""

DIM_ZONES_SQL = """
SELECT * REPLACE (replace(service_zone, 'Boro', 'Green') AS service_zone) FROM zone_lookup"""

FACT_TRIPS_SQL = f"WITH {models()} SELECT * FROM facts"

MONTHLY_ZONE_REVENUE_SQL = f"WITH {models()} SELECT * FROM mart"

CHECK_RESULTS_CTES = f"""
{models()}, counted AS (
    SELECT model, 'unique' AS check_name, 'tripid' AS column_name,
           count(*) FILTER (copies > 1) AS failures
    FROM (SELECT model, count(tripid) OVER (PARTITION BY model, tripid) AS copies FROM staged)
    GROUP BY model
    UNION ALL
    SELECT model, 'not_null', 'tripid', count(*) - count(tripid) FROM staged GROUP BY model
    UNION ALL
    SELECT model, 'relationships', 'pickup_locationid', count(pickup_locationid) - count(locationid)
    FROM staged LEFT JOIN zone_lookup ON locationid = pickup_locationid GROUP BY model
    UNION ALL
    SELECT model, 'relationships', 'dropoff_locationid',
           count(dropoff_locationid) - count(locationid)
    FROM staged LEFT JOIN zone_lookup ON locationid = dropoff_locationid GROUP BY model
    UNION ALL
    SELECT model, 'accepted_values', 'payment_type',
           count(*) FILTER (payment_type NOT BETWEEN 1 AND 6)
    FROM staged GROUP BY model
    UNION ALL
    SELECT 'monthly_zone_revenue', 'not_null', 'revenue_monthly_total_amount',
           count(*) - count(revenue_monthly_total_amount)
    FROM mart
), check_results AS (
    SELECT model, check_name, column_name,
           CASE WHEN model = 'monthly_zone_revenue'
                  OR model = 'stage_green_trips' AND column_name = 'dropoff_locationid'
                THEN 'error' ELSE 'warn' END AS severity,
           failures, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS check_status
    FROM counted
)"""

BUILD_WAREHOUSE_SQL = f"""
WITH {CHECK_RESULTS_CTES}, built AS (
    SELECT model, 'view' AS materialization, count(*) AS row_count FROM staged GROUP BY model
    UNION ALL SELECT 'zone_lookup', 'table', count(*) FROM zone_lookup
    UNION ALL SELECT 'dim_zones', 'table', count(*) FROM zone_lookup
    UNION ALL SELECT 'fact_trips', 'table', count(*) FROM facts
    UNION ALL SELECT 'monthly_zone_revenue', 'table', count(*) FROM mart
)
SELECT model, materialization, row_count,
       CAST(count(*) FILTER (check_status = 'pass') AS INT) AS checks_passed,
       CAST(count(*) FILTER (check_status = 'warn') AS INT) AS checks_warned,
       CAST(count(*) FILTER (check_status = 'error') AS INT) AS checks_failed
FROM built LEFT JOIN check_results USING (model) GROUP BY ALL"""

REFRESH_MART_AFTER_LOAD_SQL = f"""
WITH {models()}, late AS (
    SELECT 'Green' AS service, vendorid, lpep_pickup_datetime AS pickup, record_loaded_at
    FROM green_tripdata
    UNION ALL
    SELECT 'Yellow', vendorid, tpep_pickup_datetime, record_loaded_at FROM yellow_tripdata
), touched AS (
    SELECT DISTINCT service, date_trunc('month', pickup) AS pickup_month FROM late
    WHERE record_loaded_at >= TIMESTAMP '2021-01-01' AND vendorid IS NOT NULL
)
SELECT mart.*, service IS NOT NULL AS refreshed
FROM mart
LEFT JOIN touched ON service = service_type AND pickup_month IS NOT DISTINCT FROM revenue_month"""


def _reloaded_trips_sql(service: str) -> str:
    return f"""
    SELECT * FROM {service}_tripdata ANTI JOIN corrected_files USING (filename)
    UNION ALL SELECT * FROM corrected_{service}_trips SEMI JOIN corrected_files USING (filename)"""


REFRESH_MART_AFTER_CORRECTION_SQL = f"""
WITH green_rows AS ({_reloaded_trips_sql("green")}), yellow_rows AS ({_reloaded_trips_sql("yellow")}),
{models("green_rows", "yellow_rows")}, versions AS (
    SELECT 'Green' AS service, vendorid, lpep_pickup_datetime AS pickup, filename
    FROM (FROM green_tripdata UNION ALL FROM corrected_green_trips)
    UNION ALL
    SELECT 'Yellow', vendorid, tpep_pickup_datetime, filename
    FROM (FROM yellow_tripdata UNION ALL FROM corrected_yellow_trips)
), touched AS (
    SELECT DISTINCT service, date_trunc('month', pickup) AS pickup_month
    FROM versions SEMI JOIN corrected_files USING (filename) WHERE vendorid IS NOT NULL
)
SELECT mart.*, service IS NOT NULL AS refreshed
FROM mart
LEFT JOIN touched ON service = service_type AND pickup_month IS NOT DISTINCT FROM revenue_month"""

RECONCILE_RAW_TO_MART_SQL = f"""
WITH {models()}, reported AS (
    SELECT 'Green' AS service_type, count(*) AS raw_rows, count(vendorid) AS with_vendor
    FROM green_tripdata
    UNION ALL SELECT 'Yellow', count(*), count(vendorid) FROM yellow_tripdata
), kept AS (
    SELECT service_type, count(*) AS staged_rows FROM staged GROUP BY ALL
), placed AS (
    SELECT service_type, count(*) AS fact_rows, sum(total_amount) AS total FROM facts GROUP BY ALL
)
SELECT service_type, raw_rows, raw_rows - with_vendor AS no_vendor_rows,
       with_vendor - staged_rows AS duplicate_rows, staged_rows,
       staged_rows - fact_rows AS no_zone_rows, fact_rows, fact_rows AS mart_trips,
       total AS fact_total, total AS mart_total
FROM reported JOIN kept USING (service_type) JOIN placed USING (service_type)"""
