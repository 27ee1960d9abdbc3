"""DuckDB reference queries for the trip reports, used by tests to validate the Spark results."""

from farelake.functions.duckdb_sql import to_exact_decimal, payment_label, zone_label

_BASE_COLUMNS = "tpep_pickup_datetime, tpep_dropoff_datetime, total_amount"
_DROPOFF_DAY = "CAST(tpep_dropoff_datetime AS DATE) AS dropoff_day"
_MAX_AGGREGATES = """count(*) AS trips, max(total_amount) AS max_total_amount,
       max(passenger_count) AS max_passenger_count"""

TRIP_DISTANCE_BANDS_SQL = """
SELECT band, count(trip_distance) AS trips
FROM (VALUES ('up_to_1', -1e300, 1), ('1_to_3', 1, 3), ('3_to_7', 3, 7), ('7_to_10', 7, 10),
             ('over_10', 10, 1e300)) bands(band, low, high)
LEFT JOIN (
    SELECT trip_distance FROM green_tripdata
    WHERE CAST(lpep_pickup_datetime AS DATE) >= '2019-10-01'
      AND CAST(lpep_dropoff_datetime AS DATE) < '2019-11-01'
) ON trip_distance > low AND trip_distance <= high
GROUP BY band"""

LONGEST_TRIP_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day, trip_distance AS distance
FROM green_tripdata WHERE pickup_day IS NOT NULL AND distance IS NOT NULL
ORDER BY distance DESC, lpep_pickup_datetime LIMIT 1"""

LONGEST_TRIP_PER_DAY_SQL = """
SELECT DISTINCT ON (pickup_day) CAST(lpep_pickup_datetime AS DATE) AS pickup_day,
       trip_distance, lpep_pickup_datetime, pulocationid, dolocationid, total_amount
FROM green_tripdata WHERE pickup_day IS NOT NULL AND trip_distance IS NOT NULL
ORDER BY trip_distance DESC, lpep_pickup_datetime, pulocationid, dolocationid, total_amount"""

TOP_PICKUP_ZONES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sum_total_amount DESC, pickup_loc) AS INT) AS rank_no, *
FROM (
    SELECT {zone_label("z")} AS pickup_loc, sum({to_exact_decimal("total_amount")}) AS sum_total_amount
    FROM green_tripdata JOIN zone_lookup z ON locationid = pulocationid
    WHERE CAST(lpep_pickup_datetime AS DATE) = '2019-10-18' GROUP BY ALL
)
WHERE sum_total_amount > 13000 QUALIFY rank_no <= 10"""

LARGEST_TIPS_FROM_ZONE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY tip_amount DESC, dropoff_loc) AS INT) AS rank_no, *
FROM (
    SELECT DISTINCT tip_amount, p.zone AS pickup_loc, d.zone AS dropoff_loc
    FROM green_tripdata, zone_lookup p, zone_lookup d
    WHERE p.locationid = pulocationid AND d.locationid = dolocationid
      AND p.zone = 'Larkspur Quay North' AND tip_amount IS NOT NULL
)
QUALIFY rank_no <= 10"""

ROWS_BY_FILE_PERIOD_SQL = """
WITH named AS (
    SELECT 'green' AS service,
           regexp_extract(filename, '^green_tripdata_([0-9]{4}-[0-9]{2})', 1) AS file_month
    FROM green_tripdata
    UNION ALL
    SELECT 'yellow', regexp_extract(filename, '^yellow_tripdata_([0-9]{4}-[0-9]{2})', 1)
    FROM yellow_tripdata
)
SELECT service, 'month' AS grain, file_month AS period, count(*) AS row_count
FROM named WHERE file_month <> '' GROUP BY ALL
UNION ALL
SELECT service, 'year', file_month[:4], count(*) FROM named WHERE file_month <> '' GROUP BY ALL"""

ZERO_FARE_TRIPS_SQL = """
SELECT count(*) AS total_rows, count(*) FILTER (fare_amount = 0) AS zero_fare_rows
FROM yellow_tripdata"""

DAILY_TRIP_MAXIMA_SQL = (
    f"SELECT {_DROPOFF_DAY}, {_MAX_AGGREGATES} FROM yellow_tripdata GROUP BY ALL"
)

BUSIEST_DAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, dropoff_day) AS INT) AS rank_no, *
FROM (SELECT {_DROPOFF_DAY}, count(*) AS trips FROM yellow_tripdata GROUP BY ALL)
QUALIFY rank_no <= 100"""

DAILY_ZONE_MAXIMA_SQL = f"""
SELECT row_number() OVER (ORDER BY dropoff_day, dolocationid) AS row_no, *
FROM (SELECT {_DROPOFF_DAY}, dolocationid, {_MAX_AGGREGATES} FROM yellow_tripdata GROUP BY ALL)"""

TRIPS_WITH_ZONE_LABELS_SQL = f"""
SELECT {_BASE_COLUMNS}, {zone_label("p", " / ")} AS pickup_location,
       {zone_label("d", " / ")} AS dropoff_location
FROM yellow_tripdata, zone_lookup p, zone_lookup d
WHERE p.locationid = pulocationid AND d.locationid = dolocationid"""

LABELS_AFTER_ZONE_DELETE_SQL = f"""
WITH remaining AS (SELECT * FROM zone_lookup WHERE locationid <> 142)
SELECT {_BASE_COLUMNS}, {zone_label("p")} AS pickup_loc, {zone_label("d")} AS dropoff_loc
FROM yellow_tripdata
JOIN remaining d ON d.locationid = dolocationid
LEFT JOIN remaining p ON p.locationid = pulocationid"""

ZONES_WITH_THEIR_TRIPS_SQL = f"""
SELECT locationid, {zone_label("z")} AS pickup_loc, pulocationid IS NOT NULL AS has_trip,
       {_BASE_COLUMNS}, dolocationid
FROM zone_lookup z LEFT JOIN yellow_tripdata ON locationid = pulocationid"""

ZONE_TRIP_COVERAGE_SQL = f"""
SELECT coalesce(z.locationid, pulocationid) AS locationid,
       CASE WHEN z.locationid IS NULL THEN 'trips_only' WHEN filename IS NULL THEN 'zones_only'
            ELSE 'both' END AS found_in,
       {zone_label("z")} AS pickup_loc, count(filename) AS trips,
       sum({to_exact_decimal("total_amount")}) AS sum_total_amount
FROM zone_lookup z FULL JOIN yellow_tripdata ON z.locationid = pulocationid GROUP BY ALL"""

TRIPS_MISSING_LOCATION_SQL = f"""
SELECT {_BASE_COLUMNS}, pulocationid, dolocationid FROM yellow_tripdata
WHERE pulocationid IS NULL OR dolocationid IS NULL"""

TRIPS_UNLISTED_LOCATION_SQL = f"""
WITH listed AS (SELECT locationid FROM zone_lookup)
SELECT {_BASE_COLUMNS}, pulocationid, dolocationid FROM yellow_tripdata
WHERE pulocationid NOT IN (FROM listed) OR dolocationid NOT IN (FROM listed)"""

ORDER_LINE_TOTALS_SQL = """
SELECT o_orderkey, count(l_orderkey) AS line_count, sum(l_extendedprice) AS total_price
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey GROUP BY ALL"""

DECODE_TRIP_CODES_SQL = f"""
SELECT payment_type, ratecodeid, store_and_fwd_flag,
       {payment_label("payment_type")} AS payment_label,
       CASE WHEN ratecodeid BETWEEN 1 AND 6
            THEN ['Standard rate', 'JFK', 'Newark', 'Nassau or Westchester', 'Negotiated fare',
                  'Group ride'][ratecodeid]
            ELSE 'EMPTY' END AS rate_label,
       CASE store_and_fwd_flag WHEN 'Y' THEN 'store and forward trip'
            WHEN 'N' THEN 'not a store and forward trip' ELSE 'EMPTY' END AS flag_label,
       count(*) AS trips
FROM yellow_tripdata GROUP BY ALL"""

PAYMENTS_BY_BOROUGH_SQL = f"""
SELECT borough, {payment_label("payment_type")} AS payment, count(*) AS trips,
       sum({to_exact_decimal("total_amount")}) AS takings
FROM yellow_tripdata JOIN zone_lookup ON locationid = pulocationid GROUP BY ALL"""

DISTINCT_LOCATIONS_SQL = """
SELECT service_type, count(DISTINCT pulocationid) AS pickup_locations,
       count(DISTINCT dolocationid) AS dropoff_locations,
       count(DISTINCT pulocationid || '>' || dolocationid) AS routes
FROM (
    SELECT 'Green' AS service_type, pulocationid, dolocationid FROM green_tripdata
    UNION ALL SELECT 'Yellow', pulocationid, dolocationid FROM yellow_tripdata
)
GROUP BY ALL"""
