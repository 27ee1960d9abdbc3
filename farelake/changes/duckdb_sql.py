"""DuckDB reference queries for the modified tables. Tests compare Spark's results against them."""

MERGE_PAYMENT_UPDATES_SQL = """
SELECT DISTINCT ON (ride_id)
       ride_id, ride_day, payment_status, amount, updated_at, update_id, batch_no
FROM payment_updates WHERE ride_id IS NOT NULL
ORDER BY batch_no DESC, updated_at DESC NULLS LAST, update_id DESC"""

LOAD_RESOURCE_INCREMENTAL_SQL = """
WITH marks AS (
    SELECT batch_no, greatest(TIMESTAMP '2021-06-03', max(max(updated_at)) OVER (
        ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS start_mark
    FROM payment_updates GROUP BY batch_no
)
SELECT * FROM payment_updates JOIN marks USING (batch_no) WHERE updated_at >= start_mark"""

VEHICLE_HISTORY_SQL = """
WITH listed AS (
    SELECT DISTINCT *, to_json([plate, garage, licence_status, CAST(seats AS VARCHAR)]) AS state
    FROM vehicle_snapshots
), changed AS (
    SELECT * FROM listed
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY vehicle_id ORDER BY listed_at)
)
SELECT vehicle_id, CAST(row_number() OVER versions AS INT) AS version_no,
       plate, garage, licence_status, seats, listed_at AS valid_from,
       lead(listed_at) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM changed WINDOW versions AS (PARTITION BY vehicle_id ORDER BY listed_at)"""

DELETE_TRIPS_WHERE_SQL = """
SELECT * EXCLUDE (record_loaded_at) FROM green_tripdata
WHERE (fare_amount <= 0 OR lpep_pickup_datetime < TIMESTAMP '2019-01-01') IS NOT TRUE"""

REFRESH_MATERIALIZED_VIEW_SQL = """
SELECT pulocationid, count(*) AS view_trips,
       nullif(count(*) FILTER (record_loaded_at < TIMESTAMP '2024-01-01'), 0) AS stale_trips,
       count(*) AS refreshed_trips
FROM yellow_tripdata GROUP BY ALL"""
