"""DuckDB reference SQL for the data quality checks, used by tests to verify Spark results."""

from farelake.plans.duckdb_sql import CHECK_RESULTS_CTES, models

WAREHOUSE_CHECKS_SQL = f"WITH {CHECK_RESULTS_CTES} SELECT * FROM check_results"

CHECK_UNIQUE_TRIP_KEYS_SQL = """
SELECT service_type, vendorid, pickup_datetime, count(*) AS n_records,
       count(DISTINCT filename) AS n_files
FROM (
    SELECT 'Green' AS service_type, vendorid, lpep_pickup_datetime AS pickup_datetime, filename
    FROM green_tripdata
    UNION ALL SELECT 'Yellow', vendorid, tpep_pickup_datetime, filename FROM yellow_tripdata
)
WHERE vendorid IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

CHECK_LOCATION_RELATIONSHIPS_SQL = f"""
WITH {models()}, ends AS (
    SELECT model, 'pickup_locationid' AS column_name, vendorid, pickup_datetime,
           pickup_locationid AS locationid
    FROM staged
    UNION ALL
    SELECT model, 'dropoff_locationid', vendorid, pickup_datetime, dropoff_locationid FROM staged
)
SELECT * FROM ends ANTI JOIN zone_lookup USING (locationid) WHERE locationid IS NOT NULL"""

CHECK_ACCEPTED_PAYMENT_TYPES_SQL = f"""
WITH {models()}
SELECT model, payment_type, count(*) AS n_records
FROM staged WHERE payment_type NOT BETWEEN 1 AND 6 GROUP BY ALL"""

CHECK_SOURCE_FRESHNESS_SQL = """
SELECT *,
       CAST(ceil(epoch(TIMESTAMP '2024-07-01 16:00:00' - last_loaded_at)) AS BIGINT) AS age_seconds,
       CASE WHEN age_seconds <= 21600 THEN 'pass' ELSE 'error' END AS check_status
FROM (
    SELECT 'green_tripdata' AS source_table, max(record_loaded_at) AS last_loaded_at
    FROM green_tripdata
    UNION ALL SELECT 'yellow_tripdata', max(record_loaded_at) FROM yellow_tripdata
)"""

_SPARK_TYPE = """CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
    WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END"""

PROFILE_FACT_COLUMNS_SQL = f"""
WITH {models()}, counted AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM facts)
    ON COLUMNS(*) INTO NAME column_name VALUE filled_rows
)
SELECT column_name, {_SPARK_TYPE} AS actual_type, actual_type AS declared_type, 'ok' AS drift,
       (SELECT count(*) FROM facts) - filled_rows AS null_rows, filled_rows
FROM (DESCRIBE SELECT * FROM facts) JOIN counted USING (column_name)"""

PROFILE_COLUMN_DRIFT_SQL = f"""
WITH actual AS (
    SELECT column_name, {_SPARK_TYPE} AS actual_type FROM (DESCRIBE archive_trips)
), declared AS (
    SELECT column_name, {_SPARK_TYPE} AS declared_type FROM (DESCRIBE green_tripdata)
    WHERE column_name NOT IN ('filename', 'record_loaded_at')
), counted AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM archive_trips)
    ON COLUMNS(*) INTO NAME column_name VALUE filled_rows
)
SELECT column_name, actual_type, declared_type,
       CASE WHEN actual_type IS NULL THEN 'missing' WHEN declared_type IS NULL THEN 'undeclared'
            WHEN actual_type = declared_type THEN 'ok' ELSE 'type_changed' END AS drift,
       (SELECT count(*) FROM archive_trips) - filled_rows AS null_rows, filled_rows
FROM actual FULL JOIN declared USING (column_name) LEFT JOIN counted USING (column_name)"""
