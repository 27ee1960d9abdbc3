"""DuckDB reference SQL for the layout queries, used by the tests to verify Spark's results.

File counts and sizes depend on the cluster, so these queries omit those columns.
"""

from farelake.functions.duckdb_sql import to_exact_decimal

_YELLOW_2024_SOURCE = (
    "yellow_tripdata WHERE starts_with(filename, 'yellow_tripdata_2024-')"
)
_PICKUP_DAY = "CAST(tpep_pickup_datetime AS DATE)"
_DROPOFF_DAY = "CAST(tpep_dropoff_datetime AS DATE)"

PARTITION_BY_PICKUP_DAY_SQL = """
SELECT 'yellow_tripdata_partitioned' AS table_name,
       strftime(tpep_pickup_datetime, '%Y%m%d') AS partition_id, count(*) AS total_rows
FROM yellow_tripdata GROUP BY ALL"""

VENDORS_IN_PICKUP_RANGE_SQL = f"""
SELECT unnest(['plain', 'partitioned']) AS layout, *
FROM (
    SELECT vendorid, count(*) AS trips FROM yellow_tripdata
    WHERE {_PICKUP_DAY} BETWEEN '2019-06-01' AND '2019-06-30' GROUP BY ALL
)"""

CLUSTER_BY_VENDOR_SQL = f"""
SELECT count(*) FILTER (vendorid = 1 AND {_PICKUP_DAY} BETWEEN '2019-06-01' AND '2020-12-31')
           AS trips,
       count(*) AS table_rows
FROM yellow_tripdata"""

VENDORS_IN_DROPOFF_RANGE_SQL = f"""
SELECT vendorid, count(*) AS trips
FROM {_YELLOW_2024_SOURCE} AND {_DROPOFF_DAY} BETWEEN '2024-03-01' AND '2024-03-15' GROUP BY ALL"""

CLUSTER_WITHOUT_PARTITIONS_SQL = """
SELECT pulocationid, count(*) AS trips, min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup
FROM yellow_tripdata GROUP BY ALL"""

PARTITION_BY_SCHEME_SQL = """
SELECT scheme, partition_id, count(*) AS total_rows,
       count(*) OVER (PARTITION BY scheme) <= 4000 AS written
FROM (
    SELECT unnest(['hour', 'month', 'year', 'ingestion', 'range']) AS scheme,
           unnest([strftime(lpep_pickup_datetime, '%Y%m%d%H'),
                   strftime(lpep_pickup_datetime, '%Y%m'), strftime(lpep_pickup_datetime, '%Y'),
                   strftime(record_loaded_at, '%Y%m%d'),
                   if(pulocationid NOT BETWEEN 0 AND 269, 'outside',
                      CAST(pulocationid // 30 * 30 AS VARCHAR))]) AS partition_id
    FROM green_tripdata
)
GROUP BY scheme, partition_id"""

RECLUSTER_AFTER_APPENDS_SQL = f"""
SELECT strftime(tpep_pickup_datetime, '%Y%m') AS partition_id,
       CAST(count(DISTINCT year(record_loaded_at)) AS INT) AS load_count,
       load_count > 1 AS rewritten, count(*) AS total_rows,
       sum({to_exact_decimal("total_amount")}) AS total_amount
FROM yellow_tripdata GROUP BY partition_id"""

SCAN_FOOTPRINT_SQL = f"""
WITH requests(request, width, first_day, last_day) AS (
    VALUES ('one_column', 1, NULL, NULL), ('two_columns', 2, NULL, NULL),
           ('january', 2, DATE '2024-01-01', DATE '2024-01-31'),
           ('early_march', 2, DATE '2024-03-01', DATE '2024-03-15')
), counted AS (
    SELECT *, (SELECT count(*) FROM {_YELLOW_2024_SOURCE} AND (layout = 'plain' OR first_day IS NULL
                   OR {_DROPOFF_DAY} BETWEEN first_day AND last_day)) AS rows_touched
    FROM (SELECT unnest(['plain', 'partitioned']) AS layout, * FROM requests)
)
SELECT layout, request, rows_touched, rows_touched * 8 * width AS logical_bytes FROM counted"""

LAYOUT_ADVICE_SQL = """
WITH keyed AS (
    SELECT unnest(['pickup_hour', 'pickup_day', 'pickup_month', 'vendorid', 'pulocationid'])
               AS candidate,
           unnest([strftime(tpep_pickup_datetime, '%Y%m%d%H'),
                   strftime(tpep_pickup_datetime, '%Y%m%d'), strftime(tpep_pickup_datetime, '%Y%m'),
                   CAST(vendorid AS VARCHAR), CAST(pulocationid AS VARCHAR)]) AS key_value
    FROM yellow_tripdata
), profiled AS (
    SELECT candidate, unnest([1, 10000]) AS growth, count(*) AS partition_count, max(n) AS largest,
           CAST(sum(n) AS BIGINT) AS total
    FROM (SELECT candidate, key_value, count(*) AS n FROM keyed GROUP BY ALL) GROUP BY candidate
)
SELECT candidate, growth, partition_count, largest * growth AS largest_rows,
       total * 136 * growth AS table_bytes, table_bytes // partition_count AS mean_bytes,
       CASE WHEN table_bytes < 2 ^ 30 THEN 'neither'
            WHEN partition_count > 4000 OR mean_bytes < 2 ^ 30 THEN 'cluster'
            ELSE 'partition' END AS advice
FROM profiled"""
