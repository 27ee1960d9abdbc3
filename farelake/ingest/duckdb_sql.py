"""DuckDB reference queries for the ingest jobs. Tests compare Spark's output against them."""

from farelake.functions.duckdb_sql import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    payment_label,
    parse_timestamp,
)

# Shared CTEs: `fields` has one row per field for lines whose field count matches the header.
# `judged` has all non-blank lines, with a `reason` if they are malformed.
VALIDATED_LINES_CTES = f"""
declared AS (
    SELECT 'green' AS service, column_name, column_type FROM (DESCRIBE green_tripdata)
    UNION ALL SELECT 'yellow', column_name, column_type FROM (DESCRIBE yellow_tripdata)
), published AS (
    SELECT *, split_part(file_name, '_', 1) AS service, split_part(file_name, '_', 3)[:7] AS period,
           string_split(header_line, ',') AS header
    FROM trip_files
), numbered AS (
    SELECT *, string_split(line_text, ',') AS parts,
           1 + row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no
    FROM trip_file_lines JOIN published USING (file_name)
), fields AS (
    SELECT line_id, file_name, service, generate_subscripts(parts, 1) AS place,
           lower(unnest(header)) AS column_name, nullif(unnest(parts), '') AS field
    FROM numbered WHERE line_text <> '' AND len(parts) = len(header)
), misfits AS (
    SELECT line_id, arg_min(column_name, place) AS column_name
    FROM fields JOIN declared USING (service, column_name)
    WHERE field IS NOT NULL AND column_name <> 'record_loaded_at' AND NOT CASE column_type
        WHEN 'BIGINT' THEN regexp_full_match(field, '{INTEGER_PATTERN}([.]0)?')
        WHEN 'DOUBLE' THEN regexp_full_match(field, '{NUMBER_PATTERN}')
        WHEN 'TIMESTAMP' THEN {parse_timestamp("field")} IS NOT NULL
        ELSE true END
    GROUP BY line_id
), judged AS (
    SELECT line_id, file_name, line_no,
           CASE WHEN len(parts) <> len(header) THEN 'field_count'
                WHEN column_name IS NOT NULL THEN 'bad_value' END AS reason,
           column_name, line_text
    FROM numbered LEFT JOIN misfits USING (line_id) WHERE line_text <> ''
)"""

QUARANTINE_CSV_LINES_SQL = (
    f"WITH {VALIDATED_LINES_CTES} SELECT * FROM judged WHERE reason IS NOT NULL"
)

_CANONICAL_COLUMNS = """
       vendor_id AS vendorid,
       if(service = 'green', pickup_datetime, NULL) AS lpep_pickup_datetime,
       if(service = 'green', dropoff_datetime, NULL) AS lpep_dropoff_datetime,
       if(service = 'yellow', pickup_datetime, NULL) AS tpep_pickup_datetime,
       if(service = 'yellow', dropoff_datetime, NULL) AS tpep_dropoff_datetime,
       store_and_fwd_flag, rate_code AS ratecodeid, pickup_location_id AS pulocationid,
       dropoff_location_id AS dolocationid, passenger_count, trip_distance, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, ehail_fee, imp_surcharge AS improvement_surcharge,
       total_amount, payment_type, trip_type"""

CONFORM_ARCHIVE_FEEDS_SQL = f"""
SELECT service, data_file_year, {_CANONICAL_COLUMNS}
FROM archive_trips WHERE service IN ('green', 'yellow') AND data_file_year IN (2019, 2020)"""

RENAME_STORED_COLUMNS_SQL = f"""
SELECT service, data_file_year, strftime(pickup_datetime, '%Y%m') AS partition_id,
       {_CANONICAL_COLUMNS}
FROM archive_trips WHERE service IN ('green', 'yellow')"""


def _try_cast_integer(expression: str) -> str:
    digits = (
        f"regexp_extract({expression}, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1)"
    )
    return f"TRY_CAST({digits} AS BIGINT)"


SAFE_CAST_ARCHIVE_CODES_SQL = f"""
SELECT *, {payment_label("payment_type")} AS payment_type_description
FROM (
    SELECT service, pickup_datetime, {_try_cast_integer("vendor_id")} AS vendorid,
           {_try_cast_integer("rate_code")} AS ratecodeid,
           {_try_cast_integer("pickup_location_id")} AS pickup_locationid,
           {_try_cast_integer("dropoff_location_id")} AS dropoff_locationid,
           {_try_cast_integer("trip_type")} AS trip_type,
           coalesce({_try_cast_integer("payment_type")}, 0) AS payment_type
    FROM archive_trips WHERE vendor_id IS NOT NULL
)"""

FIND_MISSING_MONTHS_SQL = f"""
WITH {VALIDATED_LINES_CTES}, calendar AS (
    SELECT service, first_day, strftime(first_day, '%Y-%m') AS period
    FROM (
        SELECT service, unnest(generate_series(CAST(min(period) || '-01' AS DATE),
                   CAST(max(period) || '-01' AS DATE), INTERVAL 1 MONTH)) AS first_day
        FROM published GROUP BY service
    )
)
SELECT service, period, file_name,
       CASE WHEN file_name IS NULL THEN 'missing' WHEN count(line_id) = 0 THEN 'empty'
            WHEN CAST(published_at AS DATE) - last_day(first_day) > 62 THEN 'late'
            ELSE 'published' END AS file_status,
       count(line_id) AS line_count,
       CAST(CAST(published_at AS DATE) - last_day(first_day) AS INT) AS days_after_month
FROM calendar LEFT JOIN published USING (service, period) LEFT JOIN judged USING (file_name)
GROUP BY service, period, file_name, published_at, first_day"""
